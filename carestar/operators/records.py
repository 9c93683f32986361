"""Nested records of single patients, for access requests and record viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import schemas

_VERSION = ("valid_from", "valid_to", "patient_name", "age", "gender", "is_current")
_ENCOUNTER = ("batch_date", "admission_date", "discharge_date", "hospital_name", "disease_name", "stay_days", "treatment_cost")


def patient_records(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """One row for each identified patient: all ``versions`` by start, and all encounters by admission, then batch day.

    A patient without facts has an empty list of encounters. The placeholder id stands for many people and has no
    record; without it a patient has one fact a day at most, so no list outgrows the calendar.
    """
    person = F.col("patient_id") != schemas.PLACEHOLDER_PATIENT_ID
    histories = versions.where(person).groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct(*_VERSION))).alias("versions"))
    ordered = F.array_sort(F.collect_list(F.struct("admission_date", *[c for c in _ENCOUNTER if c != "admission_date"])))
    stays = facts.where(person).groupBy("patient_id").agg(F.transform(ordered, lambda e: F.struct(*[e[c].alias(c) for c in _ENCOUNTER])).alias("encounters"))
    return (histories.join(stays, "patient_id", "left")
            .select("patient_id", "versions", F.coalesce("encounters", F.array().cast(stays.schema["encounters"].dataType)).alias("encounters")))
