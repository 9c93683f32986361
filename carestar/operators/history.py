"""Legacy dimension repair and point-in-time lookups against a type-2 patient dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.keys import backfill_keys, max_key


def backfill_member_keys(dim: DataFrame, key: str, name: str) -> DataFrame:
    """Key the members that have none after the highest key, by name (code points, NULL last)."""
    return backfill_keys(dim, key, [F.col(name).asc_nulls_last()], bounded=True)


def backfill_patient_keys(history: DataFrame) -> DataFrame:
    """Key patient versions that have none after the highest key, in a stated version order."""
    order = [
        F.coalesce(F.col("patient_id"), F.lit(0)),
        F.coalesce(F.col("valid_from"), F.lit(dt.date(1900, 1, 1))),
        F.col("valid_to"),
        F.col("patient_name").asc_nulls_first(),
        F.col("age").asc_nulls_first(),
        F.col("gender").asc_nulls_first(),
        F.col("is_current"),
    ]
    return backfill_keys(history, "patient_sk", order, bounded=False).select(*schemas.DIM_PATIENT.fieldNames())


def backfill_date_keys(dates: DataFrame) -> DataFrame:
    """Key the dates that have no key after the highest key, in date order."""
    return backfill_keys(dates, "date_sk", ["date_value"]).select(*schemas.DIM_DATE.fieldNames())


def dimension_max_keys(named: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Highest key per named table (0 when empty or all NULL)."""
    out = None
    for table, (df, key) in named.items():
        row = max_key(df, key).select(F.lit(table).alias("table_name"), "max_key")
        out = row if out is None else out.unionByName(row)
    return out


def version_as_of(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Each clean row with the patient version in effect on its admission date.

    One left join on the patient id with the validity range as a join condition; among several
    matches the latest ``valid_from`` then the greatest key wins (clean rows are unique per
    patient and day, so the ranking window is per row). Rows without a version keep NULL
    version columns.
    """
    rows = clean.select("patient_id", "batch_date", "admission_date")
    v = history.select(F.col("patient_id").alias("_pid"), "patient_sk", F.col("valid_from").alias("version_from"),
                       "valid_to", F.col("patient_name").alias("version_name"), F.col("age").alias("version_age"))
    cond = ((rows.patient_id == v._pid) & (v.version_from <= rows.admission_date)
            & (rows.admission_date < v.valid_to))
    j = rows.join(v, cond, "left")
    w = Window.partitionBy("patient_id", "batch_date").orderBy(
        F.col("version_from").desc_nulls_last(), F.col("patient_sk").desc_nulls_last())
    return j.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "patient_id", "batch_date", "admission_date", "patient_sk", "version_from", "version_name", "version_age")
