"""Link raw lines that lack a usable patient id to the patient most likely meant.

Candidates are known patients (clean rows, placeholder excluded) profiled by their canonical name
(surrounding white space removed, lower-cased): the ages and hospitals seen with that name.
Lines and profiles meet on the canonical name, an equi-join, so every candidate with that name is
considered and none is capped. Each candidate is scored on age distance and hospital agreement;
the best score wins, ties going to the smaller patient id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import canonical_name, null_token, trim_spaces, whole_number
from carestar.schemas import PLACEHOLDER_PATIENT_ID


def unlinked_lines(lines: DataFrame) -> DataFrame:
    """Lines whose patient id is missing, unparseable or the placeholder, with a usable name."""
    pid = whole_number(null_token("patient_id"))
    return lines.where(pid.isNull() | (pid == PLACEHOLDER_PATIENT_ID)).select(
        "source_seq", "source_file", "batch_date", null_token("patient_id").alias("raw_patient_id"),
        canonical_name(null_token("patient_name")).alias("name_key"),
        whole_number(null_token("age")).alias("age"), trim_spaces(null_token("hospital")).alias("hospital"),
    ).where(F.col("name_key").isNotNull() & (F.length("name_key") > 0))


def patient_profiles(clean: DataFrame) -> DataFrame:
    """Per (patient, canonical name): ages seen and hospitals seen."""
    known = clean.where(F.col("patient_id") != PLACEHOLDER_PATIENT_ID)
    per_hospital = known.groupBy("patient_id", canonical_name("patient_name").alias("name_key"), "hospital").agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), F.count(F.lit(1)).alias("n"))
    return per_hospital.where(F.col("name_key").isNotNull())


def link(lines: DataFrame, clean: DataFrame, max_age_gap: int = 2) -> DataFrame:
    """Best candidate patient per unlinked line, with its score and the number of candidates."""
    probe = unlinked_lines(lines)
    prof = patient_profiles(clean)
    j = probe.join(prof.withColumnRenamed("hospital", "p_hospital"), "name_key")
    age_gap = F.when(F.col("age").isNull() | F.col("min_age").isNull(), F.lit(None)).otherwise(
        F.greatest(F.col("min_age") - F.col("age"), F.col("age") - F.col("max_age"), F.lit(0)))
    score = (F.lit(2.0)
             + F.when(F.col("hospital") == F.col("p_hospital"), 1.0).otherwise(0.0)
             + F.when(age_gap.isNull(), 0.0).when(age_gap <= max_age_gap, 1.0 - age_gap / (max_age_gap + 1))
             .otherwise(-1.0))
    scored = j.withColumn("score", score).groupBy("source_seq", "source_file", "batch_date", "raw_patient_id",
                                                  "patient_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("source_seq", "source_file", "batch_date")
    ranked = scored.withColumn("candidates", F.count(F.lit(1)).over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("patient_id"))))
    return ranked.where((F.col("_r") == 1) & (F.col("score") > 2.0)).select(
        "source_seq", "source_file", "batch_date", "raw_patient_id",
        F.col("patient_id").alias("linked_patient_id"), "score", "candidates")
