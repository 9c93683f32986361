"""Per-patient encounter sequences: readmissions and care episodes.

Windows partition by patient over clean rows, which hold at most one row per patient and batch
day, so a window's size is bounded by the number of batch days even for the busiest patient.
The placeholder id of unidentified patients is excluded: its rows are different people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.schemas import PLACEHOLDER_PATIENT_ID


def _encounters(clean: DataFrame, excluded) -> DataFrame:
    return clean.where(~F.col("patient_id").isin(*excluded)) if excluded else clean


def readmissions(clean: DataFrame, max_gap: int = 30, excluded=(PLACEHOLDER_PATIENT_ID,)) -> DataFrame:
    """Encounters admitted 0..``max_gap`` days after the same patient's previous discharge."""
    w = Window.partitionBy("patient_id").orderBy("admission_date", "batch_date")
    prev = _encounters(clean, excluded).select(
        "patient_id", "batch_date", "admission_date",
        F.lag("discharge_date").over(w).alias("_prev_discharge"),
        F.lag("batch_date").over(w).alias("previous_batch"),
    )
    gap = F.datediff("admission_date", "_prev_discharge").cast("bigint")
    return (prev.where(F.col("previous_batch").isNotNull()).withColumn("gap_days", gap)
            .where((F.col("gap_days") >= 0) & (F.col("gap_days") <= max_gap))
            .select("patient_id", "batch_date", "previous_batch", "gap_days"))


def care_episodes(clean: DataFrame, max_gap: int = 30, excluded=(PLACEHOLDER_PATIENT_ID,)) -> DataFrame:
    """Chain encounters into episodes: an admission more than ``max_gap`` days after the latest
    earlier discharge starts a new episode."""
    w = Window.partitionBy("patient_id").orderBy("admission_date", "batch_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = _encounters(clean, excluded).select("patient_id", "batch_date", "admission_date", "discharge_date")
    latest = F.max("discharge_date").over(before)
    starts = latest.isNull() | (F.datediff("admission_date", latest) > max_gap)
    marked = rows.withColumn("_start", F.when(starts, 1).otherwise(0))
    numbered = marked.withColumn(
        "episode_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("patient_id", F.col("episode_no").cast("bigint").alias("episode_no")).agg(
        F.min("admission_date").alias("start_date"), F.max("discharge_date").alias("end_date"),
        F.count(F.lit(1)).alias("encounters"))
