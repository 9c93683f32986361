"""How a batch day's summary changed as its files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import stay_days
from carestar.operators.cleaning import is_valid, type_raw
from carestar.operators.facts import average_2dp


def summary_revisions(raw: DataFrame) -> DataFrame:
    """One row for each batch day and arrival time of its lines, with the day's summary as of that time.

    At each arrival a patient's latest line of that moment takes over from the one before, so it changes the
    day's totals by the difference between the two. Running sums of the differences are the totals; no revision
    is computed from scratch. Lines that yield no fact count as zero.
    """
    counts = is_valid() & F.col("hospital").isNotNull() & F.col("disease").isNotNull()
    stay = stay_days("admission_date", "discharge_date")
    share = F.struct("source_seq", F.when(counts, 1).otherwise(0).cast("bigint").alias("n"),
                     F.when(counts, F.coalesce("treatment_cost", F.lit(0))).otherwise(0).cast("decimal(38,2)").alias("cost"),
                     F.when(counts, F.coalesce(stay, F.lit(0))).otherwise(0).cast("bigint").alias("stay"))
    latest = type_raw(raw).groupBy("batch_date", "patient_id", "received_at").agg(F.max(share).alias("s"))
    before = Window.partitionBy("batch_date", "patient_id").orderBy("received_at")
    changes = latest.select("batch_date", "received_at", *[(F.col(f"s.{c}") - F.coalesce(F.lag(f"s.{c}").over(before), F.lit(0))).alias(c) for c in ("n", "cost", "stay")])
    per_arrival = changes.groupBy("batch_date", "received_at").agg(*[F.sum(c).alias(c) for c in ("n", "cost", "stay")])
    # One row for each arrival of a day's files from here on.
    arrivals = Window.partitionBy("batch_date").orderBy("received_at")
    totals = per_arrival.select("batch_date", "received_at", F.row_number().over(arrivals).cast("bigint").alias("revision"),
                                *[F.sum(c).over(arrivals).alias(c) for c in ("n", "cost", "stay")])
    cost = F.col("cost").cast("decimal(18,2)")
    return totals.select(
        F.col("batch_date").alias("report_date"), "revision", "received_at", F.col("n").alias("total_rows_processed"), cost.alias("total_treatment_cost"),
        F.when(F.col("n") > 0, average_2dp("stay", "n")).otherwise(F.lit(0).cast("decimal(18,2)")).alias("avg_stay_days"),
        F.col("n").alias("unique_patients"), (cost - F.lag(cost).over(arrivals)).cast("decimal(18,2)").alias("cost_change"))
