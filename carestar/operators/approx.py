"""Sketch-based statistics, and exact quantiles from counts per distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import month_start, null_token, whole_number


def distinct_patients(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per hospital and admission month."""
    return facts.groupBy("hospital_name", month_start("admission_date").alias("month")).agg(
        F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("patients_est"))


def cost_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per disease, with the exact count."""
    priced = facts.where(F.col("treatment_cost").isNotNull())
    q = F.percentile_approx("treatment_cost", [0.5, 0.9, 0.99], accuracy)
    agg = priced.groupBy("disease_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("disease_name", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                            for i, name in enumerate(("p50", "p90", "p99"))])


def frequent_patients(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Patient ids holding more than ``share`` of all lines (typed ids; NULL ignored).

    Counted exactly with map-side partial aggregation, which collapses even a placeholder id
    holding a third of the rows to one partial count per task before the shuffle.
    """
    ids = lines.select(whole_number(null_token("patient_id")).alias("patient_id"))
    total = lines.count()
    counts = ids.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("lines_est"))
    return counts.where(F.col("lines_est") > F.lit(total * share))


def nearest_rank_value(df: DataFrame, group: str, value: str, q: float) -> DataFrame:
    """Exact nearest-rank ``q`` quantile per group: the value at position ceil(q * n) of the
    group's ``n`` values sorted ascending. Returns ``group``, ``value`` per group.

    Rows are first counted per distinct value, which happens before the shuffle; the quantile is the first
    value whose running count reaches the position.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumns({"_upto": F.sum("n").over(Window.partitionBy(group).orderBy(value)),
                                 "_all": F.sum("n").over(Window.partitionBy(group))})
    return ranked.where(F.col("_upto") >= F.ceil(F.col("_all") * F.lit(q))).groupBy(group).agg(F.min(value).alias(value))
