"""Reports over treatment facts: KPIs, census, distributions and trends.

Each report takes the fact view (natural names and dates per fact) and an optional batch day,
and aggregates with partial (map-side) aggregation; windows only ever run over aggregated rows,
whose number is bounded by the calendar and the member counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import canonical_name, month_start
from carestar.operators.facts import average_2dp


def _day(facts: DataFrame, d=None) -> DataFrame:
    if d is None:
        return facts
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return facts.where(F.col("batch_date") == F.lit(d))


def _money_sum(c: str = "treatment_cost"):
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")


def cost_by_disease(facts: DataFrame, d=None) -> DataFrame:
    """Total cost (NULL costs skipped, 0.00 if none) and fact count per disease."""
    return _day(facts, d).groupBy("disease_name").agg(
        _money_sum().alias("total_cost"), F.count(F.lit(1)).alias("facts"))


def avg_stay_by_hospital(facts: DataFrame, d=None) -> DataFrame:
    """Average stay per hospital, rounded half-up once to two decimals; negatives included."""
    agg = _day(facts, d).groupBy("hospital_name").agg(
        F.sum("stay_days").alias("_stay"), F.count(F.lit(1)).alias("facts"))
    return agg.select("hospital_name", average_2dp("_stay", "facts").alias("avg_stay_days"), "facts")


def daily_flow(facts: DataFrame, d=None) -> DataFrame:
    """Admissions and discharges per calendar date; a same-day stay counts once in each."""
    roles = F.explode(F.array(
        F.struct(F.col("admission_date").alias("flow_date"), F.lit(1).alias("a"), F.lit(0).alias("b")),
        F.struct(F.col("discharge_date").alias("flow_date"), F.lit(0).alias("a"), F.lit(1).alias("b")),
    ))
    return (_day(facts, d).select(roles.alias("r")).select("r.*")
            .groupBy("flow_date")
            .agg(F.sum("a").cast("bigint").alias("admissions"), F.sum("b").cast("bigint").alias("discharges")))


def top_hospitals(facts: DataFrame, k: int = 10, d=None) -> DataFrame:
    """The ``k`` hospitals with the most distinct patients; ties by name in code-point order."""
    agg = _day(facts, d).groupBy("hospital_name").agg(F.count_distinct("patient_id").alias("patients"))
    order = [F.col("patients").desc(), F.col("hospital_name").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "hospital_name", F.col("patients").cast("bigint").alias("patients"))


def daily_census(facts: DataFrame) -> DataFrame:
    """Inpatients present at midnight per hospital and date (admission <= x < discharge).

    Each stay adds +1 on its admission date and -1 on its discharge date; a running sum per
    hospital over the distinct event dates gives the census, which is then spread over the days
    until the next event. Work grows with the number of event dates, not with stay lengths.
    """
    stays = facts.where(F.col("admission_date") < F.col("discharge_date"))
    deltas = stays.select("hospital_name", F.col("admission_date").alias("d"), F.lit(1).alias("delta")).unionByName(
        stays.select("hospital_name", F.col("discharge_date").alias("d"), F.lit(-1).alias("delta")))
    events = deltas.groupBy("hospital_name", "d").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("hospital_name").orderBy("d")
    running = events.select(
        "hospital_name", "d",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("census"),
        F.lead("d").over(w).alias("next_d"),
    ).where((F.col("census") > 0) & F.col("next_d").isNotNull())
    days = F.explode(F.sequence(F.col("d"), F.date_sub(F.col("next_d"), 1)))
    return running.select("hospital_name", days.alias("census_date"), F.col("census").cast("bigint").alias("census"))


STAY_BUCKETS = (("negative", None, -1), ("0", 0, 0), ("1", 1, 1), ("2-3", 2, 3), ("4-7", 4, 7),
                ("8-14", 8, 14), ("15-30", 15, 30), ("31+", 31, None))


def stay_bucket(c: str = "stay_days"):
    out = None
    for name, lo, hi in STAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def stay_distribution(facts: DataFrame) -> DataFrame:
    """Length-of-stay histogram per disease with each bucket's share of the disease's facts."""
    agg = facts.where(F.col("stay_days").isNotNull()).groupBy(
        "disease_name", stay_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("facts"))
    total = F.sum("facts").over(Window.partitionBy("disease_name"))
    return agg.withColumn("share", (F.col("facts") / total).cast("double"))


def cost_by_hospital_month(facts: DataFrame) -> DataFrame:
    """Facts, total cost and average cost per hospital and admission month."""
    agg = facts.groupBy("hospital_name", month_start("admission_date").alias("month")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("treatment_cost").alias("_cost"),
        F.count("treatment_cost").alias("_priced"))
    return agg.select(
        "hospital_name", "month", "facts",
        F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(18,2)").alias("total_cost"),
        F.when(F.col("_priced") > 0, average_2dp("_cost", "_priced")).alias("avg_cost"),
    )


def monthly_disease_trend(facts: DataFrame) -> DataFrame:
    """Facts per disease and batch month, with the change from the calendar month before."""
    agg = facts.groupBy("disease_name", month_start("batch_date").alias("month")).agg(
        F.count(F.lit(1)).alias("facts"))
    prev = agg.select("disease_name", F.add_months("month", 1).alias("month"), F.col("facts").alias("prev_facts"))
    out = agg.join(prev, ["disease_name", "month"], "left")
    return out.select("disease_name", "month", "facts",
                      F.coalesce("prev_facts", F.lit(0)).cast("bigint").alias("prev_facts"),
                      (F.col("facts") - F.coalesce("prev_facts", F.lit(0))).cast("bigint").alias("change"))


def version_churn(versions: DataFrame) -> DataFrame:
    """How many patients have 1, 2, 3... versions (zero-length versions included)."""
    per = versions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("versions"))
    return per.groupBy("versions").agg(F.count(F.lit(1)).alias("patients"))


def late_encounters(clean: DataFrame, threshold: int = 30) -> DataFrame:
    """Per batch day: clean encounters, those admitted more than ``threshold`` days earlier, and
    the largest lag."""
    lag = F.datediff("batch_date", "admission_date")
    return clean.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(lag > threshold).alias("late"),
        F.max(lag).cast("bigint").alias("max_lag"),
    )


def sample_facts(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each fact kept independently with probability ``fraction``, decided by a hash of its key
    and the seed, so the sample does not depend on partitioning or reading order."""
    u = F.pmod(F.xxhash64(F.lit(seed), "patient_id", "batch_date"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return facts.where(u < fraction).select("hospital_name", "patient_id", "batch_date",
                                            "treatment_cost", "stay_days")


def cost_outliers(facts: DataFrame, q: float = 0.99) -> DataFrame:
    """Facts whose cost exceeds their disease's exact nearest-rank ``q`` percentile cost."""
    from carestar.operators.approx import nearest_rank_value

    priced = facts.where(F.col("treatment_cost").isNotNull())
    threshold = nearest_rank_value(priced, "disease_name", "treatment_cost", q).withColumnRenamed(
        "treatment_cost", "threshold")
    return priced.join(threshold, "disease_name").where(F.col("treatment_cost") > F.col("threshold")).select(
        "patient_id", "batch_date", "disease_name", "treatment_cost",
        F.col("threshold").cast("decimal(18,2)").alias("threshold"))


def case_mix(facts: DataFrame) -> DataFrame:
    """Per hospital, actual stays and costs divided by what the mix of diseases and age bands leads one to expect.

    A fact's expected values are the means over all facts of its disease and age band (``age_band``). Facts are
    summed per hospital, disease and band first, so only those sums are joined. Facts without a cost or with a negative stay are left out.
    """
    cells = facts.where(F.col("treatment_cost").isNotNull() & (F.col("stay_days") >= 0)).groupBy("hospital_name", "disease_name", "age_band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stay_days").cast("double").alias("stay"), F.sum("treatment_cost").cast("double").alias("cost"))
    alike = Window.partitionBy("disease_name", "age_band")
    expected = {f"{c}_expected": F.col("n") * F.sum(c).over(alike) / F.sum("n").over(alike) for c in ("stay", "cost")}
    ratio = lambda c: F.try_divide(F.sum(c), F.sum(f"{c}_expected"))
    return cells.withColumns(expected).groupBy("hospital_name").agg(
        F.sum("n").alias("encounters"), ratio("stay").alias("stay_ratio"), ratio("cost").alias("cost_ratio"))


def overlapping_stays(facts: DataFrame) -> DataFrame:
    """Pairs of a patient's stays that cover at least one common night, with the number of common nights.

    Placeholder patients are left out. A stay covers the nights from admission up to the day before discharge.
    """
    stays = facts.where((F.col("patient_id") != schemas.PLACEHOLDER_PATIENT_ID) & (F.col("admission_date") < F.col("discharge_date"))).select(
        "patient_id", "batch_date", "admission_date", "discharge_date", canonical_name("hospital_name").alias("hospital"))
    a, b = stays.alias("a"), stays.alias("b")
    common = F.datediff(F.least("a.discharge_date", "b.discharge_date"), F.greatest("a.admission_date", "b.admission_date"))
    return a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.batch_date") < F.col("b.batch_date")) & (common > 0)).select(
        "a.patient_id", F.col("a.batch_date").alias("first_batch"), F.col("b.batch_date").alias("second_batch"),
        common.cast("bigint").alias("nights"), (F.col("a.hospital") == F.col("b.hospital")).alias("same_hospital"))
