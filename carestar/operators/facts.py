"""Treatment facts, the daily summary and the stakeholder alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.dimensions import member_lookup
from carestar.operators.keys import dense_ids, highest_key
from carestar.operators.scd2 import follow_history, open_versions, versions_of, with_version_start


MEMBER_KEYS = ("hospital_sk", "disease_sk", "admission_date_sk", "discharge_date_sk")


def factable(clean: DataFrame) -> DataFrame:
    """Clean rows that can become facts: a NULL hospital or disease matches no member."""
    return clean.where(F.col("hospital").isNotNull() & F.col("disease").isNotNull())


def _attach_members(rows: DataFrame, hospitals: DataFrame, diseases: DataFrame,
                    dates: DataFrame) -> DataFrame:
    """Swap hospital, disease and both date values for their surrogate keys (inner joins)."""
    h = member_lookup(hospitals, "hospital_sk", "hospital_name")
    s = member_lookup(diseases, "disease_sk", "disease_name")
    cal = member_lookup(dates, "date_sk", "date_value")
    adm = cal.select(F.col("date_value").alias("admission_date"), F.col("date_sk").alias("admission_date_sk"))
    dis = cal.select(F.col("date_value").alias("discharge_date"), F.col("date_sk").alias("discharge_date_sk"))
    return (
        rows.withColumnsRenamed({"hospital": "hospital_name", "disease": "disease_name"})
        .join(h, "hospital_name").join(s, "disease_name")
        .join(adm, "admission_date").join(dis, "discharge_date")
    )


def facts_for_day(clean_day: DataFrame, patients: DataFrame, hospitals: DataFrame,
                  diseases: DataFrame, dates: DataFrame) -> DataFrame:
    """One batch day's facts keyed by the patient's current version and the member keys."""
    cur = open_versions(versions_of(patients, clean_day)).select(
        "patient_id", "patient_sk", F.col("valid_from").alias("version_from"))
    rows = factable(clean_day).join(cur, "patient_id")
    return _attach_members(rows, hospitals, diseases, dates).select(*schemas.FACT_VIEW.fieldNames())


def facts_continued(start: DataFrame, clean: DataFrame, patients: DataFrame, hospitals: DataFrame,
                    diseases: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts of all days of the clean rows, each keyed by its patient's version after that day's load.

    ``start`` is the patient dimension before those days, ``patients`` the one after them.
    """
    rows = factable(follow_history(start, clean)).drop("opens")
    keys = patients.groupBy("patient_id", F.col("valid_from").alias("version_from")).agg(F.max("patient_sk").alias("patient_sk"))
    keyed = (rows.join(keys, ["patient_id", "version_from"])
             .withColumn("patient_sk", F.coalesce("known_sk", "patient_sk")).drop("known_sk"))
    return _attach_members(keyed, hospitals, diseases, dates).select(*schemas.FACT_VIEW.fieldNames())


def facts_of_versions(start: DataFrame, opened: DataFrame, clean: DataFrame, hospitals: DataFrame, diseases: DataFrame,
                      dates: DataFrame) -> DataFrame:
    """What ``facts_continued`` gives, without names and dates, from the versions that the days of the clean rows ``opened``.

    Rows have their member keys before they meet their patient's versions, so that no text is moved, and those with
    the same keys lie together, as they compress better then.
    """
    rows = (_attach_members(factable(clean), hospitals, diseases, dates)
            .select("patient_id", "batch_date", *MEMBER_KEYS, "stay_days", "treatment_cost", F.lit(True).alias("_fact"))
            .sortWithinPartitions("batch_date", *MEMBER_KEYS))
    version = [F.col("valid_from").alias("version_from"), "patient_sk", F.lit(False).alias("_fact")]
    # The version that was open before all those days comes first, whatever its dates are.
    versions = (open_versions(start).select("patient_id", F.lit(None).cast("date").alias("batch_date"), *version)
                .unionByName(opened.select("patient_id", F.col("valid_from").alias("batch_date"), *version)))
    so_far = (Window.partitionBy("patient_id").orderBy(F.col("batch_date").asc_nulls_first(), "_fact")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(versions, allowMissingColumns=True)
            .withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("version_from", "patient_sk")})
            .where(F.col("_fact")).drop("_fact"))


def facts_natural(clean: DataFrame) -> DataFrame:
    """Facts with natural names and the opening day of their patient version, without keys.

    For reports: every clean row with a hospital and a disease is a fact, because the versions
    and members are built from the clean rows themselves.
    """
    return (factable(with_version_start(clean)).drop("opens")
            .withColumnsRenamed({"hospital": "hospital_name", "disease": "disease_name"}))


def facts_with_versions(clean: DataFrame) -> DataFrame:
    """Natural facts with their version's age and gender (for models), which are those of the row that opened it."""
    so_far = Window.partitionBy("patient_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.last(F.when(F.col("opens"), F.struct("age", "gender")), ignorenulls=True).over(so_far)
    rows = with_version_start(clean).withColumn("_version", opening).withColumns({
        "version_age": F.col("_version.age"), "version_gender": F.col("_version.gender")})
    return factable(rows).drop("opens", "_version").withColumnsRenamed({"hospital": "hospital_name", "disease": "disease_name"})


def stored_facts(view: DataFrame, existing: DataFrame, now) -> DataFrame:
    """Fact table rows, clustered by day: ids after the highest existing id in (batch_date, patient_id) order."""
    columns = [c for c in schemas.FACT.fieldNames() if c in view.columns]
    rows = view.select(*columns).sortWithinPartitions("batch_date", *MEMBER_KEYS)
    keyed = dense_ids(rows, ["batch_date", "patient_id"], "treatment_fact_id", base=highest_key(existing, "treatment_fact_id"))
    return keyed.withColumn("inserted_at", F.lit(now).cast("timestamp_ntz")).select(*schemas.FACT.fieldNames())


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts that differ between two states of the fact view in anything but surrogate keys, with version and cost in each."""
    values = F.struct("version_from", "hospital_name", "disease_name", "admission_date", "discharge_date", "treatment_cost", "stay_days")
    key = ["patient_id", "batch_date"]
    both = before.select(*key, values.alias("b")).join(after.select(*key, values.alias("a")), key, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").otherwise("updated")
    return both.select(*key, change.alias("change"), F.col("b.version_from").alias("version_before"), F.col("a.version_from").alias("version_after"),
                       F.col("b.treatment_cost").alias("cost_before"), F.col("a.treatment_cost").alias("cost_after"))


def average_2dp(total, count):
    """``total / count`` rounded half away from zero to two decimals, exactly.

    ``total`` holds at most two decimals (stay sums are whole, costs are in cents), so it is
    scaled to whole cents and divided with integer division; no intermediate rounding occurs.
    """
    cents = (F.col(total).cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    n = F.col(count).cast("decimal(38,0)")
    halves = F.call_function("div", F.abs(cents) * F.lit(2) + n, n * F.lit(2))
    rounded = F.signum(cents).cast("bigint") * halves
    return (rounded.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def daily_summary(facts: DataFrame, days: DataFrame) -> DataFrame:
    """One row per day of ``days``: facts, total cost, average stay, distinct patients.

    Days without facts get zeros; the average is sum of stays over the fact count, rounded once. A patient has one
    fact a day at most, as one clean row, so counting a day's facts counts its patients.
    """
    agg = facts.groupBy(F.col("batch_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("treatment_cost").alias("cost"),
        F.sum("stay_days").alias("stay"),
        F.count("patient_id").alias("patients"),
    )
    out = days.select(F.col("batch_date").alias("report_date")).distinct().join(agg, "report_date", "left")
    return out.select(
        "report_date",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_rows_processed"),
        F.coalesce("cost", F.lit(0)).cast("decimal(18,2)").alias("total_treatment_cost"),
        F.coalesce(F.when(F.col("n") > 0, average_2dp("stay", "n")), F.lit(0)).cast("decimal(18,2)")
        .alias("avg_stay_days"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("unique_patients"),
    )


def summary_upsert(target: DataFrame, source: DataFrame, now) -> DataFrame:
    """Dates in ``source`` take its values and a new ``updated_at``; other dates keep theirs."""
    fresh = source.withColumn("updated_at", F.lit(now).cast("timestamp_ntz"))
    kept = target.join(source.select("report_date"), "report_date", "left_anti")
    return kept.unionByName(fresh.select(*kept.columns))


def summary_alert(summary: DataFrame, d) -> DataFrame:
    """The alert line for report date ``d``; no row when the summary has no row for it."""
    d = dt.date.fromisoformat(d) if isinstance(d, str) else d
    def fmt(c: str):
        return F.col(c).cast("decimal(18,2)").cast("string")

    return summary.where(F.col("report_date") == F.lit(d)).select(
        "report_date",
        F.concat(F.lit("Rows: "), F.col("total_rows_processed").cast("string"),
                 F.lit(", Total Cost: "), fmt("total_treatment_cost"),
                 F.lit(", Avg Stay: "), fmt("avg_stay_days")).alias("message"),
    )


def view_of_stored(facts: DataFrame, hospitals: DataFrame, diseases: DataFrame,
                   dates: DataFrame) -> DataFrame:
    """Stored fact rows with member names and dates put back next to their keys.

    The dimensions are stored files, so Spark sizes them from their files and broadcasts them
    under its own threshold without a counting job.
    """
    h = hospitals.select("hospital_sk", "hospital_name")
    s = diseases.select("disease_sk", "disease_name")
    cal = dates.select("date_sk", "date_value")
    adm = cal.select(F.col("date_sk").alias("admission_date_sk"), F.col("date_value").alias("admission_date"))
    dis = cal.select(F.col("date_sk").alias("discharge_date_sk"), F.col("date_value").alias("discharge_date"))
    return (facts.join(h, "hospital_sk").join(s, "disease_sk")
            .join(adm, "admission_date_sk").join(dis, "discharge_date_sk")
            .select(*schemas.FACT_VIEW.fieldNames()))
