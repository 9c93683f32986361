"""Checks on the landed feed, its manifest, legacy tables and the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import (
    canonical_name,
    money,
    normalize_gender,
    null_token,
    parse_date,
    trim_spaces,
    whole_number,
)
from carestar.sources.feed import header_names


def header_check(manifest: DataFrame) -> DataFrame:
    """Per file: expected columns it misses, extra columns, reordering and loadability."""
    expected = F.array(*[F.lit(c) for c in schemas.SOURCE_COLUMNS])
    names = header_names()
    present_in_header_order = F.filter(names, lambda x: F.array_contains(expected, x))
    present_in_expected_order = F.filter(expected, lambda x: F.array_contains(names, x))
    missing = F.array_sort(F.filter(expected, lambda x: ~F.array_contains(names, x)))
    extra = F.array_sort(F.filter(names, lambda x: ~F.array_contains(expected, x)))
    loadable = F.lit(True)
    for c in schemas.REQUIRED_COLUMNS:
        loadable = loadable & F.array_contains(names, c)
    return manifest.select(
        "source_file", "batch_date", missing.alias("missing"), extra.alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        loadable.alias("loadable"),
    )


def manifest_reconcile(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared line count against lines landed, per file (manifest rows and landed-only files)."""
    landed = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.min("batch_date").alias("_day"))
    j = manifest.select("source_file", "batch_date", "declared_rows").join(landed, "source_file", "full")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    status = (F.when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == landed_rows, "ok").otherwise("mismatch"))
    return j.select(
        "source_file", F.coalesce("batch_date", "_day").alias("batch_date"), "declared_rows",
        landed_rows.alias("landed_rows"), (landed_rows - F.col("declared_rows")).alias("difference"),
        status.alias("status"),
    )


def exact_repeats(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once (equal in every column, NULL equal to NULL)."""
    shown = ["source_seq", "source_file", "batch_date"]
    others = [c for c in lines.columns if c not in shown]
    # 128 bits stand for the other columns, which need not be moved then.
    content = [F.xxhash64(F.lit(seed), *others, *[F.col(c).isNull() for c in others]).alias(f"_{seed}") for seed in (0, 1)]
    counted = lines.select(*shown, *content).groupBy(*shown, "_0", "_1").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("source_seq", "source_file", "batch_date", "copies")


def seconds_between(start, end):
    """Seconds from one zone-less timestamp to another, whatever the session's time zone does in between."""
    part = lambda unit: F.extract(F.lit(unit), end - start).cast("double")
    return part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")


def late_files(manifest: DataFrame, lines: DataFrame, cutoff_hours: int = 30) -> DataFrame:
    """Files received more than ``cutoff_hours`` after the midnight starting their batch day."""
    start = F.col("batch_date").cast("timestamp_ntz")
    over = seconds_between(start, F.col("received_at")) - F.lit(cutoff_hours * 3600.0)
    late = manifest.withColumn("_over", over).where(F.col("_over") > 0)
    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return late.join(counts, "source_file", "left").select(
        "source_file", "batch_date", "received_at",
        F.floor(F.col("_over") / 3600).cast("bigint").alias("hours_late"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("source_file").endswith("_correction.csv").alias("is_correction"),
    )


def null_tokens_report(lines: DataFrame) -> DataFrame:
    """Lines with missing-value tokens replaced by NULL and the number replaced per line."""
    nulled = sum(F.when(F.col(c).isin(*schemas.NULL_TOKENS), 1).otherwise(0) for c in schemas.SOURCE_COLUMNS)
    return lines.select("source_seq", *[null_token(c).alias(c) for c in schemas.SOURCE_COLUMNS],
                        nulled.cast("bigint").alias("nulled"))


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per batch day, counts of each kind of defect in the raw lines (repeats included)."""
    t = {c: null_token(c) for c in schemas.SOURCE_COLUMNS}
    adm, dis = parse_date(t["admission_date"]), parse_date(t["discharge_date"])
    per_day = lines.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(t["patient_id"].isNull()).alias("no_patient_id"),
        F.count_if(t["patient_id"].isNotNull() & whole_number(t["patient_id"]).isNull()).alias("bad_patient_id"),
        F.count_if(t["admission_date"].isNotNull() & adm.isNull()).alias("bad_admission"),
        F.count_if(t["discharge_date"].isNotNull() & dis.isNull()).alias("bad_discharge"),
        F.count_if(t["discharge_date"].isNull()).alias("no_discharge"),
        F.count_if(t["age"].isNotNull() & whole_number(t["age"]).isNull()).alias("bad_age"),
        F.count_if(t["treatment_cost"].isNotNull() & money(t["treatment_cost"]).isNull()).alias("bad_cost"),
        F.count_if(normalize_gender(t["gender"]) == "U").alias("unknown_gender"),
        F.count_if(adm.isNotNull() & dis.isNotNull() & (dis < adm)).alias("negative_stay"),
        # Rows sharing a line number are copies of one line.
        F.count_distinct("source_seq").alias("_distinct"),
    )
    return per_day.withColumn("repeats", F.col("lines") - F.col("_distinct")).drop("_distinct")


def hospital_name_variants(lines: DataFrame) -> DataFrame:
    """Raw hospital spellings that differ only in surrounding white space or letter case."""
    h = lines.where(F.col("hospital").isNotNull()).select("hospital", canonical_name("hospital").alias("canonical"))
    per = h.groupBy("canonical", "hospital").agg(F.count(F.lit(1)).alias("n"))
    grouped = per.groupBy("canonical").agg(
        F.array_sort(F.collect_list("hospital")).alias("variants"), F.sum("n").cast("bigint").alias("lines"))
    return grouped.where(F.size("variants") > 1)


def placeholder_share(lines: DataFrame, placeholder: int = schemas.PLACEHOLDER_PATIENT_ID) -> DataFrame:
    """Share of lines filed under the placeholder patient id, per trimmed hospital and month."""
    pid = whole_number(null_token("patient_id"))
    agg = lines.groupBy(trim_spaces("hospital").alias("hospital"),
                        F.trunc("batch_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(pid == placeholder).alias("placeholder"))
    return agg.withColumn("share", (F.col("placeholder") / F.col("lines")).cast("double"))


def restated_lines(lines: DataFrame) -> DataFrame:
    """Pairs of a correction-file line and an earlier line of the same day it restates.

    Lines pair on batch day and on the unchanged texts of patient id and admission date; the
    earlier line must have arrived earlier.
    """
    base = lines.select("source_seq", "source_file", "batch_date", "received_at",
                        F.col("patient_id").alias("pid"), F.col("admission_date").alias("adm"),
                        "discharge_date", "treatment_cost").where(F.col("pid").isNotNull() & F.col("adm").isNotNull())
    # Copies of a line go before the join, as pairs can be many more than lines.
    corr = base.where(F.col("source_file").endswith("_correction.csv")).distinct().alias("c")
    earlier = base.drop("source_file").distinct().alias("e")
    j = corr.join(earlier, ["batch_date", "pid", "adm"]).where(F.col("e.received_at") < F.col("c.received_at"))
    return j.select(
        F.col("c.source_seq").alias("correction_seq"), F.col("e.source_seq").alias("earlier_seq"),
        "batch_date", F.col("pid").alias("patient_id"),
        (~F.col("c.treatment_cost").eqNullSafe(F.col("e.treatment_cost"))).alias("cost_changed"),
        (~F.col("c.discharge_date").eqNullSafe(F.col("e.discharge_date"))).alias("discharge_changed"),
    )


def volume_anomalies(lines: DataFrame, window_days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Batch days whose line count departs from the previous ``window_days`` calendar days.

    Days without lines count 0. The window runs over one row per calendar day, so its size is
    bounded by the calendar, not by the data volume.
    """
    per_day = lines.groupBy("batch_date").agg(F.count(F.lit(1)).alias("lines"))
    span = per_day.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("batch_date"))
    daily = calendar.join(per_day, "batch_date", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    w = Window.orderBy("batch_date").rowsBetween(-window_days, -1)
    stats = daily.select(
        "batch_date", F.col("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("lines").over(w).alias("mean"),
        F.stddev_pop("lines").over(w).alias("sd"),
    ).where(F.col("_n") == window_days)
    z = F.when(F.col("sd") != 0, (F.col("lines") - F.col("mean")) / F.col("sd"))
    return stats.select("batch_date", "lines", "mean", "sd", z.alias("z"),
                        F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("anomaly"))


def dimension_key_check(table: str, df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Missing or repeated keys (and names, for member tables) of one dimension table."""
    out = df.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 0).select(F.lit("null_key").alias("problem"), F.lit(None).cast("string").alias("value"),
                                       "row_count")
    rep_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(
        F.col("row_count") > 1).select(F.lit("repeated_key").alias("problem"),
                                       F.col(key).cast("string").alias("value"), "row_count")
    parts = [out, rep_key]
    if name is not None:
        rep_name = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("row_count")).where(
            F.col("row_count") > 1).select(F.lit("repeated_name").alias("problem"),
                                           F.col(name).alias("value"), "row_count")
        null_name = df.where(F.col(name).isNull()).agg(F.count(F.lit(1)).alias("row_count")).where(
            F.col("row_count") > 0).select(F.lit("null_name").alias("problem"),
                                           F.lit(None).cast("string").alias("value"), "row_count")
        parts += [rep_name, null_name]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(F.lit(table).alias("table_name"), "problem", "value",
                         F.col("row_count").cast("bigint").alias("row_count"))


def history_integrity(history: DataFrame) -> DataFrame:
    """Patients of a type-2 dimension whose history is broken, with the problems found."""
    open_end = F.lit(dt.date(9999, 12, 31))
    nonempty = F.col("valid_from") < F.col("valid_to")
    w = Window.partitionBy("patient_id").orderBy("valid_from", "valid_to").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_end = F.max(F.when(nonempty, F.col("valid_to"))).over(w)
    rows = history.withColumn("_overlap", nonempty & (F.col("valid_from") < prior_end))
    per = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("_current"),
        F.count_if(F.col("is_current") & (F.col("valid_to") != open_end)).alias("_not_open"),
        F.count_if(F.col("valid_to") < F.col("valid_from")).alias("_inverted"),
        F.count_if(F.col("_overlap")).alias("_overlap"),
        F.count_if(F.col("patient_sk").isNull()).alias("_null_key"),
    )
    checks = [
        ("current_not_open", F.col("_not_open") > 0),
        ("inverted", F.col("_inverted") > 0),
        ("many_current", F.col("_current") > 1),
        ("no_current", F.col("_current") == 0),
        ("null_key", F.col("_null_key") > 0),
        ("overlap", F.col("_overlap") > 0),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return per.select("patient_id", F.col("versions").cast("bigint").alias("versions"),
                      F.array_sort(problems).alias("problems")).where(F.size("problems") > 0)


def summary_diff(stored: DataFrame, computed: DataFrame, since=dt.date(2024, 1, 1)) -> DataFrame:
    """Stored summary rows whose figures differ from freshly computed ones, and stored dates from
    ``since`` on that the feed no longer produces."""
    measures = ["total_rows_processed", "total_treatment_cost", "avg_stay_days", "unique_patients"]
    s = stored.select("report_date", *[F.col(m).alias("s_" + m) for m in measures])
    c = computed.select("report_date", *[F.col(m).alias("c_" + m) for m in measures], F.lit(True).alias("_c"))
    j = s.join(c, "report_date", "left")
    same = F.lit(True)
    for m in measures:
        same = same & F.col("s_" + m).eqNullSafe(F.col("c_" + m))
    status = (F.when(F.col("_c").isNull() & (F.col("report_date") >= F.lit(since))
                     & (F.year("report_date") == F.year(F.lit(since))), "not_in_feed")
              .when(F.col("_c").isNotNull() & ~same, "differs"))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "report_date", "status",
        F.col("s_total_rows_processed").alias("stored_rows"), F.col("c_total_rows_processed").alias("computed_rows"),
        F.col("s_total_treatment_cost").alias("stored_cost"), F.col("c_total_treatment_cost").alias("computed_cost"),
    )


def task_run_stats(runs: DataFrame) -> DataFrame:
    """Per task: tries, retries, failures, run dates and the median duration in seconds."""
    secs = seconds_between(F.col("started_at"), F.col("ended_at"))
    return runs.groupBy("task").agg(
        F.count("started_at").alias("tries"),
        F.count_if(F.col("try_number") > 1).alias("retries"),
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_distinct("run_date").alias("run_dates"),
        F.median(secs).cast("double").alias("median_seconds"),
    )


def resume_runs(runs: DataFrame, end_date=dt.date(2024, 12, 31)) -> DataFrame:
    """Run dates that still need work and the task to restart each from.

    A task's latest try is its row with the greatest start (never-started rows count as earliest).
    """
    end_date = dt.date.fromisoformat(end_date) if isinstance(end_date, str) else end_date
    w = Window.partitionBy("run_date", "task").orderBy(
        F.col("started_at").desc_nulls_last(), F.col("try_number").desc())
    latest = runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("run_date", "task", "state")
    span = runs.agg(F.min("run_date").alias("lo"))
    order = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(t).alias("task")) for i, t in enumerate(schemas.TASK_ORDER)])
    grid = (span.where(F.col("lo") <= F.lit(end_date)).select(F.explode(F.sequence("lo", F.lit(end_date))).alias("run_date"))
            .select("run_date", F.explode(order).alias("t")).select("run_date", "t.pos", "t.task"))
    status = grid.join(latest, ["run_date", "task"], "left")
    pending = status.where(F.col("state").isNull() | (F.col("state") != "success"))
    first = pending.groupBy("run_date").agg(F.min(F.struct("pos", "task", "state")).alias("f"))
    return first.select("run_date", F.col("f.task").alias("restart_task"), F.col("f.state").alias("last_state"))
