"""Named jobs: each reads a source folder of Parquet tables and returns a DataFrame.

A source folder holds the landed lines (``encounter_feed``), their manifest (``feed_files``)
and the state left by earlier loads (``patient_history``, ``legacy_hospitals``,
``legacy_diseases``, ``summary_history``, ``task_runs``). Jobs that write tables use a fresh
warehouse folder under ``spark.sql.warehouse.dir`` (or ``carestar.warehouse.dir``) unless one is
given, so runs never mix.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import normalize_gender, null_token, parse_date, record_hash, stay_days, trim_spaces, whole_number
from carestar.operators import approx, episodes, history, quality, records, reports, revisions, sharing
from carestar.operators.cleaning import dedup_latest, rejected_rows, silver_rows, with_record_hash
from carestar.operators.dimensions import merge_dates, merge_members, role_dates
from carestar.operators.facts import (
    daily_summary as summarize,
    changed_facts,
    facts_natural,
    summary_alert as alert,
    summary_upsert as upsert,
)
from carestar.operators.keys import dense_ids
from carestar.operators.scd2 import apply_day, continue_history, detect_changes as changes, in_effect
from carestar.plans import batches, merging, stages
from carestar.sources.feed import evolve_schema as evolve, extract, on_day, read_lines, read_manifest, read_table
from carestar.session import own_session, small_splits
from carestar.sources.tables import Warehouse


# ---------------------------------------------------------------- shared inputs


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """A fresh warehouse folder for one run over ``source_dir`` (or the given ``root``)."""
    if root is not None:
        return Warehouse(spark, root)
    base = spark.conf.get("carestar.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return Warehouse(spark, f"{base.rstrip('/')}/carestar/{digest}/{uuid.uuid4().hex[:12]}", new=True)


def newest_day(spark: SparkSession, source_dir: str) -> dt.date:
    """The latest batch day of the feed (one value)."""
    return read_lines(spark, source_dir).agg(F.max("batch_date")).first()[0]


def _day_or_newest(spark, source_dir, d):
    if d is None:
        return newest_day(spark, source_dir)
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def raw_of(spark: SparkSession, source_dir: str, d=None, now=None) -> DataFrame:
    """Raw rows (extracted, hashed, stamped) of day ``d`` or of every day, computed lazily."""
    rows, _ = extract(read_lines(spark, source_dir), read_manifest(spark, source_dir), d)
    return stages.raw_rows(rows, now or stages.now_ntz())


def clean_of(spark: SparkSession, source_dir: str, d=None) -> DataFrame:
    """Clean rows of day ``d`` or of every day, computed lazily from the landed lines."""
    return silver_rows(raw_of(spark, source_dir, d))


def clean_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows of every day, clustered by day for writing."""
    most = read_lines(spark, source_dir).groupBy("batch_date").count().agg(F.max("count")).first()[0] or 0
    return silver_rows(raw_of(spark, source_dir), most)


def write_clean(wh: Warehouse, source_dir: str) -> None:
    """Write the clean rows of every day into the warehouse."""
    with small_splits(wh.spark):
        wh.write_partitioned(clean_by_day(wh.spark, source_dir), stages.CLEAN, clustered=True)


def facts_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact view with natural names (no surrogate keys) over every batch day."""
    return facts_natural(clean_of(spark, source_dir))


# ---------------------------------------------------------------- landing and cleaning


def extract_batch(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """Typed raw rows of one batch day's loadable files (default: the newest day).

    Lines read per file and the quarantined lines of unloadable files are written alongside.
    """
    from carestar.sources.feed import lines_per_file

    d = _day_or_newest(spark, source_dir, d)
    lines = on_day(read_lines(spark, source_dir), d)
    rows, rejected = extract(lines, read_manifest(spark, source_dir), d, keep_line=True)
    wh = warehouse_for(spark, source_dir, root)
    lines_per_file(lines).write.mode("overwrite").parquet(wh.path(f"extract/{d.isoformat()}/lines_per_file"))
    rejected.write.mode("overwrite").parquet(wh.path(f"extract/{d.isoformat()}/quarantine"))
    return rows.drop("raw_line")


def bronze_load(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """Land one day into the raw table and return the stored partition."""
    d = _day_or_newest(spark, source_dir, d)
    wh = warehouse_for(spark, source_dir, root)
    stages.bronze_stage(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir), d)
    return stages.read(wh, stages.RAW, [d])


def silver_clean(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """Land and clean one day; return the stored clean partition."""
    d = _day_or_newest(spark, source_dir, d)
    wh = warehouse_for(spark, source_dir, root)
    stages.bronze_stage(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir), d)
    stages.silver_stage(wh, d)
    return stages.read(wh, stages.CLEAN, [d])


def csv_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Export the clean rows of every day as CSV (one folder per day) and read them back."""
    from carestar.sources.csv_files import export_clean, read_clean_export

    wh = warehouse_for(spark, source_dir, root)
    path = wh.path("export/clean_csv")
    with small_splits(spark):
        export_clean(clean_by_day(spark, source_dir), path)
    return read_clean_export(spark, path)


def evolve_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line projected onto the nine declared source columns."""
    return evolve(read_lines(spark, source_dir), read_manifest(spark, source_dir))


def coerce_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission and discharge text of every line parsed under the accepted formats."""
    lines = read_lines(spark, source_dir)
    return lines.select("source_seq", F.col("admission_date").alias("admission_raw"),
                        F.col("discharge_date").alias("discharge_raw"),
                        parse_date(null_token("admission_date")).alias("admission_date"),
                        parse_date(null_token("discharge_date")).alias("discharge_date"))


def record_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage hash of every line for its batch day."""
    lines = read_lines(spark, source_dir)
    fields = [null_token(c) for c in schemas.SOURCE_COLUMNS]
    fields[6] = parse_date(fields[6])
    fields[7] = parse_date(fields[7])
    return lines.select("source_seq", "batch_date", record_hash(*fields, "batch_date").alias("record_hash"))


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, hospital and disease of every line without surrounding spaces."""
    lines = read_lines(spark, source_dir)
    return lines.select("source_seq", *[trim_spaces(c).alias(c) for c in ("patient_name", "hospital", "disease")])


def safe_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id, age and cost of every line typed; unparseable values become NULL."""
    from carestar.functions import money

    lines = read_lines(spark, source_dir)
    return lines.select("source_seq", whole_number(null_token("patient_id")).alias("patient_id"),
                        whole_number(null_token("age")).alias("age"),
                        money(null_token("treatment_cost")).alias("treatment_cost"))


def normalize_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sex code of every line mapped to M, F or U."""
    lines = read_lines(spark, source_dir)
    return lines.select("source_seq", F.col("gender").alias("gender_raw"), normalize_gender("gender").alias("gender"))


def stay_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length of stay of every line whose two dates parse."""
    d = coerce_dates(spark, source_dir).where(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    return d.select("source_seq", "admission_date", "discharge_date",
                    stay_days("admission_date", "discharge_date").alias("stay_days"))


def require_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines carrying a typed patient id and both stay dates."""
    lines = read_lines(spark, source_dir)
    typed = lines.select("source_seq", whole_number(null_token("patient_id")).alias("patient_id"),
                         parse_date(null_token("admission_date")).alias("admission_date"),
                         parse_date(null_token("discharge_date")).alias("discharge_date"))
    return typed.dropna(subset=["patient_id", "admission_date", "discharge_date"])


def dedup_latest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest line per typed patient id and batch day, before any validity check."""
    lines = read_lines(spark, source_dir)
    typed = lines.select(whole_number(null_token("patient_id")).alias("patient_id"), "batch_date",
                         "source_seq", "received_at")
    return dedup_latest(typed)


def null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-value tokens of the nine text columns replaced by NULL, with a count per line."""
    return quality.null_tokens_report(read_lines(spark, source_dir))


def quarantine_rejects(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every landed line that does not become the kept clean row, with the reason.

    The quarantine table (partitioned by batch day) keeps the raw line next to the reason; the
    returned rows are read back from it.
    """
    lines, manifest = read_lines(spark, source_dir), read_manifest(spark, source_dir)
    rows, rejected = extract(lines, manifest, keep_line=True)
    raw = with_record_hash(rows).withColumn("ingested_at", F.lit(stages.now_ntz()).cast("timestamp_ntz"))
    quarantine = rejected.unionByName(rejected_rows(raw))
    wh = warehouse_for(spark, source_dir, root)
    wh.write_partitioned(quarantine, "quarantine")
    return wh.read("quarantine", quarantine.schema).select("source_seq", "source_file", "batch_date", "reason")


# ---------------------------------------------------------------- feed checks


def header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.header_check(read_manifest(spark, source_dir))


def manifest_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.manifest_reconcile(read_manifest(spark, source_dir), read_lines(spark, source_dir))


def exact_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.exact_repeats(read_lines(spark, source_dir))


def late_files(spark: SparkSession, source_dir: str, cutoff_hours: int = 30) -> DataFrame:
    return quality.late_files(read_manifest(spark, source_dir), read_lines(spark, source_dir), cutoff_hours)


def restated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.restated_lines(read_lines(spark, source_dir))


def feed_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.feed_quality(read_lines(spark, source_dir))


def hospital_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.hospital_name_variants(read_lines(spark, source_dir))


def placeholder_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.placeholder_share(read_lines(spark, source_dir))


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.volume_anomalies(read_lines(spark, source_dir))


def approx_frequent_patients(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return approx.frequent_patients(read_lines(spark, source_dir), share)


# ---------------------------------------------------------------- legacy state


def _legacy(spark, source_dir):
    return (read_table(spark, source_dir, "legacy_hospitals"), read_table(spark, source_dir, "legacy_diseases"),
            read_table(spark, source_dir, "patient_history"))


def backfill_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy hospital and disease members, each keyed (existing keys kept)."""
    hosp, dis, _ = _legacy(spark, source_dir)
    h = history.backfill_member_keys(hosp, "hospital_sk", "hospital_name")
    d = history.backfill_member_keys(dis, "disease_sk", "disease_name")
    return h.select(F.lit("hospital").alias("kind"), F.col("hospital_sk").alias("member_sk"),
                    F.col("hospital_name").alias("member_name")).unionByName(
        d.select(F.lit("disease").alias("kind"), F.col("disease_sk").alias("member_sk"),
                 F.col("disease_name").alias("member_name")))


def backfill_patient_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.backfill_patient_keys(read_table(spark, source_dir, "patient_history"))


def max_key(spark: SparkSession, source_dir: str) -> DataFrame:
    hosp, dis, hist = _legacy(spark, source_dir)
    return history.dimension_max_keys({"patient_history": (hist, "patient_sk"),
                                       "legacy_hospitals": (hosp, "hospital_sk"),
                                       "legacy_diseases": (dis, "disease_sk")})


def dim_hospital_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    hosp, _, _ = _legacy(spark, source_dir)
    keyed = history.backfill_member_keys(hosp, "hospital_sk", "hospital_name")
    names = clean_of(spark, source_dir).select(F.col("hospital").alias("hospital_name"))
    return merge_members(keyed, names, "hospital_sk", "hospital_name")


def dim_disease_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    _, dis, _ = _legacy(spark, source_dir)
    keyed = history.backfill_member_keys(dis, "disease_sk", "disease_name")
    names = clean_of(spark, source_dir).select(F.col("disease").alias("disease_name"))
    return merge_members(keyed, names, "disease_sk", "disease_name")


def dim_date_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_dates(spark.createDataFrame([], schemas.DIM_DATE), clean_of(spark, source_dir))


def union_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return role_dates(clean_of(spark, source_dir))


def history_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.history_integrity(read_table(spark, source_dir, "patient_history"))


def dimension_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    hosp, dis, hist = _legacy(spark, source_dir)
    return (quality.dimension_key_check("legacy_hospitals", hosp, "hospital_sk", "hospital_name")
            .unionByName(quality.dimension_key_check("legacy_diseases", dis, "disease_sk", "disease_name"))
            .unionByName(quality.dimension_key_check("patient_history", hist, "patient_sk")))


def detect_changes(spark: SparkSession, source_dir: str, d=None) -> DataFrame:
    d = _day_or_newest(spark, source_dir, d)
    hist = read_table(spark, source_dir, "patient_history")
    return changes(hist, clean_of(spark, source_dir, d))


def scd2_apply(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """The legacy patient dimension after day ``d``, written as a new version of the table."""
    d = _day_or_newest(spark, source_dir, d)
    hist = history.backfill_patient_keys(read_table(spark, source_dir, "patient_history"))
    wh = warehouse_for(spark, source_dir, root)
    path = wh.path(f"dim_patient/as_of={d.isoformat()}")
    apply_day(hist, clean_of(spark, source_dir, d), d).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.DIM_PATIENT).parquet(path)


def scd2_continue_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The legacy patient dimension carried through every batch day, written to the warehouse."""
    hist = history.backfill_patient_keys(read_table(spark, source_dir, "patient_history"))
    wh = warehouse_for(spark, source_dir, root)
    wh.replace_table(continue_history(hist, clean_of(spark, source_dir)), stages.DIM_PATIENT)
    return stages.read(wh, stages.DIM_PATIENT)


def dimension_history_rebuild(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The patient dimension rebuilt in one pass from the existing history and every clean day, as a new version of the table."""
    wh = warehouse_for(spark, source_dir, root)
    wh.replace_table(read_table(spark, source_dir, "patient_history"), stages.DIM_PATIENT)
    stored = history.backfill_patient_keys(stages.read(wh, stages.DIM_PATIENT))
    return wh.replace_table(continue_history(stored, clean_of(spark, source_dir)), stages.DIM_PATIENT)


def fact_star_join(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """One day's facts against the legacy dimensions after merging the clean data; the day's
    fact partition is replaced and read back."""
    from carestar.operators.facts import facts_for_day

    d = _day_or_newest(spark, source_dir, d)
    wh = warehouse_for(spark, source_dir, root)
    write_clean(wh, source_dir)
    clean, clean_day = stages.read(wh, stages.CLEAN), stages.read(wh, stages.CLEAN, [d])
    hosp, dis, hist = _legacy(spark, source_dir)
    patients = apply_day(history.backfill_patient_keys(hist), clean_day, d)
    hospitals = merge_members(history.backfill_member_keys(hosp, "hospital_sk", "hospital_name"),
                              clean.select(F.col("hospital").alias("hospital_name")), "hospital_sk", "hospital_name")
    diseases = merge_members(history.backfill_member_keys(dis, "disease_sk", "disease_name"),
                             clean.select(F.col("disease").alias("disease_name")), "disease_sk", "disease_name")
    view = facts_for_day(clean_day, patients, hospitals, diseases, merge_dates(spark.createDataFrame([], schemas.DIM_DATE), clean)).select(
        "patient_sk", "hospital_sk", "disease_sk", "admission_date_sk", "discharge_date_sk", "patient_id", "treatment_cost", "stay_days", "batch_date")
    wh.replace_day(view, "fact_star", d)
    return wh.read("fact_star", view.schema)


def fact_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.version_as_of(clean_of(spark, source_dir), read_table(spark, source_dir, "patient_history"))


def summary_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stored summaries merged with freshly computed ones; the summary table is rewritten."""
    target = read_table(spark, source_dir, "summary_history")
    wh = warehouse_for(spark, source_dir, root)
    wh.replace_table(upsert(target, daily_summary(spark, source_dir), stages.now_ntz()), stages.SUMMARY)
    return stages.read(wh, stages.SUMMARY)


def summary_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.summary_diff(read_table(spark, source_dir, "summary_history"), daily_summary(spark, source_dir))


def task_run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.task_run_stats(read_table(spark, source_dir, "task_runs"))


def resume_runs(spark: SparkSession, source_dir: str, end_date="2024-12-31") -> DataFrame:
    return quality.resume_runs(read_table(spark, source_dir, "task_runs"), end_date)


# ---------------------------------------------------------------- star schema


def run_batches(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run every batch day into a fresh warehouse; return the stored fact view."""
    wh = warehouse_for(spark, source_dir, root)
    batches.run_batches(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir))
    return batches.stored_view(wh)


def load_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rows read, quarantined, landed, cleaned and turned into facts per batch day."""
    wh = warehouse_for(spark, source_dir, root)
    return batches.run_batches(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir))


def gold_rebuild(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild gold in one pass from the clean rows of every day; return the stored fact view."""
    wh = warehouse_for(spark, source_dir, root)
    write_clean(wh, source_dir)
    return batches.gold_rebuild(wh)


def gold_build(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """Load every day before ``d`` (default: the newest), then model ``d`` incrementally."""
    d = _day_or_newest(spark, source_dir, d)
    wh = warehouse_for(spark, source_dir, root)
    stages.reject_stale_day(wh, d)
    lines, manifest = read_lines(spark, source_dir), read_manifest(spark, source_dir)
    batches.run_batches(wh, lines.where(F.col("batch_date") < F.lit(d)), manifest.where(F.col("batch_date") < F.lit(d)))
    stages.bronze_stage(wh, lines, manifest, d)
    stages.silver_stage(wh, d)
    stages.gold_stage(wh, d)
    return batches.stored_view(wh, [d])


def gold_takeover(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load every batch day on top of the star schema that earlier loads left; return the facts with their keys.

    Stored members and versions keep their keys, and those without one get one before any day is loaded.
    """
    hosp, dis, hist = _legacy(spark, source_dir)
    wh = warehouse_for(spark, source_dir, root)
    batches.adopt_star(wh, hist, hosp, dis, read_table(spark, source_dir, "summary_history"))
    batches.run_batches(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir))
    return batches.facts_by_clean_row(wh)


def apply_corrections(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load all files but the corrections, then the corrections on top; return the facts that they changed."""
    lines, manifest = read_lines(spark, source_dir), read_manifest(spark, source_dir)
    wh = warehouse_for(spark, source_dir, root)
    regular = ~F.col("source_file").endswith("_correction.csv")
    batches.run_batches(wh, lines.where(regular), manifest.where(regular))
    before, parts = batches.stored_view(wh), wh.parts(stages.FACT)
    batches.run_batches(wh, lines, manifest)
    # A day whose facts were not written again has no changed ones.
    written = [d for d, part in wh.parts(stages.FACT).items() if parts.get(d) != part]
    return changed_facts(before.where(F.col("batch_date").isin(written)), batches.stored_view(wh, written))


def merge_hospital_members(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load every batch day, then merge hospitals that differ only in spelling; return the members that went."""
    wh = warehouse_for(spark, source_dir, root)
    batches.run_batches(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir))
    return merging.merge_hospitals(wh)


def patient_record_export(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load every batch day, then write one nested record for each patient; return the stored records."""
    wh = warehouse_for(spark, source_dir, root)
    batches.run_batches(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir))
    return wh.replace_table(records.patient_records(stages.read(wh, stages.DIM_PATIENT), batches.stored_view(wh, by_patient=True)), "patient_records")


def rerun_batch(spark: SparkSession, source_dir: str, d=None, root: str | None = None) -> DataFrame:
    """Load every day, rerun day ``d`` end to end, and compare every table before and after."""
    from carestar.plans.rerun import rerun_and_compare

    d = _day_or_newest(spark, source_dir, d)
    wh = warehouse_for(spark, source_dir, root)
    return rerun_and_compare(wh, read_lines(spark, source_dir), read_manifest(spark, source_dir), d)


def assign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense fact ids 1..n in (batch_date, patient_id) order."""
    facts = facts_of(spark, source_dir).select("patient_id", "batch_date")
    return dense_ids(facts, ["batch_date", "patient_id"], "treatment_fact_id").select(
        "treatment_fact_id", "patient_id", "batch_date")


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return summarize(facts_of(spark, source_dir), read_lines(spark, source_dir).select("batch_date"))


def summary_alert(spark: SparkSession, source_dir: str, d=None) -> DataFrame:
    d = _day_or_newest(spark, source_dir, d)
    return alert(daily_summary(spark, source_dir), d)


def summary_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every batch day's summary after each arrival of its files."""
    return revisions.summary_revisions(raw_of(spark, source_dir))


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_of(spark, source_dir)
    return clean.groupBy("patient_id", "patient_name", "age", "gender").agg(
        F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"),
        F.count_distinct("batch_date").alias("batches"))


def patient_as_of(spark: SparkSession, source_dir: str, t=None) -> DataFrame:
    """Patient versions in effect on ``t`` (default: the newest batch day)."""
    from carestar.operators.scd2 import versions_from_clean

    t = _day_or_newest(spark, source_dir, t)
    versions = versions_from_clean(clean_of(spark, source_dir), keyed=False)
    return in_effect(versions, t).select("patient_id", "patient_name", "age", "gender", "valid_from")


def version_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    from carestar.operators.scd2 import versions_from_clean

    return reports.version_churn(versions_from_clean(clean_of(spark, source_dir), keyed=False))


# ---------------------------------------------------------------- reports


def kpi_cost_by_disease(spark: SparkSession, source_dir: str, d=None) -> DataFrame:
    return reports.cost_by_disease(facts_of(spark, source_dir), d)


def kpi_avg_stay_by_hospital(spark: SparkSession, source_dir: str, d=None) -> DataFrame:
    return reports.avg_stay_by_hospital(facts_of(spark, source_dir), d)


def kpi_daily_flow(spark: SparkSession, source_dir: str, d=None) -> DataFrame:
    return reports.daily_flow(facts_of(spark, source_dir), d)


def kpi_top_hospitals(spark: SparkSession, source_dir: str, k: int = 10, d=None) -> DataFrame:
    return reports.top_hospitals(facts_of(spark, source_dir), k, d)


def daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_census(facts_of(spark, source_dir))


def stay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stay_distribution(facts_of(spark, source_dir))


def cost_by_hospital_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cost_by_hospital_month(facts_of(spark, source_dir))


def monthly_disease_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_disease_trend(facts_of(spark, source_dir))


def cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cost_outliers(facts_of(spark, source_dir))


def late_encounters(spark: SparkSession, source_dir: str, threshold: int = 30) -> DataFrame:
    return reports.late_encounters(clean_of(spark, source_dir), threshold)


def sample_by_hospital(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return reports.sample_facts(facts_of(spark, source_dir), fraction, seed)


def approx_distinct_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.distinct_patients(facts_of(spark, source_dir))


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.cost_quantiles(facts_of(spark, source_dir))


def hospital_case_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and costs of each hospital against those expected from its diseases and ages."""
    return reports.case_mix(facts_of(spark, source_dir).withColumn("age_band", sharing.age_band()))


def overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays of one patient that overlap."""
    return reports.overlapping_stays(facts_of(spark, source_dir))


def shared_extract(spark: SparkSession, source_dir: str, k: int = 5, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Write the facts that may leave the organisation, and how many were left out; return the extract.

    The same ``secret`` gives a person the same pseudonym in every extract. Without one a fresh secret is drawn and
    forgotten, so that nobody can link the extract to patients or to other extracts.
    """
    wh = warehouse_for(spark, source_dir, root)
    with small_splits(spark):
        grouped = wh.replace_table(sharing.grouped_for_sharing(facts_of(spark, source_dir)), "sharing/input")
        sizes = wh.replace_table(sharing.group_sizes(grouped), "sharing/groups")
        extract_rows = wh.replace_table(sharing.shareable(grouped, sizes, secret or secrets.token_hex(32), k), "sharing/extract")
    kept, left_out = F.sum(F.when(F.col("patients") >= k, F.col("facts")).otherwise(0)), F.sum(F.when(F.col("patients") < k, F.col("facts")).otherwise(0))
    wh.replace_table(sizes.agg(kept.alias("facts_kept"), left_out.alias("facts_left_out")), "sharing/report")
    return extract_rows


def readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.readmissions(clean_of(spark, source_dir))


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return episodes.care_episodes(clean_of(spark, source_dir))


# ---------------------------------------------------------------- models and linkage


def stay_prediction(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Predicted stay for facts from November on, trained on earlier facts; the model is saved."""
    from carestar.operators.facts import facts_with_versions
    from carestar.operators.models import predict_stay

    wh = warehouse_for(spark, source_dir, root)
    return predict_stay(facts_with_versions(clean_of(own_session(spark), source_dir)), wh.path("models/stay"))


def cost_prediction(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Predicted cost for priced facts from November on, trained on earlier facts; the model is saved."""
    from carestar.operators.facts import facts_with_versions
    from carestar.operators.models import predict_cost

    wh = warehouse_for(spark, source_dir, root)
    return predict_cost(facts_with_versions(clean_of(own_session(spark), source_dir)), wh.path("models/cost"))


def readmission_risk(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Readmission risk of every discharge from a logistic model; the model is saved."""
    from carestar.operators.models import readmission_risk as score

    wh = warehouse_for(spark, source_dir, root)
    return score(clean_of(own_session(spark), source_dir), wh.path("models/readmission"))


def patient_record_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines without a usable patient id linked to the most likely known patient."""
    from carestar.operators.linkage import link

    return link(read_lines(spark, source_dir), clean_of(spark, source_dir))
