"""Structured Streaming over arriving encounter files.

Landed files appear in a folder as Parquet files of feed lines (one file or folder per landed
file), and the file source picks them up oldest first, a bounded number per micro-batch. Each
query keeps its progress in a checkpoint folder, so a stopped query resumes where it stopped:
no file is processed twice and none is skipped.

* ``land`` appends raw rows to a partitioned file sink, exactly once through the sink's log;
  lines of files whose header lacks a stay date go to a quarantine sink.
* ``maintain_clean`` ranks the lines of a micro-batch against the stored winner of every (patient, batch
  day) group and upserts the clean table and the daily summary for the days it touched; a later
  correction can replace a winner, and an invalid new winner removes the group's clean row.
* ``late_lines`` and ``hourly_arrivals`` are streaming aggregations upserted into small tables
  (one row per batch day, one row per arrival hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestar import schemas
from carestar.functions import null_token, parse_date, stay_days
from carestar.operators.cleaning import dedup_latest, is_valid, typed_columns, with_record_hash
from carestar.operators.facts import daily_summary, factable
from carestar.session import ensure_checkpoint_dir
from carestar.sources.feed import header_flags
from carestar.sources.tables import Warehouse

SUMMARY_ROW = schemas._fields("report_date date, total_rows_processed bigint, total_treatment_cost decimal(18,2), "
                           "avg_stay_days decimal(18,2), unique_patients bigint")
#: Clean rows with what ranks them.
RANKED = T.StructType([*schemas.CLEAN, *schemas._fields("received_at timestamp_ntz, source_seq bigint")])
LATE_LINES = schemas._fields("batch_date date, on_time bigint, late bigint, last_arrival timestamp_ntz")
HOURLY_ARRIVALS = schemas._fields("window_start timestamp_ntz, lines bigint, files bigint, batch_days bigint")


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 50) -> DataFrame:
    """Feed lines of files as they land, oldest file first."""
    return (spark.readStream.schema(schemas.FEED_LINE).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(landing).select(*schemas.FEED_LINE.fieldNames()))


def _flagged(stream: DataFrame, manifest: DataFrame) -> DataFrame:
    flags = header_flags(manifest)
    out = stream.join(flags, "source_file", "left")
    fill = {c: F.coalesce(F.col(c), F.lit(True)) for c in [f"has_{c}" for c in schemas.SOURCE_COLUMNS] + ["loadable"]}
    return out.withColumns(fill)


def _extracted(flagged: DataFrame) -> DataFrame:
    cols = [null_token(F.when(F.col(f"has_{c}"), F.col(c))).alias(c) for c in schemas.SOURCE_COLUMNS]
    return (flagged.where(F.col("loadable"))
            .select("source_seq", "source_file", "batch_date", "received_at", *cols)
            .withColumns({"admission_date": parse_date("admission_date"),
                          "discharge_date": parse_date("discharge_date")}))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land(spark: SparkSession, landing: str, manifest: DataFrame, out: str, checkpoints: str,
         files_per_trigger: int = 50) -> None:
    """Land every available file into the raw sink (partitioned by batch day) and quarantine."""
    flagged = _flagged(line_stream(spark, landing, files_per_trigger), manifest)
    raw = with_record_hash(_extracted(flagged)).withColumn("ingested_at", F.localtimestamp()).select(
        *schemas.RAW.fieldNames())
    rejected = flagged.where(~F.col("loadable")).select("source_seq", "source_file", "batch_date",
                                                         F.lit("bad_header").alias("reason"))
    q1 = (raw.writeStream.format("parquet").partitionBy("batch_date").option("path", f"{out}/raw").option("compression", "zstd")
          .option("checkpointLocation", f"{checkpoints}/raw").trigger(availableNow=True).start())
    q2 = (rejected.writeStream.format("parquet").partitionBy("batch_date").option("path", f"{out}/raw_rejects")
          .option("checkpointLocation", f"{checkpoints}/raw_rejects").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)


def maintain_clean(spark: SparkSession, landing: str, manifest: DataFrame, out: str, checkpoints: str,
                   files_per_trigger: int = 50) -> None:
    """Keep the clean table and the daily summary current as files arrive.

    The winner of a (patient, batch day) group is its latest arrival, then the highest line number. The stored
    winners carry both, so each micro-batch ranks its lines against those of its days and rewrites these days.
    Winners that fail the validity check are kept apart, since they still outrank earlier lines.
    """
    ensure_checkpoint_dir(spark, f"{checkpoints}/rdd")
    wh = Warehouse(spark, out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # At most one value for each batch day; days whose files cannot be loaded get a summary row, too.
        days = sorted(r[0] for r in batch.select("batch_date").distinct().collect())
        if not days:
            return
        arrived = with_record_hash(_extracted(batch)).withColumns(typed_columns()).withColumn(
            "stay_days", stay_days("admission_date", "discharge_date")).select(*RANKED.fieldNames())
        stored = wh.read("clean", RANKED, days).unionByName(wh.read("invalid_winners", RANKED, days))
        winners = dedup_latest(stored.unionByName(arrived)).persist()
        with wh.published_together():
            wh.replace_days(winners.where(is_valid()), "clean", days)
            wh.replace_days(winners.where(~is_valid()), "invalid_winners", days)
            upsert_summary(wh, wh.read("clean", schemas.CLEAN, days), spark.createDataFrame([(d,) for d in days], "batch_date date"))
        winners.unpersist()

    q = (_flagged(line_stream(spark, landing, files_per_trigger), manifest).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{checkpoints}/clean").trigger(availableNow=True).start())
    _run(q)


def upsert_summary(wh: Warehouse, clean: DataFrame, days: DataFrame) -> None:
    """Replace the summary rows of ``days`` with those of their ``clean`` rows, zeros for a day without any."""
    named = factable(clean).withColumnsRenamed({"hospital": "hospital_name", "disease": "disease_name"})
    _upsert_table(wh, "daily_summary", ["report_date"], SUMMARY_ROW)(daily_summary(named, days), 0)


def _upsert_table(wh: Warehouse, name: str, keys: list[str], schema):
    """A function that replaces the rows of a small table whose keys a micro-batch holds."""
    def fn(batch: DataFrame, batch_id: int) -> None:
        current = wh.read(name, schema)
        wh.replace_table(current.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*schema.fieldNames())), name)
    return fn


def late_lines(spark: SparkSession, landing: str, out: str, checkpoints: str, delay_hours: int = 24,
               files_per_trigger: int = 50) -> None:
    """Per batch day, lines arriving on time and late (after the day's end plus ``delay_hours``)."""
    ensure_checkpoint_dir(spark, f"{checkpoints}/rdd")
    lines = line_stream(spark, landing, files_per_trigger)
    deadline = F.date_add("batch_date", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(delay_hours))
    late = F.col("received_at") > deadline
    agg = lines.groupBy("batch_date").agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"), F.max("received_at").alias("last_arrival"))
    q = (agg.writeStream.outputMode("update").foreachBatch(_upsert_table(Warehouse(spark, out), "late_lines", ["batch_date"], LATE_LINES))
         .option("checkpointLocation", f"{checkpoints}/late_lines").trigger(availableNow=True).start())
    _run(q)


def hourly_arrivals(spark: SparkSession, landing: str, out: str, checkpoints: str,
                    files_per_trigger: int = 50) -> None:
    """Lines, files and batch days per one-hour arrival window (tumbling, aligned to the hour).

    The state keeps one row per hour with the small sets of files and days seen in it, so it
    grows with the calendar, not with the lines.
    """
    ensure_checkpoint_dir(spark, f"{checkpoints}/rdd")
    lines = line_stream(spark, landing, files_per_trigger)
    agg = lines.groupBy(F.window("received_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
        F.size(F.collect_set("batch_date")).cast("bigint").alias("batch_days"))
    agg = agg.select(F.col("window.start").alias("window_start"), "lines", "files", "batch_days")
    q = (agg.writeStream.outputMode("update")
         .foreachBatch(_upsert_table(Warehouse(spark, out), "hourly_arrivals", ["window_start"], HOURLY_ARRIVALS))
         .option("checkpointLocation", f"{checkpoints}/hourly_arrivals").trigger(availableNow=True).start())
    _run(q)
