"""Raw to clean: typing, ranking duplicates, validity checks and quarantine reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import money, normalize_gender, record_hash, stay_days, trim_spaces, whole_number

# Rows of one (patient, batch day) group: the latest arrival wins, then the highest line number.
def latest_first() -> tuple[Column, ...]:
    return (F.col("received_at").desc_nulls_last(), F.col("source_seq").desc_nulls_last())


GROUP_KEYS = ("patient_id", "batch_date")
#: Rows of one day that are ranked and written together.
_PIECE = 250_000
#: Columns of raw rows that seldom repeat from row to row.
_DIFFERING = ("admission_date", "discharge_date", "source_seq", "treatment_cost", "patient_id", "patient_name")
REQUIRED = ("patient_id", "admission_date", "discharge_date")


def with_record_hash(rows: DataFrame) -> DataFrame:
    """Add the lineage hash of the nine source fields (after null tokens) and the batch day."""
    return rows.withColumn("record_hash", record_hash(*schemas.SOURCE_COLUMNS, "batch_date"))


def typed_columns() -> dict[str, Column]:
    """Clean-layer typing of the raw text columns."""
    return {
        "patient_id": whole_number("patient_id"),
        "patient_name": trim_spaces("patient_name"),
        "age": whole_number("age"),
        "gender": normalize_gender("gender"),
        "hospital": trim_spaces("hospital"),
        "disease": trim_spaces("disease"),
        "treatment_cost": money("treatment_cost"),
    }


def type_raw(raw: DataFrame) -> DataFrame:
    """Apply clean-layer typing; bad values become NULL and no row is dropped."""
    return raw.withColumns(typed_columns())


def dedup_latest(df: DataFrame, keys=GROUP_KEYS, order=None) -> DataFrame:
    """Keep one row per ``keys`` group: the first under ``order``. NULL keys form one group.

    Written as ``row_number() == 1`` so Spark plans a partial group limit before the shuffle:
    even a group holding a large share of all rows reaches the exchange as one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or latest_first()))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def is_valid() -> Column:
    out = F.lit(True)
    for c in REQUIRED:
        out = out & F.col(c).isNotNull()
    return out


def silver_rows(raw: DataFrame, most: int | None = None) -> DataFrame:
    """Clean rows from raw rows: rank by typed id, then drop winners lacking an id or a date, and type the rest.

    A group whose latest row is invalid is dropped even when an older row was valid. The lineage hash does not
    compress, so it is computed again from the winners instead of being moved with all rows. With ``most``,
    the highest number of raw rows on one day, the result is clustered by day, in as many pieces as that takes.
    """
    rows, keys = raw.drop("record_hash"), ["batch_date", "_id"]
    if most is not None:
        rows = _clustered(rows, most)
        keys.append("_piece")
    rows = rows.withColumn("_id", whole_number("patient_id"))
    return _as_clean(with_record_hash(dedup_latest(rows, keys).where(F.col("_id").isNotNull() & is_valid())))


def _clustered(rows: DataFrame, most: int) -> DataFrame:
    """Rows clustered by day, in as many pieces as ``most`` rows on one day take; a patient's rows of a day stay together.

    Rows that are alike lie together before they are moved, and what differs from row to row stands side by side, as
    both compress better then.
    """
    alike = [c for c in rows.columns if c not in _DIFFERING]
    return (rows.withColumn("_piece", F.pmod(F.hash(whole_number("patient_id")), F.lit(1 + most // _PIECE)))
            .sortWithinPartitions("batch_date", "hospital", "disease", "gender", "age")
            .select("_piece", *alike, *_DIFFERING).repartition("batch_date", "_piece"))


def _as_clean(winners: DataFrame) -> DataFrame:
    return (
        type_raw(winners)
        .withColumn("stay_days", stay_days("admission_date", "discharge_date"))
        .select(*schemas.CLEAN.fieldNames())
    )


def _reason(superseded: Column) -> Column:
    """Why a typed row is not clean (the first reason that applies), or NULL."""
    return (
        F.when(superseded, "superseded")
        .when(F.col("patient_id").isNull(), "no_patient_id")
        .when(F.col("admission_date").isNull(), "no_admission_date")
        .when(F.col("discharge_date").isNull(), "no_discharge_date")
    )


def with_latest(rows: DataFrame, most: int) -> DataFrame:
    """Extracted rows with ``latest``: whether a row is the one of its patient and day that counts.

    They come out clustered by day (``most`` rows at most on one), so that one move of the rows serves the raw table
    and the clean one.
    """
    rows = _clustered(rows, most).withColumn("_id", whole_number("patient_id"))
    group = Window.partitionBy("batch_date", "_id", "_piece").orderBy(*latest_first())
    return rows.withColumn("latest", F.row_number().over(group) == 1).drop("_id", "_piece")


def clean_of_latest(raw: DataFrame) -> DataFrame:
    """What ``silver_rows`` gives, from raw rows that carry ``latest``: no row is moved."""
    return _as_clean(raw.where(F.col("latest") & whole_number("patient_id").isNotNull() & is_valid()))


def rejected_of_latest(raw: DataFrame) -> DataFrame:
    """What ``rejected_rows`` gives, from raw rows that carry ``latest``: no row is moved."""
    typed = raw.withColumn("patient_id", whole_number("patient_id")).withColumn("reason", _reason(~F.col("latest")))
    return typed.where(F.col("reason").isNotNull()).select("source_seq", "source_file", "batch_date", "reason")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that is not the kept clean row, with the first reason that applies.

    The winner of each group is found with the skew-safe ``dedup_latest``; rows are then matched
    to winners on the full ranking key (group keys plus arrival time and line number), which
    spreads a hot group over many tasks. Of several exact copies of a winner one is kept. A
    ``raw_line`` column, when present, is carried along for the quarantine table.
    """
    carried = [c for c in ("raw_line",) if c in raw.columns]
    typed = type_raw(raw).select(
        "source_seq", "source_file", "batch_date", "received_at", *REQUIRED, *carried,
        F.coalesce(F.col("patient_id"), F.lit(0)).alias("_pid"),
        F.col("patient_id").isNull().alias("_pid_null"),
    )
    match_keys = ["_pid", "_pid_null", "batch_date", "received_at", "source_seq"]
    winners = dedup_latest(typed).select(*match_keys, F.lit(True).alias("_winner"))
    marked = typed.join(winners, match_keys, "left")
    copy_no = F.row_number().over(Window.partitionBy(*match_keys).orderBy(F.lit(1)))
    marked = marked.withColumn("_copy", F.when(F.col("_winner"), copy_no))
    return (
        marked.withColumn("reason", _reason(F.col("_winner").isNull() | (F.col("_copy") > 1)))
        .where(F.col("reason").isNotNull())
        .select("source_seq", "source_file", "batch_date", "reason", *carried)
    )
