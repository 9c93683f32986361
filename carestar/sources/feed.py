"""Landed encounter lines and their file manifest.

A landed file is a CSV whose header names its columns. The lines of all files live in one
table (one row per line, the nine text columns already bound by name) and the manifest keeps
each file's header. The header decides which of the nine source columns a file really
carries, and whether it can be loaded at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import null_token, parse_date

FEED_TABLE = "encounter_feed"
MANIFEST_TABLE = "feed_files"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All landed lines, one row per line, exact repeats kept."""
    return read_table(spark, source_dir, FEED_TABLE)


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed file: path, batch day, arrival time, header and declared size."""
    return read_table(spark, source_dir, MANIFEST_TABLE)


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def on_day(df: DataFrame, d, column: str = "batch_date") -> DataFrame:
    """Rows of batch day ``d`` (``None`` keeps all days); the filter reaches the Parquet scan."""
    return df if d is None else df.where(F.col(column) == _as_date(d))


def header_names(header: Column | str = "header") -> Column:
    """The header line split into its column names (exact text, no trimming)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.split(h, ",")


def header_flags(manifest: DataFrame) -> DataFrame:
    """Per file: one ``has_<column>`` flag per source column and ``loadable``.

    Names compare exactly (case-sensitive); a file is loadable only when both stay-date columns
    are present.
    """
    names = header_names()
    flags = {f"has_{c}": F.array_contains(names, c) for c in schemas.SOURCE_COLUMNS}
    loadable = F.lit(True)
    for c in schemas.REQUIRED_COLUMNS:
        loadable = loadable & flags[f"has_{c}"]
    return manifest.select("source_file", *[v.alias(k) for k, v in flags.items()],
                           loadable.alias("loadable"))


def with_header_flags(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach each line's header flags. Lines of files without a manifest row count as carrying
    the declared header (every flag true).
    """
    out = lines.join(header_flags(manifest), "source_file", "left")
    fill = {c: F.coalesce(F.col(c), F.lit(True)) for c in
            [f"has_{c}" for c in schemas.SOURCE_COLUMNS] + ["loadable"]}
    return out.withColumns(fill)


def project_to_source_schema(flagged: DataFrame) -> list[Column]:
    """Columns of the declared source schema: a column the header lacks is NULL."""
    return [F.when(F.col(f"has_{c}"), F.col(c)).cast("string").alias(c)
            for c in schemas.SOURCE_COLUMNS]


def evolve_schema(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every line projected onto the nine declared text columns, in declared order.

    Values of columns the file's header does not carry become NULL; extra header columns never
    reach the table; nothing is retyped or dropped.
    """
    flagged = with_header_flags(lines, manifest)
    return flagged.select("source_seq", "source_file", *project_to_source_schema(flagged))


def extract(lines: DataFrame, manifest: DataFrame, d=None, keep_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed raw rows of loadable files and the quarantined lines of the rest.

    Returns ``(rows, rejected)``. ``rows`` keeps the raw text of the nine columns except that
    null tokens become NULL, a column the header lacks is NULL, and the stay dates are parsed.
    ``rejected`` lists lines of files whose header lacks a stay-date column. With ``keep_line``
    both carry ``raw_line``, the nine texts exactly as landed, for quarantine tables.
    """
    lines = on_day(lines, d)
    manifest = on_day(manifest, d)
    flagged = with_header_flags(lines, manifest)
    extra = [raw_line().alias("raw_line")] if keep_line else []
    projected = [null_token(F.when(F.col(f"has_{c}"), F.col(c))).alias(c)
                 for c in schemas.SOURCE_COLUMNS]
    rows = (
        flagged.where(F.col("loadable"))
        .select("source_seq", "source_file", "batch_date", "received_at", *projected, *extra)
        .withColumns({
            "admission_date": parse_date("admission_date"),
            "discharge_date": parse_date("discharge_date"),
        })
        .select(*schemas.EXTRACTED.fieldNames(), *[e for e in (["raw_line"] if keep_line else [])])
    )
    rejected = (
        flagged.where(~F.col("loadable"))
        .select("source_seq", "source_file", "batch_date", F.lit("bad_header").alias("reason"), *extra)
    )
    return rows, rejected


def raw_line() -> Column:
    """The nine source texts of a line exactly as landed."""
    return F.struct(*[F.col(c) for c in schemas.SOURCE_COLUMNS])


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Lines landed per file, exact repeats included."""
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
