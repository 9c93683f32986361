"""CSV files: reading landed files by header and exporting the clean table.

Landed files may order, add or drop columns, so a header decides where each of the nine source
columns sits. All files go through one CSV scan with a positional schema wide enough for the
widest header; Spark drops each file's header line, and a join with the manifest then binds each
source column to its position in that file's own header. Nothing about the files passes through
Spark's driver.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar import schemas
from carestar.functions import null_token
from carestar.sources.feed import header_names

# CSV dialect shared by writer and reader: a header line, quoted fields with doubled quotes,
# surrounding spaces kept, NULL as an empty field (an empty string is written as "").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "",
}
# What the reader puts for a quoted empty field, to tell it from NULL.
_EMPTY = "\u0000"


def read_landed(spark: SparkSession, root: str, manifest: DataFrame, width: int,
                file_id=None) -> tuple[DataFrame, DataFrame]:
    """Read every landed CSV under ``root`` by its header; return ``(rows, unreadable)``.

    ``manifest`` gives each file's identity and header; by default the identity is the path
    relative to ``root``, and ``file_id`` (a function of the file path column) can derive it
    otherwise. Files whose header lacks a stay-date column are reported in ``unreadable`` with a
    reason and not read; standard columns a header lacks are NULL; extra columns are dropped;
    null tokens become NULL.
    """
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    reader = spark.read.schema(positional)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    base = root.rstrip("/") + "/"
    lines = reader.option("enforceSchema", "true").option("recursiveFileLookup", "true").csv(root)
    path = F.col("_metadata.file_path")
    relative = F.substring_index(F.url_decode(path), base.split(":")[-1].lstrip("/"), -1)
    ident = file_id(path) if file_id is not None else relative
    lines = lines.withColumn("source_file", ident)
    # Each source column's place in a file's header is looked up once for the file, not for each of its lines.
    places = {c: F.nullif(F.array_position(header_names(), F.lit(c)).cast("int"), F.lit(0)) for c in schemas.SOURCE_COLUMNS}
    loadable = reduce(and_, [places[c].isNotNull() for c in schemas.REQUIRED_COLUMNS])
    files = manifest.select("source_file", "batch_date", loadable.alias("loadable"), *[at.alias(f"_at_{c}") for c, at in places.items()])
    fields = [F.col(f"_c{i}") for i in range(width)]
    cols = [null_token(F.elt(F.col(f"_at_{c}"), *fields)).alias(c) for c in schemas.SOURCE_COLUMNS]
    rows = lines.join(files.where("loadable"), "source_file").select("source_file", "batch_date", *cols)
    unreadable = files.where(~F.col("loadable")).select(
        "source_file", "batch_date", F.lit("header lacks a stay-date column").alias("reason"))
    return rows, unreadable


def export_clean(clean: DataFrame, path: str) -> None:
    """Write clean rows as header-bearing CSV, one folder per batch day, replacing any earlier
    export. NULL is an empty field and an empty string a quoted empty field."""
    writer = clean.write.mode("overwrite").partitionBy("batch_date").option("dateFormat", "yyyy-MM-dd")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_clean_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back by header with the clean table's declared types."""
    reader = spark.read.schema(schemas.CLEAN).option("enforceSchema", "false").option("dateFormat", "yyyy-MM-dd")
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    rows = reader.option("emptyValue", _EMPTY).csv(path)
    return rows.select([F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                        if f.dataType == T.StringType() else f.name for f in schemas.CLEAN])
