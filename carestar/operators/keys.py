"""Surrogate keys: highest existing key, dense numbering in a stated order, key backfill.

Numbering a large table with ``row_number()`` over an unpartitioned window moves every row into
one task. ``dense_ids`` instead range-partitions on the order, numbers rows inside each range,
and adds the row counts of all earlier ranges (one small row per range), so the work stays
spread over the cluster. The range-partitioned frame is checkpointed once, because its range
bounds come from sampling and must not change between the count and the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One row, column ``max_key``: the highest non-NULL key, 0 for an empty or all-NULL table."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_key"))


def highest_key(df: DataFrame, key: str) -> int:
    """The highest non-NULL key as a number (0 when none): one value reaches the driver."""
    return int(max_key(df, key).first()["max_key"])


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def small_dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str, base: int = 0) -> DataFrame:
    """Number a table of bounded size ``base + 1 .. base + n`` with one global window.

    Only for tables whose size does not grow with the data (hospitals, diseases, calendar days).
    """
    n = F.row_number().over(Window.orderBy(*_order_cols(order)))
    return df.withColumn(id_col, (F.lit(base).cast("bigint") + n).cast("bigint"))


def dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str,
              base: int = 0, partitions: int | None = None) -> DataFrame:
    """Number rows ``base + 1 .. base + n`` in ``order`` without a single-partition window.

    ``order`` must be total for the ids to be reproducible; ties get distinct ids in either order.
    """
    cols = _order_cols(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per range: its first position and the number of rows before it.
    ranges = ranged.groupBy("_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = F.coalesce(
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranges = ranges.withColumn("_before", before + F.lit(base).cast("bigint")).drop("_rows")
    numbered = ranged.join(F.broadcast(ranges), "_part")
    return numbered.withColumn(
        id_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_pos", "_first", "_before")


def backfill_keys(dim: DataFrame, key: str, order: Sequence[Column | str],
                  bounded: bool = True) -> DataFrame:
    """Give rows with a NULL ``key`` the next keys after the highest existing one, in ``order``.

    Existing keys never change, so running it twice changes nothing.
    """
    keyed = dim.where(F.col(key).isNotNull())
    missing = dim.where(F.col(key).isNull()).drop(key)
    number = small_dense_ids if bounded else dense_ids
    filled = number(missing, order, key, base=highest_key(dim, key))
    return keyed.unionByName(filled)
