"""Helpers that the text operators share: words, window hashes and tables kept between steps.

A word is a run of bytes other than the six ASCII white-space characters, which is exactly what
``bytes.split()`` returns. Hashes are 64-bit, so two different sequences among ``n`` collide with a
probability of about ``n * n / 2**65``.
"""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from carestar.session import ensure_checkpoint_dir


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a null."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of each sequence made of one hashed by ``a`` followed by one hashed by ``b``."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive items, by doubling; empty if there are fewer."""
    if len(items) < size:
        return np.empty(0, np.uint64)
    n, out, done, span, level = len(items) - size + 1, None, 0, 1, items
    while True:
        if size & span:
            part = level[done:done + n]
            out, done = part if out is None else _join(out, part), done + span
        if done == size:
            return out
        level, span = _join(level[:-span], level[span:]), span * 2


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and takes less disk than
    serialized rows. The folder is the one in ``spark.checkpoint.dir``; without that setting (local
    sessions) the warehouse folder serves. The tables stay, because returned DataFrames read them
    lazily; whoever owns the checkpoint folder clears it after the job.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark, spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    path = f"{root}/{kind}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_columns_first_dropped(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns that an operator is about to add: its own results replace them."""
    low = {n.lower() for n in names}
    return df.select([f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in low])
