"""Parquet table store for the raw, clean and gold layers.

Every write goes to a folder of its own and is published afterwards: a snapshot names, for each table and
batch day, the folder with its rows and how many there are. Readers follow the newest snapshot, so a write
that stops at any point leaves the tables as they were, and tables published together change together.
Row counts are taken by the writes themselves. One process writes to a warehouse at a time. Folders that no
newer snapshot names stay readable for those who opened them, until the warehouse's owner clears them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.session import ensure_checkpoint_dir

PARTITION = "batch_date"
#: Days that one write can hold; counts per day are exact up to three quarters of it.
_DAYS = 65_536
_SNAPSHOT = "table_name string, batch_date date, folder string, rows bigint, mark string"


class Part(NamedTuple):
    """Where the rows of a batch day (or of a whole table) lie, how many there are, and an optional content mark."""

    folder: str
    rows: int
    mark: str | None = None


class Warehouse:
    """Tables of one pipeline under ``root`` (a folder every executor can reach), as of its newest snapshot.

    With ``new`` the folder is known to be empty, and no snapshot is looked for.
    """

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_checkpoint_dir(spark, f"{self.root}/_checkpoints")
        self._number, self._tables = (0, {}) if new else self._newest()
        self._held = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ snapshots

    def _newest(self) -> tuple[int, dict[str, dict[dt.date | None, Part]]]:
        try:
            files = (self.spark.read.schema(_SNAPSHOT).option("recursiveFileLookup", "true")
                     .parquet(self.path("snapshots")).inputFiles())
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        found = sorted(re.findall(r"/snapshots/(\d+-\w+)/", " ".join(files)))
        tables: dict[str, dict[dt.date | None, Part]] = {}
        if found:
            # One row for each table and batch day: bounded by the calendar.
            for r in self.spark.read.schema(_SNAPSHOT).parquet(self.path(f"snapshots/{found[-1]}")).collect():
                tables.setdefault(r["table_name"], {})[r["batch_date"]] = Part(r["folder"], r["rows"], r["mark"])
        return (int(found[-1].split("-")[0]) if found else 0), tables

    def _publish(self) -> None:
        if self._held:
            return
        rows = [(name, day, *part) for name, parts in self._tables.items() for day, part in parts.items()]
        self._number += 1
        (self.spark.createDataFrame(rows, _SNAPSHOT).coalesce(1)
         .write.parquet(self.path(f"snapshots/{self._number:08d}-{uuid.uuid4().hex}")))

    @contextmanager
    def published_together(self) -> Iterator[None]:
        """Tables written inside the block appear to other readers all at once, or not at all if it fails."""
        if self._held:
            yield
            return
        before = {name: dict(parts) for name, parts in self._tables.items()}
        self._held = True
        try:
            yield
        except BaseException:
            self._tables = before
            raise
        finally:
            self._held = False
        self._publish()

    # ------------------------------------------------------------ reading

    def parts(self, name: str) -> dict[dt.date | None, Part]:
        """The stored parts of a table by batch day; a whole table has the single day ``None``."""
        return dict(self._tables.get(name, {}))

    def rows_on_day(self, name: str, d) -> int:
        """Rows stored for one day, as counted when they were written."""
        part = self.parts(name).get(as_date(d))
        return part.rows if part else 0

    def read(self, name: str, schema: T.StructType, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The table with its declared schema, or only some of its ``days``. A missing table reads as empty, and
        a column that older files lack reads as NULL."""
        parts = self.parts(name)
        wanted = parts if days is None else [d for d in days if d in parts]
        folders = [f"{self.path(name)}/{parts[d].folder}" for d in wanted if parts[d].rows]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)
                .select(*schema.fieldNames()))

    # ------------------------------------------------------------ writing

    def _store(self, df: DataFrame, folder: str, by_day: bool) -> dict[dt.date, int] | int:
        """Write ``df`` and return its rows, for each day if the table is split by days."""
        counted = Observation()
        metrics = [F.count(F.lit(1)).alias("rows")]
        if by_day:
            metrics.append(F.expr(f"approx_top_k({PARTITION}, {_DAYS}, {_DAYS})").alias("days"))
        writer = df.observe(counted, *metrics).write
        (writer.partitionBy(PARTITION) if by_day else writer).option("compression", "zstd").parquet(folder)
        seen = counted.get
        if not by_day:
            return seen["rows"]
        per_day = {r["item"]: r["count"] for r in seen["days"]}
        if sum(per_day.values()) != seen["rows"]:
            raise ValueError(f"more batch days than can be counted in one write of {folder}")
        return per_day

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a whole table, also when ``df`` is computed from it; return the stored rows."""
        load = f"load={uuid.uuid4().hex}x"
        rows = self._store(df, f"{self.path(name)}/{load}", by_day=False)
        self._tables[name] = {None: Part(load, rows)}
        self._publish()
        return self.read(name, df.schema)

    def replace_day(self, df: DataFrame, name: str, d) -> int:
        """Replace batch day ``d`` with ``df`` (which may be empty); return the rows written."""
        d = as_date(d)
        folder = f"load={uuid.uuid4().hex}x/{PARTITION}={d.isoformat()}"
        rows = self._store(df.drop(PARTITION), f"{self.path(name)}/{folder}", by_day=False)
        self._tables.setdefault(name, {})[d] = Part(folder, rows)
        self._publish()
        return rows

    def replace_days(self, df: DataFrame, name: str, days: Iterable[dt.date] = (), marks: dict[dt.date, str] | None = None,
                     keep_if_empty: bool = False, clustered: bool = False) -> dict[dt.date, int]:
        """Replace every day that ``df`` holds, and clear the other ``days``; return the rows written per day.

        With ``keep_if_empty`` those keep the rows that they have. Days outside both stay untouched. ``marks`` are
        kept next to the days' row counts. Rows that are ``clustered`` by day already are not moved again.
        """
        load = f"load={uuid.uuid4().hex}x"
        per_day = self._store(df if clustered else rebalanced(df), f"{self.path(name)}/{load}", by_day=True)
        parts = self._tables.setdefault(name, {})
        for d in {*days, *per_day}:
            part = Part(f"{load}/{PARTITION}={d.isoformat()}", per_day.get(d, 0))
            if keep_if_empty and d not in per_day:
                part = parts.get(d, part)
            parts[d] = part._replace(mark=(marks or {}).get(d))
        self._publish()
        return per_day

    def drop_table(self, name: str) -> None:
        """Leave a table out of the next snapshots; its files stay."""
        self._tables.pop(name, None)
        self._publish()

    def write_partitioned(self, df: DataFrame, name: str, clustered: bool = False) -> dict[dt.date, int]:
        """Rewrite a whole day-partitioned table; return the rows written per day."""
        return self.replace_days(df, name, self.parts(name), clustered=clustered)


def rebalanced(df: DataFrame) -> DataFrame:
    """Cluster rows by day before a partitioned write, so each day lands in few files; adaptive
    execution splits a day that is too large for one task and merges small ones."""
    return df.hint("rebalance", PARTITION)


def as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d
