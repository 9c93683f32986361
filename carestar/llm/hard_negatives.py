"""Hard negatives for contrastive training: rows of another class that score nearly as high as a positive.

Vectors are searched through an inverted multi-index. Each half of a vector belongs to the nearest entry of that
half's codebook, and a pair of entries is a cell. By Cauchy and Schwarz no row of a cell can score above the sum
of its two half bounds, ``anchor half * entry + |anchor half| * radius``. A heap merges the two sorted lists of
half bounds, so an anchor meets cells by falling bound and stops once no later cell can change what it holds.

Every task indexes the rows that it reads, so the vectors are not shuffled and a crowded cell is spread like the
rest. Anchors travel in blocks of a fixed size. The codebooks come from a bounded sample and affect only speed:
the search is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import stored

#: Rows from which the codebooks are learnt, entries in each, and passes over the sample.
SAMPLE = 4096
ENTRIES = 16
PASSES = 8
#: Bytes of anchor vectors sent to the tasks at once.
BLOCK_BYTES = 32 << 20
#: Rows that a task indexes together, anchors searched together, and rows of a cell scored together.
_INDEXED, _GROUP, _SCORED = 1 << 16, 1024, 512
_NOTHING = -np.inf


class Anchors(NamedTuple):
    """A block of anchors and the score windows (``low`` to ``high``, one column each) in which they seek rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    want: int


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector``, each component times ``scale`` rounded down.

    Rows take no part if their id, label or vector is null, or if a component is null or not finite.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x[:, :x.shape[1] // 2], x[:, x.shape[1] // 2:]


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(1) - 2 * half @ book.T, axis=1)


def codebook(half: np.ndarray, entries: int = ENTRIES) -> np.ndarray:
    """Means of up to ``entries`` groups of the sampled halves, by Lloyd's method from evenly spaced rows."""
    if not half.size:
        return np.zeros((1, half.shape[1]))
    distinct = np.unique(half, axis=0)
    book = distinct[np.linspace(0, len(distinct) - 1, min(entries, len(distinct))).astype(int)]
    for _ in range(PASSES):
        near = _nearest(half, book)
        book = np.array([half[near == i].mean(axis=0) if (near == i).any() else entry for i, entry in enumerate(book)])
    return book


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """``bound``, ``i`` and ``j`` of every pair of half bounds, by falling sum; minus infinity marks an empty half."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a].tolist(), second[b].tolist()
    heap = [(-x[0] - y[0], 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        if bound == np.inf:
            return
        yield -bound, int(a[i]), int(b[j])
        if j + 1 < len(y):
            heappush(heap, (-x[i] - y[j + 1], i, j + 1))
        if not j and i + 1 < len(x):
            heappush(heap, (-x[i + 1] - y[0], i + 1, 0))


class CellIndex:
    """Rows of one task, sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books, codes, self.radii = books, [], []
        for half, book in zip(_halves(vectors), books, strict=True):
            near = _nearest(half, book)
            radius = np.full(len(book), _NOTHING)
            np.maximum.at(radius, near, np.linalg.norm(half - book[near], axis=1))
            codes.append(near)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def half_bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each half, the highest possible part of a score for every anchor and entry (with room for rounding)."""
        out = []
        for half, book, radius in zip(_halves(anchors), self.books, self.radii, strict=True):
            size = np.linalg.norm(half, axis=1)[:, None]
            reach = np.where(radius == _NOTHING, _NOTHING, size * np.maximum(radius, 0) * (1 + 1e-9) + 1e-3)
            out.append(half @ book.T + reach)
        return out


class Found:
    """The best rows so far in every window of every anchor, by falling score, then by id."""

    def __init__(self, anchors: Anchors):
        self.anchors = anchors
        shape = (*anchors.low.shape, anchors.want)
        self.scores, self.ids = np.full(shape, _NOTHING), np.zeros(shape, np.int64)

    def least_useful(self, who: slice | np.ndarray) -> np.ndarray:
        """The lowest score that can still enter a window of each anchor."""
        return np.maximum(self.scores[who, :, -1], self.anchors.low[who]).min(axis=1)

    def add(self, who: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score rows against the anchors ``who``, given by position in the block."""
        a = self.anchors
        scores = a.vectors[who] @ vectors.T
        at, row = np.nonzero(scores >= self.least_useful(who)[:, None])
        anchor, score = who[at], scores[at, row]
        usable = (a.ids[anchor] != ids[row]) & ((a.labels[anchor] == labels[row]) == a.same_label)
        anchor, score, row = anchor[usable], score[usable], row[usable]
        for window in range(a.low.shape[1]):
            inside = (score >= np.maximum(self.scores[anchor, window, -1], a.low[anchor, window])) & (score <= a.high[anchor, window])
            if inside.any():
                self._merge(window, anchor[inside], score[inside], ids[row[inside]])

    def _merge(self, window: int, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched, want = np.unique(anchor), self.anchors.want
        anchor = np.concatenate([anchor, np.repeat(touched, want)])
        score = np.concatenate([score, self.scores[touched, window].ravel()])
        ids = np.concatenate([ids, self.ids[touched, window].ravel()])
        order = np.lexsort((ids, -score, anchor))
        anchor, score, ids = anchor[order], score[order], ids[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        best = place < want
        self.scores[anchor[best], window, place[best]], self.ids[anchor[best], window, place[best]] = score[best], ids[best]


def search(index: CellIndex, found: Found) -> None:
    """Lead every anchor through the cells until none that is left can hold a row it wants."""
    anchors = found.anchors
    for start in range(0, len(anchors.ids), _GROUP):
        group = slice(start, start + _GROUP)
        first, second = index.half_bounds(anchors.vectors[group])
        paths = {start + k: cells_by_bound(x, y) for k, (x, y) in enumerate(zip(first, second, strict=True))}
        steps = 1  # doubled each round, so that anchors which meet in a cell are scored together
        while paths:
            least = dict(zip(paths, found.least_useful(np.fromiter(paths, np.int64, len(paths))).tolist(), strict=True))
            visits, going = defaultdict(list), {}
            for who, path in paths.items():
                met = 0
                for bound, i, j in islice(path, steps):
                    if bound < least[who]:
                        break
                    visits[i * len(index.books[1]) + j].append(who)
                    met += 1
                if met == steps:
                    going[who] = path
            for cell, visitors in visits.items():
                for at in range(index.starts[cell], index.starts[cell + 1], _SCORED):
                    part = slice(at, min(at + _SCORED, index.starts[cell + 1]))
                    found.add(np.array(visitors), index.ids[part], index.labels[part], index.vectors[part])
            paths, steps = going, steps * 2


def _searched(shared):
    def run(batches):
        anchors, books = shared.value
        found, held = Found(anchors), []

        def index_held():
            rows = pa.Table.from_batches(held)
            search(CellIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]), books), found)
            held.clear()

        for batch in batches:
            for at in range(0, len(batch), _INDEXED):
                held.append(batch[at:at + _INDEXED])
                if sum(map(len, held)) >= _INDEXED:
                    index_held()
        if sum(map(len, held)):
            index_held()
        anchor, window, place = np.nonzero(found.scores > _NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[anchor]), pa.array(window), pa.array(found.ids[anchor, window, place]),
             pa.array(found.scores[anchor, window, place].astype(np.int64))], ["anchor_id", "window", "id", "score"])
    return run


def _best(rows: DataFrame, queries: DataFrame, books, want: int, same_label: bool) -> DataFrame:
    """The ``want`` best rows (``place`` from 1) in each window of the ``queries`` (``id``, ``label``, ``vector``, ``low``, ``high``)."""
    spark = rows.sparkSession
    blocks = 1 + queries.count() * 8 * sum(b.shape[1] for b in books) // BLOCK_BYTES
    out = spark.createDataFrame([], "anchor_id long, window long, id long, score long")
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if len(table):
            anchors = Anchors(table["id"].to_numpy(), table["label"].to_numpy(), *(_matrix(table[c]) for c in ("vector", "low", "high")), same_label, want)
            out = out.union(rows.mapInArrow(_searched(spark.sparkContext.broadcast((anchors, books))), out.schema))
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return out.withColumn("place", place).where(F.col("place") <= want)


def mine_hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (``vec_id``, ``label``, ``embedding``): those whose id is divisible by ``every``.

    A score is the inner product of whole-number vectors (see ``whole_vectors``); higher scores come first, ties by
    smaller id. An anchor's positives are its best other rows of the same label. Each of them gets the best rows of
    other labels (``rank`` from 1) whose scores lie between ``low`` and ``high`` percent of its own.

    Vectors longer or shorter than most of the sample take no part. A repeated row counts as one more row, a repeated
    anchor once. Anchors without positives, and positives without negatives, have no rows. Scores are exact up to 2**53.
    """
    vectors = stored(whole_vectors(rows, scale), "vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).toArrow()["vector"].to_pylist()
    lengths = [len(v) for v in sample]
    size = max(sorted(set(lengths)), key=lengths.count, default=0)
    sample = [v for v in sample if len(v) == size]
    books = tuple(map(codebook, _halves(np.array(sample, np.float64).reshape(len(sample), size))))
    vectors = vectors.where(F.size("vector") == size)
    anchors = stored(vectors.where(F.col("id") % every == 0).dropDuplicates(["id"]), "anchors")
    ends = lambda number: F.array(F.lit(float(number)))
    near = stored(_best(vectors, anchors.withColumns({"low": ends("-inf"), "high": ends("inf")}), books, positives, same_label=True), "positives")
    # One window for each positive; anchors with fewer positives get windows that nothing fits.
    possible = F.when(F.col("score") >= 0, F.col("score") * low / 100).otherwise(float("inf"))
    window = F.struct("place", possible.alias("low"), (F.col("score") * high / 100).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("w"))
    missing = positives - F.size("w")
    padded = lambda end: F.concat(f"w.{end}", F.array_repeat(F.lit(float("inf")), missing))
    sought = stored(anchors.join(windows, "id").select("id", "label", "vector", padded("low").alias("low"), padded("high").alias("high")), "anchors")
    found = _best(vectors, sought, books, negatives, same_label=False).select(
        "anchor_id", (F.col("window") + 1).alias("of"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = near.select("anchor_id", F.col("place").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
