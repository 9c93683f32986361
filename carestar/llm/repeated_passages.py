"""Removal of passages that an earlier document has already, found with Aho-Corasick automata.

1. Every document picks the smallest hash among each WINDOW - PHRASE + 1 neighbouring phrases. Two
   documents that share WINDOW words pick a common phrase there, so documents without a phrase that
   others picked share nothing and leave the search.
2. The windows of the remaining documents are compared by hash. A window found in several documents
   belongs to the one with the smallest ``doc_id``; runs of such windows are the recurring passages.
3. Passages are dealt into shards by their owner. Each shard compiles an automaton from one phrase in
   every STRIDE words of its passages, which any shared window contains in full, and streams the
   documents that share windows with its owners. Around each hit the words are compared one by one.

A shard with many documents is split, with its passages copied to each part, so an owner that a third
of all documents repeat does not end in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import stored, window_hashes, word_hashes, words_of
from carestar.operators.keys import dense_ids

WINDOW = 50
PHRASE = 16
#: An anchor of ANCHOR words in every STRIDE words: WINDOW words hold one in full.
ANCHOR, STRIDE = 20, 30
#: Passages of so many owners share an automaton; so many documents are streamed by one task.
OWNERS_IN_SHARD, DOCS_IN_PART = 500, 4000


def picked_phrases(hashes: np.ndarray, window: int = WINDOW, phrase: int = PHRASE) -> np.ndarray:
    """Distinct hashes of the phrases picked in a document with the given word hashes."""
    phrases = window_hashes(hashes, phrase)
    span = window - phrase + 1
    if len(phrases) < span:
        return np.empty(0, np.uint64)
    low, size = phrases, 1
    while size * 2 <= span:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if size < span:
        low = np.minimum(low[:len(phrases) - span + 1], low[span - size:])
    return np.unique(low)


def _hash_rows(of):
    def emit(batches):
        for batch in batches:
            found = [of(word_hashes(words_of(t.as_py()))) for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)), pa.array(ids.astype(np.int64))],
                                             ["hash", "doc_id"])
    return emit


def _passages(batches):
    """Runs of the windows that a document owns, as text; a window repeated within it counts once."""
    for batch in batches:
        owners, texts = [], []
        for owner, text, hashes in zip(batch["owner"].to_pylist(), batch["text"], batch["hashes"]):
            words = words_of(text.as_py())
            windows, first = np.unique(window_hashes(word_hashes(words), WINDOW), return_index=True)
            starts = np.sort(first[np.isin(windows, np.asarray(hashes.values).view(np.uint64))])
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                if len(run):
                    owners.append(owner)
                    texts.append(b" ".join(words[run[0]:run[-1] + WINDOW]))
        yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(texts, pa.binary())], ["owner", "text"])


class PassageFinder:
    """Marks the words of a document that passages of earlier documents cover."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.passages = [(owner, text.split()) for owner, text in passages]
        anchors: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.passages):
            for at in range(0, len(words) - ANCHOR + 1, STRIDE):
                anchors.setdefault(self._text(words[at:at + ANCHOR]), []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for text, places in anchors.items():
            self.automaton.add_word(text, (len(text), places))
        self.automaton.make_automaton()

    @staticmethod
    def _text(words: list[bytes]) -> str:
        """Words between single blanks, one character a byte."""
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def spans(self, doc_id: int, words: list[bytes]) -> list[tuple[int, int]]:
        """First word and word after the last of every part of WINDOW words or more that an earlier document has."""
        if not len(self.automaton):
            return []
        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
        done: dict[tuple[int, int], int] = {}
        found = []
        for last, (size, places) in self.automaton.iter(self._text(words)):
            at = bisect_right(begins, last - size + 1) - 1
            for number, place in places:
                owner, passage = self.passages[number]
                if owner >= doc_id or done.get((number, at - place), 0) > at:
                    continue
                i, j = at, place
                while i and j and words[i - 1] == passage[j - 1]:
                    i, j = i - 1, j - 1
                end, k = at + ANCHOR, place + ANCHOR
                while end < len(words) and k < len(passage) and words[end] == passage[k]:
                    end, k = end + 1, k + 1
                done[number, at - place] = end
                if end - i >= WINDOW:
                    found.append((i, end))
        return found


def _search(batches):
    """Rows come by shard and part, passages before documents."""
    now, passages, finder = None, [], None
    for batch in batches:
        out: list[tuple[int, int, int]] = []
        for shard, part, owner, doc_id, text in zip(*(batch[c].to_pylist() for c in ("shard", "part", "owner", "doc_id", "text"))):
            if (shard, part) != now:
                now, passages, finder = (shard, part), [], None
            if owner is not None:
                passages.append((owner, text))
                continue
            finder = finder or PassageFinder(passages)
            out += [(doc_id, a, b) for a, b in finder.spans(doc_id, words_of(text))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that share a phrase with others (``doc_id``, binary ``text``), and their repeated parts.

    Parts are rows of ``doc_id``, ``start`` and ``end`` in words, and may overlap.
    """
    spark = docs.sparkSession
    first = lambda t: t.withColumn("owner", F.first("doc_id").over(
        Window.partitionBy("hash").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))).where("owner <> doc_id")
    alike = first(docs.mapInArrow(_hash_rows(picked_phrases), "hash long, doc_id long")).select("owner", "doc_id").distinct()
    ids = alike.select("doc_id").union(alike.select("owner")).distinct()
    sharing = stored(docs.join(ids, "doc_id", "left_semi"), "sharing")
    owned = stored(first(sharing.mapInArrow(_hash_rows(lambda h: np.unique(window_hashes(h, WINDOW))), "hash long, doc_id long")), "windows")
    hashes = owned.groupBy("owner").agg(F.collect_set("hash").alias("hashes"))
    passages = (sharing.withColumnRenamed("doc_id", "owner").join(hashes, "owner").select("owner", "text", "hashes")
                .mapInArrow(_passages, "owner long, text binary"))
    shards = max(1, hashes.count() // OWNERS_IN_SHARD)
    shard = F.pmod(F.xxhash64("owner"), F.lit(shards)).alias("shard")
    routes = stored(owned.select("doc_id", shard).distinct(), "routes")
    parts = routes.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / DOCS_IN_PART).cast("long").alias("parts"))
    given = (passages.select("*", shard).join(parts, "shard")
             .select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "owner", F.lit(None).cast("long").alias("doc_id"), "text"))
    searched = (routes.join(parts, "shard").join(sharing, "doc_id")
                .select("shard", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), F.lit(None).cast("long").alias("owner"), "doc_id", "text"))
    n = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spans = (given.union(searched).repartition(n, "shard", "part").sortWithinPartitions("shard", "part", F.col("owner").isNull())
             .mapInArrow(_search, "doc_id long, start long, end long"))
    return sharing, spans


def _cut(batches):
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            words = words_of(text.as_py())
            gone = np.zeros(len(words), bool)
            for s in spans:
                gone[s["start"]:s["end"]] = True
            kept.append(b" ".join([w for w, g in zip(words, gone) if not g]))
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64())], ["doc_id", "kept", "n_removed"])


def shortened(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (binary) and ``n_removed`` of the documents that lose words.

    A word goes if WINDOW consecutive words around it also stand in a document with a smaller ``doc_id``.
    ``kept`` has the other words, unchanged, with one blank between them. Null and empty texts lose nothing.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sharing, spans = repeated_spans(texts)
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return sharing.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, kept binary, n_removed long")


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of ``row`` (all columns), ``doc_id`` and ``text``, where different texts have different ids.

    Ids that are unique stay. Otherwise all distinct pairs of id and text are numbered anew, in the order of the ids.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return rows
    rows = rows.withColumn("digest", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    numbers = dense_ids(rows.where("doc_id is not null").select("doc_id", "digest").distinct(), ["doc_id", "digest"], "number")
    return rows.join(numbers, ["doc_id", "digest"], "left").select("row", F.col("number").alias("doc_id"), "text")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts that lose words replaced by what is kept of them; no row goes.

    Rows with the same ``doc_id`` but other texts count as documents of their own, repeated rows as one document.
    Rows without ``doc_id`` keep their texts.
    """
    rows = _with_own_ids(docs)
    kept = shortened(rows).select("doc_id", F.col("kept").cast("string").alias("kept")).dropDuplicates(["doc_id"])
    text = F.coalesce("kept", "text")
    return rows.join(kept, "doc_id", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def kept_digest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words between single blanks) of every document."""
    def whole(batches):
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(w) for w in words], pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string())], ["doc_id", "n_words", "all_sha256"])

    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        whole, "doc_id long, n_words long, all_sha256 string")
    cut = shortened(docs).select("doc_id", "n_removed", F.sha2("kept", 256).alias("cut_sha256"))
    return every.join(cut, "doc_id", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                                                    F.coalesce("cut_sha256", "all_sha256").alias("kept_sha256"))
