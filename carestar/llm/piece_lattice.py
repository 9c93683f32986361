"""SentencePiece encoding by a relational lattice, and decoding.

A word's lattice has an edge for each substring that is a piece. Spark explodes the substrings of
words, joins them with the piece table, groups the edges by word and folds each group from left to
right into the best segmentation. "Best" is the fewest pieces, then the highest sum of scores, then the
smaller ids. Characters without a piece become byte pieces, so decoding gives back every text exactly.

Spark does this for the VOCABULARY most frequent words of the corpus, which are most of its text and
whose table is small enough to broadcast. A rare word is folded the same way where it occurs, since
moving every occurrence to its word and back would take several times the corpus in shuffles.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carestar.llm.common import with_columns_first_dropped

VOCABULARY = 100_000
REMEMBERED = 600_000
#: One piece more outweighs any sum of scores within a word.
_PIECE = 1 << 40
#: Pieces never reach over these borders: a word brings the spaces before it, a line break stands alone,
#: and punctuation after a letter begins anew. Text without such borders is cut every LONGEST_WORD characters.
LONGEST_WORD = 64
_LETTER, _MARK = "A-Za-z\u00c0-\u024f", ",.!?;:#$%&*|"
_WORD = re.compile(rf" {{0,{LONGEST_WORD}}}(?:[{_LETTER}]{{1,{LONGEST_WORD}}}+(?=[{_MARK}])|[^ \n]{{1,{LONGEST_WORD}}})|\n| {{1,{LONGEST_WORD}}}")
_OVER_BORDER = re.compile(rf"[^ ] |\n|[{_LETTER}][{_MARK}]")


@dataclass(frozen=True)
class PieceTable:
    """Pieces as text (a space for the model's space mark) with id and cost, and the ids of bytes."""

    pieces: dict[str, tuple[list[int], int]]
    byte_ids: tuple[int, ...]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)

    @cached_property
    def by_id(self) -> dict[int, bytes]:
        return {i: p.encode() for p, ((i,), _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds the edges of a word's lattice, by ascending end: each piece's length, cost and ids."""
        finder = ahocorasick.Automaton()
        for piece, (ids, cost) in self.pieces.items():
            finder.add_word(piece, (len(piece), cost, ids))
        finder.make_automaton()
        return finder

    def _byte_edges(self, word: str) -> list[tuple[int, tuple[int, int, list[int]]]]:
        """Edges of the characters that are no piece."""
        codes = [(at, [self.byte_ids[b] for b in c.encode("utf-8", "replace")]) for at, c in enumerate(word) if c not in self.pieces]
        return [(at, (1, _PIECE * len(ids), ids)) for at, ids in codes]

    def fold(self, word: str) -> list[int]:
        """The best segmentation of one word."""
        edges = self.finder.iter(word) if self.pieces else []
        if not self.pieces.keys() >= set(word):
            edges = sorted([*edges, *self._byte_edges(word)], key=itemgetter(0))
        # One place for each character that an edge ends on, and the word's beginning as place -1.
        cost = [1 << 62] * len(word) + [0]
        back: list[tuple[int, int, list[int]]] = [(0, 0, [])] * len(word)

        def ids(last: int) -> list[int]:
            out = []
            while last >= 0:
                length, _, own = back[last]
                out.append(own)
                last -= length
            return [i for own in reversed(out) for i in own]

        for last, edge in edges:
            total = cost[last - edge[0]] + edge[1]
            if total < cost[last] or (total == cost[last] and ids(last - edge[0]) + edge[2] < ids(last)):
                cost[last], back[last] = total, edge
        return ids(len(word) - 1)


def read_pieces(model_file: str) -> PieceTable:
    """The piece table of a SentencePiece model with byte fallback. Raises ValueError for other models."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces, raw = {}, {}
    for i in range(len(model)):
        if model.is_byte(i):
            raw[int(model.id_to_piece(i)[3:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = model.id_to_piece(i).replace("\u2581", " ")
            if _OVER_BORDER.search(text):
                raise ValueError(f"piece {i} reaches over a word's border")
            pieces[text] = ([i], _PIECE + round(-1000 * model.get_score(i)))
    if len(raw) != 256:
        raise ValueError("the model has no piece for every byte")
    return PieceTable(pieces, tuple(raw[b] for b in range(256)))


def split_words(text: str | None) -> list[str]:
    """A text's words for the lattice; a space is put before the text, as the model expects."""
    return _WORD.findall(" " + text) if text else []


def _count_words(batches):
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"]:
            counts.update(split_words(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, limit: int = VOCABULARY) -> DataFrame:
    """The ``limit`` most frequent words over all texts; ties go by the word."""
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(limit).select("word")


def segment_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """``word`` and ``ids``, the best segmentation of each distinct non-empty word."""
    spark = words.sparkSession
    rows = [(p, c, i) for p, (i, c) in table.pieces.items()]
    pieces = F.broadcast(spark.createDataFrame(rows, "piece string, cost long, ids array<int>"))
    distinct = words.where(F.length("word") > 0).select("word").distinct()
    ends = distinct.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end"))
    spans = ends.select("word", "end", F.explode(F.sequence(F.greatest(F.col("end") - table.longest, F.lit(0)), F.col("end") - 1)).alias("start"))
    parts = spans.withColumn("piece", F.expr("substring(word, start + 1, end - start)")).join(pieces, "piece", "left")
    codes = F.array(*[F.lit(i) for i in table.byte_ids])
    octets = F.sequence(F.lit(0), F.octet_length("piece") - 1)
    raw = F.transform(octets, lambda i: F.get(codes, F.conv(F.substr(F.hex(F.encode("piece", "UTF-8")), 2 * i + 1, F.lit(2)), 16, 10).cast("int")))
    lone = F.col("ids").isNull() & (F.col("end") - F.col("start") == 1)
    edges = parts.where(F.col("ids").isNotNull() | lone).select(
        "word", "end", F.struct("start", F.when(lone, F.octet_length("piece") * F.lit(_PIECE)).otherwise(F.col("cost")).alias("cost"),
                                F.when(lone, raw).otherwise(F.col("ids")).alias("ids")).alias("edge"))
    steps = edges.groupBy("word", "end").agg(F.collect_list("edge").alias("edges"))
    lattice = steps.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("end", "edges"))).alias("steps"))

    def step(best: Column, at: Column) -> Column:
        reach = lambda e: F.struct((F.get(best, e["start"])["cost"] + e["cost"]).alias("cost"),
                                   F.concat(F.get(best, e["start"])["ids"], e["ids"]).alias("ids"))
        return F.concat(best, F.array(F.array_min(F.transform(at["edges"], reach))))

    start = F.expr("array(named_struct('cost', 0L, 'ids', cast(array() as array<int>)))")
    return lattice.select("word", F.aggregate("steps", start, step, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))


class WordPieces(dict):
    """Piece ids of words as little-endian 32-bit integers: given ones, and others folded when met."""

    def __init__(self, table: PieceTable, known: dict[str, bytes]):
        super().__init__()
        self.table, self.known = table, known

    def __missing__(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is None:
            if len(self) >= REMEMBERED:
                self.clear()
            own = self.table.fold(word)
            ids = struct.pack(f"<{len(own)}i", *own)
        self[word] = ids
        return ids


_workers: dict[str, WordPieces] = {}


def encode_pieces(docs: DataFrame, table: PieceTable, vocabulary: int = VOCABULARY) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int); a column of that name is replaced.

    Null and empty texts have no pieces.
    """
    known = {r["word"]: np.array(r["ids"], "<i4").tobytes() for r in segment_words(frequent_words(docs, vocabulary), table).toLocalIterator()}
    shared, key = docs.sparkSession.sparkContext.broadcast((table, known)), uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if key not in _workers:
            _workers.clear()
            _workers[key] = WordPieces(*shared.value)
        pieces = _workers[key]
        ids = [b"".join(map(pieces.__getitem__, split_words(t.as_py()))) for t in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return with_columns_first_dropped(docs, ["piece_ids"]).withColumn("piece_ids", encode("text"))


def decoded(docs: DataFrame, table: PieceTable, piece_ids: Column | str = "piece_ids") -> Column:
    """The text of each array of piece ids; unknown ids add nothing, a null array gives a null."""
    shared = docs.sparkSession.sparkContext.broadcast(table.by_id)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        by_id, out = shared.value, []
        for ids in arrays:
            own = ids.values
            out.append(None if own is None else b"".join([by_id.get(i, b"") for i in own.to_numpy(zero_copy_only=False).tolist()])[1:].decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return decode(piece_ids)
