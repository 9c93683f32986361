"""Token-id files, compressed with a range asymmetric numeral system (rANS).

Documents are dealt out by ranges of ``doc_id`` and written in that order as sections, one row of a
Parquet table each. A section holds whole documents, about SECTION tokens, and one table of their exact
frequencies. Its tokens are cut into blocks of BLOCK tokens that share the table but are coded
independently; they advance in step, so NumPy codes all blocks of a section at once. For each block
the section keeps the coder's state, the place of its words and a CRC-32 of its tokens: any block can be
decoded on its own, and damage is noticed where it is.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 2
SECTION = 1 << 20
BLOCK = 512
#: Words whose ids a worker remembers; at about 250 bytes each.
REMEMBERED = 1_100_000
#: Bytes of text in each range of documents.
RANGE_BYTES = 64 << 20
#: ASCII marks that never join the letters before them; an apostrophe can.
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'")
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
_PARTS = ["doc_ids", "lengths", "symbols", "counts", "states", "places", "checksums", "words"]
SCHEMA = "part int, section int, n_tokens long, " + ", ".join(f"{p} binary" for p in _PARTS)


def _ends_in_letter(word: bytes) -> bool:
    """Whether the last character is an ASCII letter or one of the accented ones from U+00C0 to U+00FF."""
    return word[-1:].isalpha() or (word[-2:-1] == b"\xc3" and word[-1] not in b"\x97\xb7")


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, worked out once and then remembered.

    For tokenizers that drop white space and ignore case, where a text's ids are those of its words.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.letters: dict[str, str] = {}
        self.plain = (all(self._merged(w) == self._encoded(w) for w in ("a", "probe", "\u00e9t\u00e9", "stra\u00dfe"))
                      and self._encoded("probe&&&") == self._encoded("probe") + self._encoded("&&&"))

    def _encoded(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _merged(self, word: str) -> list[int]:
        """Ids of a lower-case word of Latin letters straight from the merge model, as nothing before it would change the word."""
        if not word.isascii():
            for c in set(word) - self.letters.keys():
                self.letters[c] = "".join(part for part, _ in _BYTES.pre_tokenize_str(c))
            word = "".join(map(self.letters.__getitem__, word))
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        low = word if b"<|" in word else word.lower()
        if low != word:
            ids = self[low]
        elif self.plain and b"<|" not in word and _ends_in_letter(head := word.rstrip(_MARKS)) and head != word:
            ids = self[head] + self[word[len(head):]]
        else:
            text = word.decode("utf-8", "replace")
            latin = self.plain and text.isalpha() and (text.isascii() or (max(text) < "\u0250" and text == text.lower()))
            own = self._merged(text) if latin else self._encoded(text)
            ids = struct.pack(f"<{len(own)}I", *own)
        self[word] = ids
        return ids

    def of(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def _bounds(total: int) -> tuple[int, int]:
    """How far the coder's lower bound lies above ``total``, in bits, and that bound."""
    bits = 31 - total.bit_length()
    return bits, total << bits


def encode_section(ids: np.ndarray) -> dict[str, bytes]:
    """Code at least one token id; see the module's description for the parts."""
    symbols, place = np.unique(np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK)), return_inverse=True)
    counts = np.bincount(place).astype(np.uint64)
    below = np.cumsum(counts) - counts
    total = len(place)
    bits, low = _bounds(total)
    grid = np.ascontiguousarray(place.reshape(-1, BLOCK).T)
    state = np.full(grid.shape[1], low, np.uint64)
    rows, words = [], []
    for step in grid[::-1]:
        n = counts[step]
        full = np.flatnonzero(state >= n << np.uint64(bits + 32))
        rows.append(full)
        words.append(state[full].astype(np.uint32))
        state[full] >>= np.uint64(32)
        high, rest = np.divmod(state, n)
        state = high * np.uint64(total) + below[step] + rest
    row = np.concatenate(rows)[::-1]
    order = np.argsort(row, kind="stable")
    return {"symbols": symbols.astype("<u4").tobytes(), "counts": counts.astype("<u4").tobytes(), "states": state.astype("<u8").tobytes(),
            "places": np.cumsum(np.bincount(row, minlength=len(state))).astype("<u4").tobytes(),
            "checksums": np.array([zlib.crc32(b) for b in np.ascontiguousarray(symbols[grid.T], "<u4")], "<u4").tobytes(),
            "words": np.concatenate(words)[::-1][order].astype("<u4").tobytes()}


def decode_section(parts: dict[str, bytes], n_tokens: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The token ids of blocks ``first`` to ``last`` (exclusive; all by default), without the padding.

    Raises ValueError where a block's checksum does not fit.
    """
    symbols, counts = np.frombuffer(parts["symbols"], "<u4"), np.frombuffer(parts["counts"], "<u4").astype(np.uint64)
    below, total = np.cumsum(counts) - counts, int(counts.sum())
    low = np.uint64(_bounds(total)[1])
    at_slot = np.repeat(np.arange(len(symbols)), counts.astype(np.int64))
    words, ends = np.append(np.frombuffer(parts["words"], "<u4"), np.uint32(0)), np.frombuffer(parts["places"], "<u4").astype(np.int64)
    chosen = slice(first, last)
    state, place = np.frombuffer(parts["states"], "<u8")[chosen].copy(), np.append(0, ends[:-1])[chosen]
    grid = np.empty((BLOCK, len(state)), np.int64)
    for step in grid:
        high, slot = np.divmod(state, np.uint64(total))
        step[:] = at_slot[slot.astype(np.int64)]
        state = counts[step] * high + slot - below[step]
        short = np.flatnonzero(state < low)
        state[short] = (state[short] << np.uint64(32)) | words[np.minimum(place[short], len(words) - 1)]  # damaged blocks may run on
        place[short] += 1
    blocks = np.ascontiguousarray(symbols[grid.T])
    if [zlib.crc32(b) for b in blocks] != np.frombuffer(parts["checksums"], "<u4")[chosen].tolist():
        raise ValueError("a block of token ids is damaged")
    return blocks.reshape(-1)[:max(0, n_tokens - first * BLOCK)]


def token_sections(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Sections of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id``; ``end_id`` closes each document.

    Null texts count as empty; rows without ``doc_id`` are left out. Write the result as a Parquet table.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        number, doc_ids, ids, size = 0, [], [], 0

        def section(part):
            coded = encode_section(np.frombuffer(b"".join(ids), "<u4"))
            coded |= {"doc_ids": np.array(doc_ids, "<i8").tobytes(), "lengths": np.array([len(i) // 4 for i in ids], "<u4").tobytes()}
            return pa.RecordBatch.from_pylist([{"part": part, "section": number, "n_tokens": size} | coded], schema=kind)

        word_ids, part = _word_ids(tokenizer.value), 0
        for batch in batches:
            for part, doc_id, text in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                ids.append(word_ids.of(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= SECTION:
                    yield section(part)
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield section(part)

    kind = pa.schema([("part", pa.int32()), ("section", pa.int32()), ("n_tokens", pa.int64()), *((p, pa.binary()) for p in _PARTS)])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // RANGE_BYTES)
    ranged = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
              .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text"))
    return ranged.withColumn("part", F.spark_partition_id()).mapInArrow(pack, SCHEMA)


def read_documents(sections: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` (binary, 32-bit) of each document."""
    sizes = sections.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", before(Window.orderBy("part"), "size").alias("part_start"))
    starts = (sections.select("part", "section", before(Window.partitionBy("part").orderBy("section"), "n_tokens").alias("in_part"))
              .join(parts, "part").select("part", "section", (F.col("part_start") + F.col("in_part")).alias("section_start")))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decode_section(row, row["n_tokens"]), np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["section"]] * len(ends), pa.int32()),
                     pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(ends - lengths), pa.array(lengths),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["part", "section", "doc_id", "offset", "n_tokens", "ids"])

    rows = sections.mapInArrow(unpack, "part int, section int, doc_id long, offset long, n_tokens long, ids binary")
    return rows.join(starts, ["part", "section"]).select("doc_id", (F.col("section_start") + F.col("offset")).alias("start"), "n_tokens", "ids")
