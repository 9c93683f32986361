"""How quality filters of a corpus overlap: what each removes alone, after others, and in every order.

Each document is reduced to a mask of the filters that it fails, and documents are counted per mask: at
most 32 cells for each language. The survivors of every subset of filters then come from a walk through
the subsets in Gray-code order, where each step switches one filter on or off. A cell keeps a counter of
the active filters that it fails; its documents leave when the counter rises from zero and return when it
falls to zero. Every order of filters is a path through the 32 stored states, so its steps are differences.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import words_of

#: A: few words. B: many repeated words. C: many capitals. D: holds a markup symbol. E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"
#: What is counted in each cell: documents, those labelled good, and those labelled toxic.
COUNTS = ("n", "good", "toxic")
STEPS_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
_COPY = 1 << FILTERS.index("E")


def text_failures(text: bytes | None) -> int:
    """Bit ``i`` is set if the text fails filter ``FILTERS[i]``; copies (E) need the other texts and are left at 0."""
    text = text or b""
    words = words_of(text)
    fails = (len(words) < MIN_WORDS,
             100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITAL_PERCENT * len(text.translate(None, _CONTINUATION)),
             len(text.translate(None, SYMBOLS)) < len(text))
    return sum(fail << i for i, fail in enumerate(fails))


def _judged(batches):
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array([text_failures(t) for t in texts], pa.int32()),
             pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())], ["doc_id", "part", "mask", "digest"])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents by ``part`` (language) and ``mask`` of failed filters.

    Null texts count as empty, null languages as the empty string. Of documents with equal texts all but the
    one with the smallest ``doc_id`` are copies; so are repeated rows. A row without ``doc_id`` comes after the others and has no label.
    """
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    judged = text.mapInArrow(_judged, "doc_id long, part string, mask int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Equal texts share a mask, so a group of copies shrinks to a few rows before the first of them is sought.
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    copies = rows.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
    in_group = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    firsts = (F.row_number().over(in_group) == 1).cast("long")
    kinds = F.explode(F.array(F.struct(F.col("mask"), F.col("original").alias("n")),
                              F.struct((F.col("mask") + _COPY).alias("mask"), (F.col("n") - F.col("original")).alias("n"))))
    return (copies.withColumn("original", firsts).select("part", "good", "toxic", kinds.alias("cell")).select("part", "good", "toxic", "cell.*")
            .groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                                         F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def survivors(cells: dict[int, tuple[int, ...]], filters: int = len(FILTERS)) -> list[tuple[int, ...]]:
    """Counts that survive each subset of active filters, by the subset's mask."""
    left = [sum(c) for c in zip(*cells.values(), strict=True)]
    failing = dict.fromkeys(cells, 0)
    states = [tuple(left)] * (1 << filters)
    active = 0
    for turn in range(1, 1 << filters):
        toggled = turn & -turn  # the bit in which the next Gray code differs
        active ^= toggled
        change = 1 if active & toggled else -1
        for mask, counts in cells.items():
            if mask & toggled:
                before = failing[mask]
                failing[mask] += change
                if not before or not failing[mask]:
                    left = [x - change * c for x, c in zip(left, counts, strict=True)]
        states[active] = tuple(left)
    return states


def audit_steps(cells: dict[int, tuple[int, ...]]) -> list[tuple]:
    """``filter_order``, ``step`` and the counts of that step, for every order of the filters."""
    states, rows = survivors(cells), []
    total = states[0][0]
    shapley = dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            before, after = states[active], states[active | bit]
            gone = [x - y for x, y in zip(before, after, strict=True)]
            rows.append(("".join(order), step, name, after[0], gone[0], total - states[bit][0] - gone[0], cells.get(bit, (0,))[0], gone[1], gone[2]))
            shapley[name] += gone[0]
            active |= bit
    return [(*r[:2], *r[3:], shapley[r[2]]) for r in rows]


def _audited(cells: pd.DataFrame) -> pd.DataFrame:
    counted = {int(c.mask): (int(c.n), int(c.good), int(c.toxic)) for c in cells.itertuples()}
    names = [f.split()[0] for f in STEPS_SCHEMA.split(", ")]
    return pd.DataFrame([(cells["part"].iloc[0], *row) for row in audit_steps(counted)], columns=names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each language (``part``), order of the five filters and step in it.

    ``kept`` documents are left after the step and ``removed`` go in it. ``redundant`` fail its filter but went
    earlier, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones with those
    labels. ``shapley`` sums what the filter removes over all orders. Without documents there are no rows.
    """
    return failure_cells(docs, labels).groupBy("part").applyInPandas(_audited, STEPS_SCHEMA)
