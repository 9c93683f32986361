"""Exact near-duplicate groups by the Jaccard similarity of word n-gram sets.

The sets form a metric space, which is split into regions around pivots:

1. Unrelated texts are all about equally far from any pivot, so pivots cannot divide the whole space.
   The shingle universe is therefore cut into more slices than two similar sets can differ in; similar
   sets agree on one slice at least. Texts that agree on a slice form a region, its smallest id is the
   pivot, and a text belongs to the region of every pivot it meets that way.
2. A text that shares enough keys with a pivot is compared with it. Those within the distance are linked to the
   pivot, hence to each other's group, and need no comparison among themselves.
3. Texts that share enough keys with texts of other groups stay open. Their shingles are ordered by how many open texts
   have them, the rarest first. Partners have one of their first few in common, and the copies of a text differ in rare
   shingles, so these lead to few pairs besides the links that are left.

No step pairs all texts of a region, so large groups of copies cost one comparison a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import stored, window_hashes, word_hashes, words_of
from carestar.llm.components import components

#: Each size class reaches up to twice its smallest size.
_CLASSES = 2
_SALT = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Distinct hashes of the lower-cased text's word n-grams, ascending; a shorter text is one shingle."""
    own = word_hashes(words_of(text.lower() if text else None))
    return np.unique(window_hashes(own, min(words, len(own)))) if len(own) else own


def most_apart(size: int, percent: int) -> int:
    """In how many shingles a set of ``size`` can differ from a similar one that is no smaller."""
    return size * (100 - percent) // percent


def region_keys(own: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """``level``, ``needed`` and keys of each size class in which a set can have partners.

    Two similar sets have a level in common, and each of them shares at least ``needed`` of its keys there.
    """
    n, out = len(own), []
    level = n.bit_length()
    for at in (level, level - 1):
        top = _CLASSES ** at - 1  # the largest size of this class
        if at < 1 or (at < level and n * percent > 100 * top):
            continue
        apart = most_apart(top, percent)
        slices = apart + 1 + apart // 5
        place = ((own * _SALT) >> np.uint64(32)) % np.uint64(slices)
        order = np.argsort(place, kind="stable")
        inside, first = np.unique(place[order], return_index=True)
        mixed = (own[order] ^ (own[order] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        total = np.add.reduceat(mixed, first)
        keys = (total ^ (total >> np.uint64(29))) * _SALT + inside + np.uint64(at << 40)
        if len(inside) > apart:
            # Each shingle in which a partner differs spoils one slice at most.
            out.append((at, len(inside) - most_apart(n, percent), np.unique(keys)))
        else:
            # Too few slices are filled to be sure of a common one; partners are in the same position.
            out.append((at, 1, np.unique(np.concatenate([keys, own[:n - -(-n * percent // 100) + 1]]))))
    return out


def _regions(words: int, percent: int):
    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            ids, classes, keys = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = shingles(text.as_py(), words)
                if len(own) and (whole := int(np.bitwise_xor.reduce(own * _SALT)) ^ len(own)) not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(whole)  # a later copy adds no keys: copies are linked by themselves
                    for level, needed, found in region_keys(own, percent):
                        keys.append(found)
                        ids.append(np.full(len(found), doc_id))
                        classes.append(np.full(len(found), needed << 8 | level))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids)),
                                                  pa.array(np.concatenate(classes))], ["key", "id", "class"])
    return emit


def _sets(words: int):
    def emit(batches):
        for batch in batches:
            own = [shingles(t.as_py(), words).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(own, pa.list_(pa.int64()))], ["id", "own"])
    return emit


def _whole(own: np.ndarray) -> int | None:
    """One hash of a whole set; none for an empty one."""
    return int(window_hashes(own, len(own)).view(np.int64)[0]) if len(own) else None


def _set_rows(words: int):
    def emit(batches):
        for batch in batches:
            for text, group in zip(batch["text"], batch["group"].to_pylist()):
                if len(own := shingles(text.as_py(), words)):
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.full(len(own), _whole(own))),
                                                      pa.array(np.full(len(own), group))], ["e", "whole", "group"])
    return emit


def _set_sizes(words: int):
    def emit(batches):
        for batch in batches:
            own = [shingles(t.as_py(), words) for t in batch["text"]]
            whole = [_whole(o) for o in own]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(o) for o in own], pa.int64()), pa.array(whole, pa.int64())],
                                             ["doc_id", "n_shingles", "whole"])
    return emit


def meetings(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """How many ``keys`` each text (``id``) has in the region of each ``pivot`` that it meets, its own included.

    ``class`` holds the number of keys that partners share, above their level.
    """
    keys = texts.mapInArrow(_regions(words, percent), "key long, id long, class long")
    in_region = Window.partitionBy("key").orderBy("id")
    pivot = F.first("id").over(in_region.rowsBetween(Window.unboundedPreceding, 0))
    common = keys.withColumns({"pivot": pivot, "next": F.lead("id").over(in_region)}).where("id <> pivot or next is not null")
    return stored(common.groupBy("id", "class", "pivot").agg(F.count(F.lit(1)).alias("keys")), "meetings")


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``id``, ``pivot``) that are similar enough, as links ``a`` and ``b``."""
    needed = pairs.select(F.col("id").alias("doc_id")).union(pairs.select("pivot")).distinct()
    sets = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(_sets(words), "id long, own array<long>"), "sets")
    both = pairs.join(sets, "id").join(sets.select(F.col("id").alias("pivot"), F.col("own").alias("theirs")), "pivot")
    overlap = F.size(F.array_intersect("own", "theirs"))
    similar = overlap * 100 >= (F.size("own") + F.size("theirs") - overlap) * percent
    return both.where(similar).select(F.col("pivot").alias("a"), F.col("id").alias("b"))


def links_to_pivots(met: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of texts to the pivots with which they share as many keys as partners do."""
    pairs = met.where("id <> pivot and keys >= shiftright(class, 8)").select("id", "pivot").distinct()
    return similar_pairs(stored(pairs, "pairs"), texts, words, percent)


def between_groups(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The meetings that can still link different ``groups``.

    Partners share a minimum number of keys, so a text needs that many in regions that hold texts of other
    groups. Each round leaves out texts that have fewer, which can take others with them.
    """
    left = met.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id")
    for _ in range(3):
        mixed = left.groupBy("pivot").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("pivot")
        left = left.join(mixed, "pivot", "left_semi")
        enough = left.groupBy("id", "class").agg(F.sum("keys").alias("keys")).where("keys >= shiftright(class, 8)").select("id", "class")
        left = stored(left.join(enough, ["id", "class"], "left_semi"), "between")
    return left


def rare_shingles(still_open: DataFrame, sizes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingles ``e`` by which open texts can meet partners in other groups, with each set's size ``n`` and the shingle's ``place`` in it.

    Similar sets of sizes n >= m share at least ``percent`` % of n, and at least (n + m) * percent / (100 + percent)
    shingles. In an order common to all texts, the first one that they share is therefore among the first few of both.
    """
    # One text of each group of copies stands for all, under the hash of its whole set.
    one = (still_open.select(F.col("id").alias("doc_id"), "group").distinct().join(sizes, "doc_id").groupBy("whole", F.col("n_shingles").alias("n"))
           .agg(F.min(F.struct("doc_id", "group")).alias("one")).select("whole", "n", "one.*"))
    one = stored(one, "chosen")
    chosen = texts.join(one.select("doc_id", "group").distinct(), "doc_id").select("text", "group")
    having = Window.partitionBy("e")
    shared = (chosen.mapInArrow(_set_rows(words), "e long, whole long, group long")
              .withColumns({"low": F.min("group").over(having), "high": F.max("group").over(having), "texts": F.count("whole").over(having)})
              .where("low <> high").select("whole", "e", "texts"))
    # Shingles that only one group has come first in the order. Ranks are dense, as an id given twice can bring a set twice.
    own = Window.partitionBy("whole")
    rows = (shared.withColumn("rank", F.dense_rank().over(own.orderBy("texts", "e"))).withColumn("ranks", F.max("rank").over(own))
            .join(one, "whole").withColumn("place", F.col("n") - F.col("ranks") + F.col("rank"))
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1))
    return stored(rows.select("e", "doc_id", "n", "place"), "open")


def _as_smaller(percent: int):
    """Whether a shingle's place is early enough to be the first one shared with a set that is no smaller."""
    return F.col("place") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent) - 1e-9) + 1


def _possible(percent: int):
    """Whether two texts of different groups can be partners, if the shingle is the first one that they share."""
    n, other = F.col("n"), F.col("n_a")
    most = 1 + F.least(n - F.col("place"), other - F.col("place_a"))
    return ((F.col("group_a") != F.col("group")) & (F.least(n, other) * 100 >= F.greatest(n, other) * percent)
            & (most * (100 + percent) >= (n + other) * percent))


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return (rows.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id"))


def pairs_with_first(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Each text of ``rare_shingles`` with the first one that has the same shingle: few pairs, which link most of what is left."""
    first = F.min(F.when(_as_smaller(percent), F.struct("doc_id", "n", "place", "group"))).over(Window.partitionBy("e"))
    met = _grouped(rows, groups).withColumn("a", first).select("*", *[F.col(f"a.{c}").alias(f"{c}_a") for c in ("doc_id", "n", "place", "group")])
    return stored(met.where(_possible(percent)).select(F.col("doc_id").alias("id"), F.col("doc_id_a").alias("pivot")).distinct(), "pairs")


def pairs_between_groups(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``rare_shingles`` from different ``groups`` that may be partners."""
    # Texts of the group that most texts with a shingle belong to are not paired with each other.
    rows = (_grouped(rows, groups).withColumn("alike", F.count("n").over(Window.partitionBy("e", "group")))
            .withColumn("main", F.max(F.struct("alike", "group")).over(Window.partitionBy("e"))["group"] == F.col("group")).drop("alike"))
    smaller = rows.where(_as_smaller(percent)).select("e", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "n", "place", "group", "main")])
    met = lambda left, right: (left.join(right, "e").where(_possible(percent) & (F.col("n_a") <= F.col("n")))
                               .select(F.col("doc_id").alias("id"), F.col("doc_id_a").alias("pivot")))
    return stored(met(smaller, rows.where("not main")).union(met(smaller.where("not main_a"), rows.where("main"))).distinct(), "pairs")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links, of every document.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` %. Null and empty texts have no shingles and link with nothing. Rows without ``doc_id`` are
    left out; repeated ids are taken as one document each, in one group.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sizes = stored(texts.mapInArrow(_set_sizes(words), "doc_id long, n_shingles long, whole long"), "sizes")
    first = sizes.where("whole is not null").groupBy("whole").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b")
    copies = sizes.join(first.select("whole", "a"), "whole").select("a", F.col("doc_id").alias("b"))
    met = meetings(texts, words, percent)
    groups = stored(components(links_to_pivots(met, texts, words, percent).union(copies)), "groups")
    still_open = between_groups(met, groups)
    if not still_open.isEmpty():
        rows = rare_shingles(still_open, sizes, texts, words, percent)
        for pairs_of in (pairs_with_first, pairs_between_groups):
            more = similar_pairs(pairs_of(rows, groups, percent), texts, words, percent)
            groups = stored(components(groups.select(F.col("component_id").alias("a"), F.col("id").alias("b")).union(more)), "groups")
    return (sizes.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of similar texts; the others go.

    Of rows with the same ``doc_id`` and text one stays, whichever comes first. Rows without ``doc_id`` all stay.
    """
    extra = similar_groups(docs, words, percent).where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti")
    # Only ids that occur again have their texts compared; stored, so that Spark knows how few they are.
    again = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "again")
    if again.isEmpty():
        return kept
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
