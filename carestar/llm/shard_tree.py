"""Placing documents on storage shards by weighted draws down a tree of regions, racks and shards.

At each level every child draws a number from the hash of the document's key and the child's name, scaled by
the child's weight, and the highest draw wins. A child is therefore chosen in proportion to its weight, and a
draw depends on nothing but the key and that child. When weights change, documents move only into subtrees
that gained weight or out of those that lost it; all others keep their place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import with_columns_first_dropped
from carestar.operators.keys import dense_ids


class Shard(NamedTuple):
    """One leaf of the tree; shards with the same ``region`` and ``rack`` stand together."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """A tree of equal weights: ``racks`` in each region and ``shards`` in each rack, all numbered from 0."""
    return [Shard(at // (racks * shards), at // shards, at) for at in range(regions * racks * shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    Only that region gains weight, so documents move to the new shard and nowhere else. A shard added to a
    rack that exists would make that whole rack heavier, and its other shards would receive documents too.
    """
    return [*tree, Shard(*(1 + max(getattr(s, level) for s in tree) for level in ("region", "rack", "shard")), weight)]


def _levels(tree: list[Shard]) -> list[dict[tuple[int, ...], dict[int, float]]]:
    """For each level: the children and their weights below every node, which is named by its path."""
    levels: list[dict[tuple[int, ...], dict[int, float]]] = [{}, {}, {}]
    for leaf in tree:
        if leaf.weight > 0:
            for depth, below in enumerate(levels):
                children = below.setdefault(leaf[:depth], {})
                children[leaf[depth]] = children.get(leaf[depth], 0.0) + leaf.weight
    return levels


def _drawn(key: Column, depth: int, children: dict[int, float]) -> Column:
    """The child with the highest of the draws ln(u) / weight, where u is between 0 and 1."""
    def draw(child: int, weight: float) -> Column:
        hashed = F.xxhash64(key, F.lit(depth), F.lit(child))
        return F.log((F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(2.0 ** 53)) / F.lit(weight)

    if len(children) == 1:
        return F.lit(next(iter(children)))
    return F.array_max(F.array(*[F.struct(draw(c, w).alias("draw"), F.lit(c).alias("child")) for c, w in sorted(children.items())]))["child"]


def shard_of(key: Column | str, tree: list[Shard]) -> Column:
    """The shard of each key. Shards without weight get nothing; rows without a key share one shard."""
    key = F.col(key) if isinstance(key, str) else key
    regions, racks, shards = _levels(tree)

    def below(path: tuple[int, ...]) -> Column:
        level = (regions, racks, shards)[len(path)]
        drawn = _drawn(key, len(path), level[path])
        if len(path) == 2:
            return drawn
        choice = None
        for child in sorted(level[path]):
            deeper = below((*path, child))
            choice = F.when(drawn == child, deeper) if choice is None else choice.when(drawn == child, deeper)
        return choice

    return below(()).cast("int")


def place_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """``docs`` with the ``shard`` of each ``doc_id``; a column of that name is replaced."""
    return with_columns_first_dropped(docs, ["shard"]).withColumn("shard", shard_of("doc_id", tree))


def write_shards(docs: DataFrame, tree: list[Shard], folder: str) -> None:
    """Write ``docs`` as Parquet with one folder for each shard that has documents."""
    place_documents(docs, tree).write.partitionBy("shard").parquet(folder)


def number_slots(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: the position in its shard, from 0 without gaps, by ``doc_id``.

    Repeated ids get slots of their own, in either order.
    """
    ranked = dense_ids(placed, ["shard", "doc_id"], "_rank")
    starts = ranked.groupBy("shard").agg(F.min("_rank").alias("_start"))  # one row for each shard
    return ranked.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_rank") - F.col("_start")).drop("_rank", "_start")


def placement_table(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Where each document goes: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's bytes plus one; a null text counts as empty. ``law`` names what decides the shard, the
    ``key``. ``grown_shard`` is the shard after one more of weight 1 was added.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("key").alias("law"), shard_of("doc_id", tree).alias("shard"), shard_of("doc_id", with_new_shard(tree)).alias("grown_shard"))
    return number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
