"""Connected components of a link table, without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Every id points to the smallest id it has met. Each round moves links to those ids and drops the
    ones that join equal ids, so stars collapse in one round and chains shrink by half or more.
    """
    both = lambda t: t.select("a", "b").union(t.select("b", "a"))
    left = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves = []
    while left.limit(1).count():
        low = both(left).groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        low = stored(low, "moves")
        moves.append(low)
        moved = (left.join(low.withColumnRenamed("to", "x"), "a")
                 .join(low.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x <> y"))
        # An id that became another's target keeps its own link onwards through the next round.
        onward = low.alias("l").join(low.alias("r"), F.col("l.to") == F.col("r.a")).where("r.to <> r.a").select(
            F.col("l.to").alias("a"), F.col("r.to").alias("b"))
        left = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .union(onward.select(F.least("a", "b"), F.greatest("a", "b"))).distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = moves[0].select(F.col("a").alias("id"), F.col("to").alias("component_id"))
    for step in moves[1:]:
        step = step.select(F.col("a").alias("component_id"), "to")
        found = found.join(step, "component_id", "left").select("id", F.coalesce("to", "component_id").alias("component_id"))
    return found
