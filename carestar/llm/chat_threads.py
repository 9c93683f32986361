"""Reply trees turned into training conversations.

A message names the message it answers. Root-to-leaf paths come from iterative self-joins that
double the distance each time: after k rounds every message knows its 2^k-th ancestor, so a thread of
400 messages takes nine joins. Branches are ranked by the mean score of their messages, the best ones
of each tree are formatted, and the assistant's texts are marked as what a model learns from.

Format of a turn: ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash is doubled
and ``<|`` becomes ``<\\|``, so no text can pose as a marker and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def as_replies(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees with one branch.

    Each row answers the one before it in the order of turn, role and text; repeated rows stay.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", place.cast("long").alias("node"), (place - 1).cast("long").alias("parent"),
                                "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, top: int = 1) -> DataFrame:
    """The messages on the ``top`` best branches of each tree: ``conv_id``, ``branch``, ``depth``, ``node``.

    ``branch`` is the leaf's ``node``. Branches rank by mean score (a null counts as 0), equal ones by
    the smaller leaf. A message whose parent is missing is a root. Messages that answer each other in a
    circle lead to no root and are left out, as are rows without ``conv_id`` or ``node``.
    """
    nodes = stored(messages.where(F.col("conv_id").isNotNull() & F.col("node").isNotNull())
                   .select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "replies")
    there = nodes.select("conv_id", F.col("node").alias("parent")).distinct().withColumn("found", F.lit(True))
    step = stored(nodes.join(there, ["conv_id", "parent"], "left")
                  .select("conv_id", "node", F.when(F.col("found"), F.col("parent")).alias("up"),
                          F.col("score").alias("total"), F.lit(1).cast("long").alias("depth")), "ancestors")
    steps, longest = [step], nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(steps) - 1) <= longest and step.where(F.col("up").isNotNull()).limit(1).count():
        above = step.select("conv_id", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"),
                            F.col("depth").alias("depth2"))
        step = stored(step.join(above, ["conv_id", "up"], "left")
                      .select("conv_id", "node", F.col("up2").alias("up"),
                              (F.col("total") + F.coalesce("total2", F.lit(0.0))).alias("total"),
                              (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth")), "ancestors")
        steps.append(step)
    rooted = step.where(F.col("up").isNull())
    leaves = rooted.join(nodes.select("conv_id", F.col("parent").alias("node")), ["conv_id", "node"], "left_anti")
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "node")
    path = (leaves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
            .select("conv_id", F.col("node").alias("branch"), "node"))
    for jump in reversed(steps[:-1]):
        up = path.join(jump.where(F.col("up").isNotNull()).select("conv_id", "node", "up"), ["conv_id", "node"])
        path = stored(path.unionByName(up.select("conv_id", "branch", F.col("up").alias("node"))), "paths")
    return path.join(rooted.select("conv_id", "node", "depth"), ["conv_id", "node"])


def format_threads(messages: DataFrame, top: int = 1) -> DataFrame:
    """One row for each chosen branch: ``conv_id``, ``branch``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists where, in characters of ``formatted``, each assistant text begins and ends. A
    null role or text counts as empty.
    """
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    turns = (best_branches(messages, top).join(messages.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
             .select("conv_id", "branch", "depth", (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"),
                     F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body")))
    size = F.length("head") + F.length("body") + len(END)
    ends = F.sum(size).over(Window.partitionBy("conv_id", "branch").orderBy("depth")) - len(END)
    placed = turns.withColumn("end", ends).select(
        "conv_id", "branch", F.struct("depth", F.concat("head", "body", F.lit(END)).alias("piece"), "learned",
                                      (F.col("end") - F.length("body")).alias("start"), "end").alias("turn"))
    spans = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"], t["end"]))
    return (placed.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", "branch", F.array_join("turns.piece", "").alias("formatted"), spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text``, read back from a formatted conversation."""
    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|text\|>", 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    pieces = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))


def thread_digest(threads: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it: counts and SHA-256 of turns and learned text."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "")
    return threads.select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                          F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                          F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                          F.length("formatted").cast("long").alias("formatted_chars"))
