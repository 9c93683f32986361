"""Shard placement, hard negatives and the filter audit against plain versions, on small rows that include odd ones."""

import random
import zlib
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from carestar.llm import filter_audit, hard_negatives, shard_tree

TREE = shard_tree.even_tree(regions=2, racks=2, shards=4)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up documents: nulls, an empty and a long text, copies, a repeated row and a column that clashes."""
    words = [f"w{i}" for i in range(300)]
    rng = random.Random(3)
    rows = [(1, None, None), (2, "", "en"), (3, "a b", "en"), (4, "a b", "de"), (4, "a b", "de"), (5, " ".join(words), "en"), (6, " ".join(words), "en"),
            (7, "A B C " * 60, "en"), (8, " ".join(words[:150]) + " $", None), (9, "é" * 200_000, "de"), (None, "a b", "de")]
    rows += [(i, " ".join(rng.choices(words, k=rng.choice((5, 99, 100, 130)))).replace("w1", rng.choice(("w1", "WWW", "#"))), rng.choice(("en", "de", None))) for i in range(10, 60)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, shard string").repartition(3)


def test_documents_get_gapless_slots_and_move_only_to_the_new_shard(spark, texts):
    rows = shard_tree.placement_table(texts, TREE).collect()
    assert len(rows) == texts.count()
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    text = {r["doc_id"]: (r["text"] or "").encode() for r in texts.collect()}
    assert all((r["size"], r["text_crc32"], r["law"]) == (len(text[r["doc_id"]]) + 1, zlib.crc32(text[r["doc_id"]]), "key") for r in rows)
    many = spark.range(40_000).select(shard_tree.shard_of("id", TREE).alias("a"), shard_tree.shard_of("id", shard_tree.with_new_shard(TREE)).alias("b")).collect()
    assert all(r["b"] in (r["a"], 16) for r in many)
    for side, shards in (("a", 16), ("b", 17)):
        sizes = Counter(r[side] for r in many)
        assert len(sizes) == shards and all(abs(n - 40_000 / shards) < 300 for n in sizes.values())
    assert shard_tree.placement_table(texts.limit(0), TREE).count() == 0


def test_weights_decide_shares_and_confine_moves(spark):
    heavier = [s._replace(weight=3.0) if s.shard == 5 else s for s in TREE]  # region 0, rack 1
    without = [s._replace(weight=0.0) if s.shard == 5 else s for s in TREE]
    rows = spark.range(40_000).select(*[shard_tree.shard_of("id", t).alias(c) for t, c in ((TREE, "old"), (heavier, "new"), (without, "gone"))]).collect()
    assert abs(sum(r["new"] == 5 for r in rows) - 3 * 40_000 / 18) < 400
    moved = [r for r in rows if r["old"] != r["new"]]
    assert moved and all(r["new"] in (4, 5, 6, 7) or (r["old"] // 8 != 0 and r["new"] // 8 == 0) for r in moved)
    assert not any(r["gone"] == 5 for r in rows)


def test_shards_are_written_whole(spark, texts, tmp_path):
    shard_tree.write_shards(texts, TREE, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, texts.select("doc_id", "text").collect()))


def plain_negatives(rows, every, positives, negatives):
    """Every anchor against every row."""
    import math

    ok = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
          if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and len(v) == 6]
    out = []
    for a, label, v in ok:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in ok if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [(-t, n) for t, n, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            out += [(a, p, rank, n, -s, t) for rank, (t, n) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_search_of_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    near = [rng.gauss(0, 0.4) for _ in range(6)]
    vectors = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(500)] + [[x + rng.gauss(0, 0.02) for x in near] for _ in range(150)] + [near] * 60
    rows = [(i, i % 4, v) for i, v in enumerate(vectors)]
    rows += [(1000, None, near), (1010, 1, None), (1020, 1, []), (1030, 1, [0.1] * 5 + [None]), (1040, 1, [0.1] * 5 + [float("nan")]),
             (1050, 1, [0.1] * 5 + [float("inf")]), (1060, 1, [0.1] * 7), (1070, 9, near), (1080, 1, [0.0] * 6), (1090, 2, [-x for x in near])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    exact = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]  # as 32-bit numbers
    expected = plain_negatives(exact, 10, 5, 3)
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, every=10).collect())) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1000)  # many blocks of anchors
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, every=10).collect())) == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_cells_come_by_falling_bound():
    import numpy as np

    first, second = np.array([3.0, -np.inf, 1.0]), np.array([0.5, 2.0])
    assert list(hard_negatives.cells_by_bound(first, second)) == [(5.0, 0, 1), (3.5, 0, 0), (3.0, 2, 1), (1.5, 2, 0)]


def plain_audit(rows, labels):
    """Every order of the filters applied to every document."""
    def failed(doc_id, text):
        words = text.encode().split()
        return {name for name, bad in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text), any(t == text and i < doc_id for i, t, _ in rows))) if bad}

    out, removed_by = {}, Counter()
    judged = [(part, failed(i, text), labels.get(i, (0, 0))) for i, text, part in rows]
    for part in {p for p, _, _ in judged}:
        for order in permutations("ABCDE"):
            left = [d for d in judged if d[0] == part]
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                fails = [d for d in judged if d[0] == part and name in d[1]]
                left = [d for d in left if name not in d[1]]
                removed_by[part, name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(d[1] == {name} for d in fails),
                                                   sum(d[2][0] for d in gone), sum(d[2][1] for d in gone)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_every_order_applied(spark, texts):
    docs = texts.where("doc_id is not null").dropDuplicates(["doc_id"])
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(1, 50)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(55, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(r["doc_id"], r["text"] or "", r["lang"] or "") for r in docs.collect()]
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    assert found == plain_audit(rows, labels) and len(found) == 3 * 600
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0


def test_repeated_rows_and_rows_without_id_are_copies(spark, texts):
    cells = filter_audit.failure_cells(texts, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    copies = cells.where(F.col("mask").bitwiseAND(16) > 0).agg(F.sum("n")).first()[0]
    everything = texts.count()
    distinct = texts.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert copies == everything - distinct
