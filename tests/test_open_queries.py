"""Queries without a single stated answer: held-out accuracy, error bounds and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from carestar.plans import jobs
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.01")


def test_approx_distinct_patients_within_bounds(spark, source):
    facts = jobs.facts_of(spark, source)
    exact = facts.groupBy("hospital_name", F.trunc("admission_date", "month").alias("month")).agg(
        F.count_distinct("patient_id").alias("e"))
    j = jobs.approx_distinct_patients(spark, source).join(exact, ["hospital_name", "month"], "full").collect()
    assert all(r["patients_est"] is not None and r["e"] is not None for r in j)
    assert all(abs(r["patients_est"] - r["e"]) <= max(0.10 * r["e"], 3) for r in j)
    ok = sum(abs(r["patients_est"] - r["e"]) <= max(0.05 * r["e"], 2) for r in j)
    assert ok >= 0.99 * len(j)


def test_approx_cost_quantiles_rank_bounds(spark, source):
    facts = jobs.facts_of(spark, source).where("treatment_cost IS NOT NULL")
    costs = {}
    for r in facts.select("disease_name", "treatment_cost").collect():
        costs.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_cost_quantiles(spark, source).collect():
        values = sorted(costs[r["disease_name"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_frequent_patients_bounds(spark, source):
    lines = spark.read.parquet(f"{source}/encounter_feed.parquet")
    n = lines.count()
    got = {r[0]: r[1] for r in jobs.approx_frequent_patients(spark, source).collect()}
    exact = {r[0]: r[1] for r in jobs.safe_cast(spark, source).where("patient_id IS NOT NULL")
             .groupBy("patient_id").count().collect()}
    assert 999999 in got
    for pid, c in exact.items():
        if c > 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c <= 0.005 * n:
            assert pid not in got


def test_sample_by_hospital_is_reproducible_and_sized(spark, source):
    a = jobs.sample_by_hospital(spark, source)
    b = jobs.sample_by_hospital(spark, source)
    assert_same_rows(a.collect(), b.collect(), "sample")
    per = {r[0]: r[1] for r in jobs.facts_of(spark, source).groupBy("hospital_name").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("hospital_name").count().collect()}
    for h, n in per.items():
        k = got.get(h, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_csv_export_round_trip(spark, source):
    assert_same_rows(jobs.csv_export(spark, source).collect(), jobs.clean_of(spark, source).collect(), "csv_export")


def test_continued_history_keeps_old_rows_and_keys(spark, source):
    from carestar.operators.history import backfill_patient_keys

    before = backfill_patient_keys(spark.read.parquet(f"{source}/patient_history.parquet"))
    after = jobs.scd2_continue_history(spark, source)
    keys = [r[0] for r in after.select("patient_sk").collect()]
    assert None not in keys and len(keys) == len(set(keys))
    old = before.join(after.select("patient_sk", F.col("patient_id").alias("pid2"),
                                   F.col("valid_from").alias("vf2")), "patient_sk")
    assert old.count() == before.count()
    assert old.where("patient_id <> pid2 OR valid_from <> vf2").count() == 0
    current = after.where("is_current").groupBy("patient_id").count()
    seen = jobs.clean_of(spark, source).select("patient_id").distinct()
    assert seen.join(current.where("count = 1"), "patient_id", "left_anti").count() == 0


def test_gold_rebuild_equals_run_batches(spark, source):
    cols = ["patient_id", "version_from", "hospital_name", "disease_name", "admission_date", "discharge_date",
            "treatment_cost", "stay_days", "batch_date"]
    a = jobs.gold_rebuild(spark, source).select(*cols)
    b = jobs.facts_of(spark, source).select(*cols)
    assert_same_rows(a.collect(), b.collect(), "gold_rebuild")


def test_record_linkage_links_to_known_patients_with_the_same_name(spark):
    small = data_dir("sf0.001")
    links = jobs.patient_record_linkage(spark, small).collect()
    assert links
    assert len({(r["source_seq"], r["source_file"], r["batch_date"]) for r in links}) == len(links)
    clean = jobs.clean_of(spark, small)
    known = {(r[0], r[1]) for r in clean.select(
        "patient_id", F.lower(F.regexp_replace("patient_name", r"^\s+|\s+$", ""))).collect()}
    lines = {(r["source_seq"], r["source_file"]): r["patient_name"] for r in
             spark.read.parquet(f"{small}/encounter_feed.parquet").collect()}
    for r in links:
        assert r["linked_patient_id"] != 999999 and r["candidates"] >= 1
        name = lines[(r["source_seq"], r["source_file"])].strip().lower()
        assert (r["linked_patient_id"], name) in known


def test_readmission_risk_scores_every_discharge(spark):
    small = data_dir("sf0.001")
    scored = jobs.readmission_risk(spark, small)
    rows = scored.collect()
    expected = jobs.clean_of(spark, small).where("patient_id <> 999999").count()
    assert len(rows) == expected
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
