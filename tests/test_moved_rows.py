"""What the jobs move between tasks: only what a step needs."""

from __future__ import annotations

import datetime as dt

from carestar import schemas
from pyspark.sql import functions as F

from carestar.operators.cleaning import clean_of_latest, rejected_of_latest, rejected_rows, silver_rows, with_latest
from carestar.operators.facts import facts_continued, facts_of_versions
from carestar.operators.quality import exact_repeats, restated_lines
from carestar.operators.scd2 import continue_history
from carestar.operators.sharing import grouped_for_sharing
from carestar.operators.records import patient_records
from carestar.plans.stages import raw_rows
from carestar.session import small_splits
from carestar.sources.csv_files import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lineage_hashes_are_not_moved_to_rank_rows(spark):
    # Made up for the test.
    row = (1, "a.csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), "7", "Ann", "40", "F", "North", "Flu", dt.date(2024, 1, 1), dt.date(2024, 1, 3), "10")
    raw = raw_rows(spark.createDataFrame([row, (2, *row[1:5], "Anne", *row[6:])], schemas.EXTRACTED), dt.datetime(2024, 1, 2))
    plan = _plan(silver_rows(raw))
    assert plan.index("sha2") < plan.index("Window")
    want = raw.where("source_seq = 2").select("record_hash").collect()
    for most in (None, 2, 5_000_000):
        assert silver_rows(raw, most).select("record_hash").collect() == want


def _lines(spark, *rows):
    # Made up for the test.
    day, rest = dt.date(2024, 1, 1), ("Ann", "40", "F", None, "Flu", "2024-01-01", "2024-01-03")
    return spark.createDataFrame([(seq, file, day, dt.datetime(2024, 1, 2, hour), "7", *rest, cost) for seq, file, hour, cost in rows], schemas.FEED_LINE)


def test_repeats_are_counted_without_moving_their_texts(spark):
    found = exact_repeats(_lines(spark, (1, "a.csv", 1, "10"), (1, "a.csv", 1, "10"), (2, "a.csv", 1, "10"), (2, "a.csv", 1, None)))
    assert [(r["source_seq"], r["copies"]) for r in found.collect()] == [(1, 2)]
    keys = next(line for line in _plan(found).splitlines() if "Aggregate" in line)
    assert "patient_name" not in keys


def test_copies_go_before_restated_lines_are_paired(spark):
    old, new = (1, "a.csv", 1, "10"), (2, "a_correction.csv", 2, "12")
    found = restated_lines(_lines(spark, old, old, new, new))
    assert [(r["correction_seq"], r["earlier_seq"], r["cost_changed"]) for r in found.collect()] == [(2, 1, True)]
    plan = _plan(found)
    assert plan.index("Join") < plan.index("Aggregate")


def test_one_move_of_the_rows_serves_the_raw_and_the_clean_table(spark, tmp_path):
    # Made up for the test: a replaced line, an exact copy, a latest line without a date, and two without an id.
    day, at, rest = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), ("Ann", "40", "F", "North", "Flu")
    rows = [(seq, "a.csv", day, at, patient, *rest, day, left, "10") for seq, patient, left in (
        (1, "7", day), (2, "7.0", day), (2, "7.0", day), (3, "8", day), (4, "8", None), (5, None, day), (6, "x", day), (7, "9", day))]
    extracted, now = spark.createDataFrame(rows, schemas.EXTRACTED), dt.datetime(2024, 1, 2)
    raw = raw_rows(extracted, now)
    for most in (8, 5_000_000):
        path = f"{tmp_path}/{most}"
        raw_rows(with_latest(extracted, most), now).write.parquet(path)
        stored = spark.read.schema(schemas.RANKED_RAW).parquet(path)
        assert sorted(stored.drop("latest").collect(), key=repr) == sorted(raw.collect(), key=repr)
        for got, want in ((clean_of_latest(stored), silver_rows(raw)), (rejected_of_latest(stored), rejected_rows(raw))):
            assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr) != []
            assert not any(step in _plan(got) for step in ("Window", "Repartition", "Join"))


def test_facts_meet_their_versions_without_names(spark):
    # Made up for the test: patient 1 has an open version that starts after the loaded days, patient 2 changes, 3 has no hospital at first.
    days, end = [dt.date(2024, 1, n) for n in (1, 2, 3)], dt.date(9999, 12, 31)
    start = spark.createDataFrame([(4, 1, "Ann", 40, "F", dt.date(2024, 6, 1), end, True)], schemas.DIM_PATIENT)
    seen = [(1, "Ann", "North", 0), (1, "Anne", "North", 1), (2, "Bo", "South", 0), (2, "Bo", "North", 1), (2, "Bob", "North", 2), (3, "Cy", None, 0), (3, "Cy", "South", 2)]
    clean = spark.createDataFrame([(p, name, 40, "F", hospital, "Flu", days[0], days[1], 1, None, days[n], "") for p, name, hospital, n in seen], schemas.CLEAN)
    dims = (spark.createDataFrame([(1, "North"), (2, "South")], schemas.DIM_HOSPITAL), spark.createDataFrame([(1, "Flu")], schemas.DIM_DISEASE),
            spark.createDataFrame([(n + 1, d, 1, 1, 1, 2024) for n, d in enumerate(days)], schemas.DIM_DATE))
    patients = continue_history(start, clean)
    got = facts_of_versions(start, patients.where("patient_sk > 4"), clean, *dims)
    want = facts_continued(start, clean, patients, *dims).select(*got.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr) and got.count() == 6
    plan = _plan(got).splitlines()
    moved = plan[next(i for i, line in enumerate(plan) if "Sort [batch_date" in line) + 1]
    assert "Project" in moved and "hospital_sk" in moved and "patient_name" not in moved


def test_only_what_an_extract_shows_is_written_for_it(spark):
    facts = spark.createDataFrame([], schemas.FACT_VIEW).withColumns({c: F.lit("") for c in ("patient_name", "gender", "record_hash")}).withColumn("age", F.lit(1))
    assert not {"patient_name", "record_hash", "version_from"} & set(grouped_for_sharing(facts).columns)


def test_small_splits_end_with_their_block(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with small_splits(spark):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def _below(df, node: str) -> str:
    """The step of a plan that feeds the first ``node``."""
    plan = _plan(df).splitlines()
    return plan[next(i for i, line in enumerate(plan) if node in line) + 1]


def test_landed_rows_move_without_a_second_copy_of_their_id(spark):
    # Made up for the test.
    row = (1, "a.csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), "7", "Ann", "40", "F", "North", "Flu", dt.date(2024, 1, 1), dt.date(2024, 1, 3), "10")
    moved = _below(with_latest(spark.createDataFrame([row], schemas.EXTRACTED), 1), "Repartition")
    assert "patient_id#" in moved and " _id#" not in moved


def test_places_of_columns_are_looked_up_once_for_each_file(spark, tmp_path):
    # Made up for the test: two column orders, one with an extra column and without a cost.
    headers = {"a.csv": "patient_id,patient_name,age,gender,hospital,disease,admission_date,discharge_date,treatment_cost",
               "b.csv": "ward,discharge_date,admission_date,patient_name,patient_id,age,gender,hospital,disease", "c.csv": "patient_id,admission_date"}
    lines = {"a.csv": "7,Ann,40,F,North,Flu,2024-01-01,2024-01-03,NA", "b.csv": "W,2024-01-03,2024-01-01,Ann,7,40,F,North,Flu", "c.csv": "7,2024-01-01"}
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    for name, header in headers.items():
        (tmp_path / name).write_text(f"{header}\n{lines[name]}\n")
    manifest = spark.createDataFrame([(name, day, at, header, 1, 1) for name, header in headers.items()], schemas.MANIFEST)
    rows, unreadable = read_landed(spark, str(tmp_path), manifest, 9)
    want = (day, "7", "Ann", "40", "F", "North", "Flu", "2024-01-01", "2024-01-03", None)
    assert sorted(map(tuple, rows.collect())) == [("a.csv", *want), ("b.csv", *want)]
    assert [r["source_file"] for r in unreadable.collect()] == ["c.csv"]
    assert "element_at" not in _plan(rows)
