"""The daily stages and the whole-history run on a small hand-written feed.

Rows 1-8 are batch 2024-01-01 and rows 9-11 batch 2024-01-02; within a batch the arrival time is
shared, so the line number decides which duplicate wins. Names and values are made up for the
test and chosen to hit each cleaning and history rule once.
"""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from carestar import schemas
from carestar.functions import parse_date, record_hash
from carestar.operators.facts import summary_upsert
from carestar.plans import stages
from carestar.sources.csv_files import export_clean, read_clean_export
from carestar.sources.tables import Warehouse

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
T1, T2 = dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 3, 1)
HEADER = ",".join(schemas.SOURCE_COLUMNS)
F1, F2 = "inbound/2024-01-01/encounters_a.csv", "inbound/2024-01-02/encounters_a.csv"

# seq, id, name, age, gender, hospital, disease, admission, discharge, cost
GOLDEN = [
    (1, "1", "  Ann Lee ", "34", " f ", "North ", "Flu", "2023-12-01", "2023-12-05", "1200"),
    (2, "2", "Bo Kim", "50", "M", "North", "Flu", "2023-12-02", "2023-12-03", "100"),
    (3, "2", "Bo Kim", "50", "M", "South", "Gout", "2023-12-10", "2023-12-10", "10.005"),
    (4, "3", "Cy Roe", "41", "M", "North", "Flu", "2023-12-01", "2023-12-02", "300"),
    (5, "3", "Cy Roe", "41", "M", "North", "Flu", "2023-02-30", "2023-12-02", "300"),
    (6, None, "No Id", "20", "F", "North", "Flu", "2023-12-01", "2023-12-02", "50"),
    (7, "4", None, "abc", "X", "South", "Flu", "2023-12-05", "2023-12-03", "free"),
    (8, "5", "Di Poe", "60", None, None, "Flu", "2023-12-01", "2023-12-31", "700"),
    (9, "1", "Ann Lee", "35", "F", "North", "Flu", "2023-12-01", "2023-12-05", "1200"),
    (10, "4", "  ", "-1", "u", "South", "Flu", "2023-12-05", "2023-12-06", "80"),
    (11, "6", "Ed Yu", "29", "m", "East", "Flu", "2024-01-01", "2024-01-02", "400"),
]


def feed(spark, rows=GOLDEN):
    out = []
    for r in rows:
        first = r[0] <= 8
        out.append((r[0], F1 if first else F2, D1 if first else D2, T1 if first else T2, *r[1:]))
    lines = spark.createDataFrame(out, schemas.FEED_LINE)
    manifest = spark.createDataFrame([(F1, D1, T1, HEADER, 8, 100), (F2, D2, T2, HEADER, 3, 50)], schemas.MANIFEST)
    return lines, manifest


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="carestar-test-"))


def test_hash_vectors(spark):
    df = spark.createDataFrame(
        [("1", "Ann Lee", "34", "F", "North", "Flu", "2023-12-01", "2023-12-05", "1200", D1),
         ("5", "Di Poe", "60", None, None, "Flu", "2023-12-01", "2023-12-31", "700", D1)],
        "a string, b string, c string, d string, e string, f string, g string, h string, i string, bd date")
    got = df.select(record_hash("a", "b", "c", "d", "e", "f", parse_date("g"), parse_date("h"), "i", "bd")).collect()
    assert [r[0] for r in got] == [
        "e1ef47e8258ce98c7113e227d5f0bab6b22c0467a88054f0da53ac61e6e1c8a4",
        "d4b024a77a6dd035c8bc629f6d4975b6b72c4704383bf69a68097ed1eb527120",
    ]


def test_accepted_date_layouts(spark):
    df = spark.createDataFrame([("2024-3-5",), ("3/5/2024",), ("2024-03-05 10:00:00",), ("2024",), ("2024-02-30",)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 3, 5)] * 3 + [None, None]


def _natural(df):
    return sorted(tuple(r) for r in df.drop("patient_sk", "hospital_sk", "disease_sk", "admission_date_sk",
                                            "discharge_date_sk").collect())


def test_empty_input_keeps_the_landed_day(spark, warehouse):
    lines, manifest = feed(spark)
    stages.bronze_stage(warehouse, lines, manifest, D1)
    assert stages.bronze_stage(warehouse, lines.where(F.lit(False)), manifest, D1) == 0
    assert stages.read(warehouse, stages.RAW).where(F.col("batch_date") == D1).count() == 8


def test_rerun_compare_reports_no_change(spark, warehouse):
    from carestar.plans.rerun import rerun_and_compare

    lines, manifest = feed(spark)
    out = rerun_and_compare(warehouse, lines, manifest, D2).collect()
    assert out and not any(r["changed"] for r in out)
    assert all(r["rows_before"] == r["rows_after"] for r in out)


def test_continued_history_equals_day_by_day_apply(spark):
    from carestar.operators.cleaning import silver_rows
    from carestar.operators.history import backfill_patient_keys
    from carestar.operators.scd2 import apply_day, continue_history
    from carestar.plans.stages import raw_rows
    from carestar.sources.feed import extract

    end = dt.date(9999, 12, 31)
    # Made up for the test: several current rows, no current row, a missing key, an absent patient.
    history = spark.createDataFrame([
        (1, 1, "Ann Lee", 33, "F", dt.date(2023, 1, 1), end, True),
        (10, 2, "Bo Kim", 49, "M", dt.date(2021, 1, 1), end, True),
        (11, 2, "Bo Kim", 50, "M", dt.date(2022, 1, 1), end, True),
        (12, 4, "Old Name", 70, "F", dt.date(2020, 1, 1), dt.date(2021, 1, 1), False),
        (None, 5, "Di Poe", 60, "U", dt.date(2022, 5, 1), end, True),
        (13, 7, "Absent", 40, "M", dt.date(2022, 5, 1), end, True),
    ], schemas.DIM_PATIENT)
    lines, manifest = feed(spark)
    rows, _ = extract(lines, manifest)
    clean = silver_rows(raw_rows(rows, dt.datetime(2024, 1, 3))).persist()
    start = backfill_patient_keys(history).persist()
    one_pass = continue_history(start, clean)
    step = start
    for d in (D1, D2):
        step = apply_day(step, clean.where(F.col("batch_date") == d), d).checkpoint()

    def content(df):
        return sorted((tuple(r) for r in df.drop("patient_sk").collect()), key=repr)

    assert content(one_pass) == content(step)
    old_keys = {r["patient_sk"]: r["patient_id"] for r in start.collect()}
    kept = {r["patient_sk"]: r["patient_id"] for r in one_pass.collect() if r["patient_sk"] in old_keys}
    assert kept == old_keys
    keys = [r["patient_sk"] for r in one_pass.collect()]
    assert len(keys) == len(set(keys))


def test_a_member_without_a_key_gets_one_before_facts_are_built(spark, warehouse):
    lines, manifest = feed(spark)
    warehouse.replace_table(spark.createDataFrame([(None, "North"), (7, "South")], schemas.DIM_HOSPITAL), stages.DIM_HOSPITAL)
    stages.bronze_stage(warehouse, lines, manifest, D1)
    stages.silver_stage(warehouse, D1)
    facts = stages.gold_stage(warehouse, D1)
    assert facts.count() > 0 and facts.where("hospital_sk IS NULL").count() == 0


def test_a_failed_write_leaves_the_stored_table(spark, warehouse):
    old = spark.createDataFrame([(7, "South")], schemas.DIM_HOSPITAL)
    warehouse.replace_table(old, stages.DIM_HOSPITAL)
    broken = old.withColumn("hospital_name", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_table(broken, stages.DIM_HOSPITAL)
    assert stages.read(warehouse, stages.DIM_HOSPITAL).collect() == old.collect()
    warehouse.replace_table(stages.read(warehouse, stages.DIM_HOSPITAL).union(old), stages.DIM_HOSPITAL)
    assert stages.read(warehouse, stages.DIM_HOSPITAL).count() == 2


def test_summary_upsert_keeps_other_dates_and_can_run_twice(spark):
    was, now = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 1)
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    stored = spark.createDataFrame([(days[0], 1, None, None, 1, was), (days[1], 2, None, None, 2, was)], schemas.SUMMARY)
    fresh = spark.createDataFrame([(days[1], 20, None, None, 9, now), (days[2], 3, None, None, 3, now)], schemas.SUMMARY).drop("updated_at")
    once = summary_upsert(stored, fresh, now)
    got = {r["report_date"]: (r["total_rows_processed"], r["updated_at"]) for r in once.collect()}
    assert got == {days[0]: (1, was), days[1]: (20, now), days[2]: (3, now)}
    assert sorted(summary_upsert(once, fresh, now).collect()) == sorted(once.collect())


def test_export_tells_empty_text_from_null(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    row = dict.fromkeys(schemas.CLEAN.fieldNames()) | {"patient_id": 1, "batch_date": day}
    clean = spark.createDataFrame([row | {"patient_name": "", "hospital": None}, row | {"patient_name": ' a,"b" '}], schemas.CLEAN)
    export_clean(clean, str(tmp_path / "csv"))
    assert sorted(map(repr, read_clean_export(spark, str(tmp_path / "csv")).collect())) == sorted(map(repr, clean.collect()))
