"""Merged hospital spellings and nested patient records over a loaded star schema."""

from __future__ import annotations

import datetime as dt

from carestar import schemas
from carestar.operators.records import patient_records
from tests.test_pipeline import D1, D2

END = dt.date(9999, 12, 31)


def test_records_hold_everything_once(spark):
    # Made up for the test.
    versions = spark.createDataFrame([(1, 7, "Ann", 34, "F", D2, END, True), (2, 7, None, None, "F", D1, D2, False), (3, 8, " Bo", 5, "M", D1, END, True),
                                      (4, 999999, "X", 1, "U", D1, END, True)], schemas.DIM_PATIENT)
    fact = lambda pid, admitted, day: (pid, D1, "North", "Flu", admitted, admitted, None, 0, day, *[1] * 5)
    late, early = dt.date(2023, 12, 30), dt.date(2023, 12, 1)
    facts = spark.createDataFrame([fact(7, late, D1), fact(7, early, D2), fact(7, early, D1), fact(999999, early, D1)], schemas.FACT_VIEW)
    got = {r["patient_id"]: r for r in patient_records(versions, facts).collect()}
    assert set(got) == {7, 8} and got[8]["encounters"] == []
    assert [(v["valid_from"], v["patient_name"], v["age"]) for v in got[7]["versions"]] == [(D1, None, None), (D2, "Ann", 34)]
    assert [(e["admission_date"], e["batch_date"]) for e in got[7]["encounters"]] == [(early, D1), (early, D2), (late, D1)]
    assert patient_records(versions.limit(0), facts).isEmpty()
