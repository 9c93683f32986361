"""The seeded generator: invariants, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carestar.sources.synthetic import DISEASES, HOSPITALS, synthetic_encounters


def test_invariants_and_partition_independence(spark):
    as_of = dt.date(2024, 12, 31)
    a = synthetic_encounters(spark, 5000, seed=7, as_of=as_of, partitions=3)
    b = synthetic_encounters(spark, 5000, seed=7, as_of=as_of, partitions=11)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.withColumns({"adm": F.to_date("admission_date"), "dis": F.to_date("discharge_date"),
                          "a": F.col("age").cast("int"), "c": F.col("treatment_cost").cast("int")}).collect()
    assert len(rows) == 5000 and len({r["patient_id"] for r in rows}) == 5000
    assert all(20 <= r["a"] <= 80 and 200 <= r["c"] <= 5000 for r in rows)
    assert all(r["gender"] in ("M", "F") and r["hospital"] in HOSPITALS and r["disease"] in DISEASES for r in rows)
    assert all(as_of - dt.timedelta(days=365) <= r["adm"] <= r["dis"] <= as_of for r in rows)
    other = synthetic_encounters(spark, 5000, seed=8, as_of=as_of)
    assert sorted(other.collect()) != sorted(a.collect())
