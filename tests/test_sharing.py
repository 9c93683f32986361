"""What leaves the organisation holds no identifier and no small group."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from carestar.operators import sharing
from carestar.plans import jobs
from carestar.sources.tables import Warehouse
from tests.conftest import data_dir


def test_pseudonyms_are_keyed_digests(spark):
    # Made up for the test.
    secret = "a test secret"
    got = spark.range(3).select(sharing.pseudonym(F.col("id"), secret)).collect()
    assert [r[0] for r in got] == [hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i in range(3)]


def test_extract_holds_no_identifier_and_no_small_group(spark, tmp_path):
    source, secret = data_dir("sf0.001"), "a test secret"
    extract = jobs.shared_extract(spark, source, secret=secret, root=str(tmp_path / "a"))
    facts = jobs.facts_of(spark, source).where("patient_id <> 999999").collect()
    assert not {"patient_id", "patient_name", "admission_date", "discharge_date", "batch_date", "record_hash"} & set(extract.columns)
    people, kept = {}, []
    band = lambda age: None if age is None or age < 0 else min(age // 10 * 10, 90)
    key = lambda f: (band(f["age"]), f["gender"], f["hospital_name"], f["admission_date"].year)
    for f in facts:
        people.setdefault(key(f), set()).add(f["patient_id"])
    for f in facts:
        if len(people[key(f)]) >= 5:
            person = hmac.new(secret.encode(), str(f["patient_id"]).encode(), hashlib.sha256).hexdigest()
            kept.append((person, *key(f), f["disease_name"], f["stay_days"], f["treatment_cost"]))
    rows = extract.collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, kept)) and 0 < len(kept) < len(facts)
    report = spark.read.parquet(str(tmp_path / "a/sharing/report")).first()
    assert (report["facts_kept"], report["facts_left_out"]) == (len(kept), len(facts) - len(kept))
    assert [r["person"] for r in rows] == sorted(r["person"] for r in rows)
    assert Warehouse(spark, str(tmp_path / "a")).parts("sharing/extract")[None].rows == len(kept)
