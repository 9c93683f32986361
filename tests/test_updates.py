"""Changing a loaded star schema: added days, corrections, earlier loads taken over, and writes that stop midway."""

from __future__ import annotations

import datetime as dt

import pytest
from carestar.operators.history import backfill_patient_keys
from carestar.plans import jobs, stages
from carestar.sources.tables import Warehouse
from tests.conftest import data_dir

END = dt.date(9999, 12, 31)


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_takeover_keeps_stored_rows_and_links_every_fact(spark, folder, tmp_path):
    source = data_dir(folder)
    facts = jobs.gold_takeover(spark, source, str(tmp_path / "taken")).collect()
    clean = {(r["patient_id"], r["batch_date"]): r for r in jobs.clean_of(spark, source).where("hospital is not null and disease is not null").collect()}
    assert len(facts) == len(clean)
    wh = Warehouse(spark, str(tmp_path / "taken"))
    versions = {(r["patient_sk"], r["patient_id"], r["valid_from"]): r for r in stages.read(wh, stages.DIM_PATIENT).collect()}
    names = {t: {tuple(r) for r in stages.read(wh, t).collect()} for t in (stages.DIM_HOSPITAL, stages.DIM_DISEASE)}
    dates = {r["date_sk"]: r["date_value"] for r in stages.read(wh, stages.DIM_DATE).collect()}
    for f in facts:
        row, version = clean[f["patient_id"], f["batch_date"]], versions[f["patient_sk"], f["patient_id"], f["version_from"]]
        assert version["valid_from"] <= f["batch_date"] < version["valid_to"]
        assert (row["patient_name"] or "", -1 if row["age"] is None else row["age"], row["gender"]) == (
            version["patient_name"] or "", -1 if version["age"] is None else version["age"], version["gender"] or "")
        assert (f["hospital_sk"], row["hospital"]) in names[stages.DIM_HOSPITAL] and (f["disease_sk"], row["disease"]) in names[stages.DIM_DISEASE]
        assert (dates[f["admission_date_sk"]], dates[f["discharge_date_sk"]]) == (row["admission_date"], row["discharge_date"])
    stored = backfill_patient_keys(spark.read.parquet(f"{source}/patient_history.parquet"))
    kept = stages.read(wh, stages.DIM_PATIENT)
    same = ["patient_sk", "patient_id", "patient_name", "age", "gender", "valid_from"]
    assert stored.select(*same).exceptAll(kept.select(*same)).isEmpty()
    assert kept.count() == jobs.scd2_continue_history(spark, source).count()
