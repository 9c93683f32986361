"""The daily stages: extract, land (bronze), clean (silver) and model (gold).

Each stage reads and writes whole partitions of the warehouse, so rerunning a day replaces that
day and never appends to it. The run date and the clock are always arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.cleaning import rejected_rows, silver_rows, with_record_hash
from carestar.sources.feed import extract
from carestar.sources.tables import Warehouse, as_date

RAW = "raw"
RAW_REJECTS = "raw_rejects"
CLEAN = "clean"
CLEAN_REJECTS = "clean_rejects"
DIM_HOSPITAL = "dim_hospital"
DIM_DISEASE = "dim_disease"
DIM_DATE = "dim_date"
DIM_PATIENT = "dim_patient"
FACT = "fact_treatment"
SUMMARY = "daily_summary"

TABLE_SCHEMAS = {
    RAW: schemas.RAW,
    RAW_REJECTS: schemas.QUARANTINE,
    CLEAN: schemas.CLEAN,
    CLEAN_REJECTS: schemas.QUARANTINE,
    DIM_HOSPITAL: schemas.DIM_HOSPITAL,
    DIM_DISEASE: schemas.DIM_DISEASE,
    DIM_DATE: schemas.DIM_DATE,
    DIM_PATIENT: schemas.DIM_PATIENT,
    FACT: schemas.FACT,
    SUMMARY: schemas.SUMMARY,
}


class StaleRunDate(ValueError):
    """Raised when gold is asked to load a day older than the newest loaded day."""


def read(wh: Warehouse, name: str, days=None) -> DataFrame:
    return wh.read(name, TABLE_SCHEMAS[name], days)


def now_ntz() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def raw_rows(rows: DataFrame, now) -> DataFrame:
    """Extracted rows with their lineage hash and the load's clock time, and with ``latest`` if they carry it."""
    fields = schemas.RANKED_RAW if "latest" in rows.columns else schemas.RAW
    return with_record_hash(rows).withColumn("ingested_at", F.lit(now).cast("timestamp_ntz")).select(*fields.fieldNames())


def bronze_stage(wh: Warehouse, lines: DataFrame, manifest: DataFrame, d, now=None) -> int:
    """Land day ``d``: replace its raw rows and its header quarantine; return rows landed.

    Input without loadable rows never replaces the raw rows, so an earlier load of the day
    survives; input without any line changes nothing at all.
    """
    d, now = as_date(d), now or now_ntz()
    rows, rejected = extract(lines, manifest, d)
    no_rows = rows.isEmpty()
    if no_rows and rejected.isEmpty():
        return 0
    with wh.published_together():
        wh.replace_day(rejected, RAW_REJECTS, d)
        return 0 if no_rows else wh.replace_day(raw_rows(rows, now), RAW, d)


def silver_stage(wh: Warehouse, d) -> int:
    """Clean day ``d`` from its raw rows; an empty result clears the day. Returns rows written."""
    d = as_date(d)
    raw = read(wh, RAW, [d])
    with wh.published_together():
        wh.replace_day(rejected_rows(raw), CLEAN_REJECTS, d)
        return wh.replace_day(silver_rows(raw), CLEAN, d)


def newest_loaded_day(wh: Warehouse):
    return max(wh.parts(FACT), default=None)


def reject_stale_day(wh: Warehouse, d) -> None:
    """Raise StaleRunDate if ``d`` is older than the newest loaded day."""
    d, newest = as_date(d), newest_loaded_day(wh)
    if newest is not None and d < newest:
        raise StaleRunDate(f"{d} is older than the newest loaded day {newest}; rebuild gold instead")


def gold_stage(wh: Warehouse, d, now=None) -> DataFrame:
    """Model day ``d``: repair missing keys, merge members, carry the patient history on, replace the day's
    facts and upsert its summary row. Returns the day's facts as stored.

    Days must be loaded in order: a day older than the newest loaded one is rejected before
    anything changes (rebuild gold instead). The newest day itself may be rerun.
    """
    from carestar.plans.updates import update_gold

    d = as_date(d)
    reject_stale_day(wh, d)
    update_gold(wh, [d], now=now)
    return read(wh, FACT, [d])
