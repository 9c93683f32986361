"""Rerun one loaded day end to end and show which tables changed.

Tables are compared as multisets of their rows, leaving out surrogate-key values and audit
timestamps: each table is reduced to a row count and an order-independent sum of row hashes,
so the comparison is one aggregation per table and nothing is collected but two numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans import batches, stages
from carestar.sources.tables import Warehouse, as_date

# Per table: the columns that carry its content (surrogate keys and audit times left out).
CONTENT = {
    "raw": None,
    "clean": None,
    "hospitals": ["hospital_name"],
    "diseases": ["disease_name"],
    "dates": ["date_value", "day_of_week", "month_num", "quarter_num", "year_num"],
    "patient_versions": ["patient_id", "patient_name", "age", "gender", "valid_from", "valid_to", "is_current"],
    "facts": ["patient_id", "version_from", "hospital_name", "disease_name", "admission_date", "discharge_date",
              "treatment_cost", "stay_days", "batch_date"],
    "summary": ["report_date", "total_rows_processed", "total_treatment_cost", "avg_stay_days", "unique_patients"],
}


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    raw = stages.read(wh, stages.RAW).drop("ingested_at")
    return {
        "raw": raw,
        "clean": stages.read(wh, stages.CLEAN),
        "hospitals": stages.read(wh, stages.DIM_HOSPITAL),
        "diseases": stages.read(wh, stages.DIM_DISEASE),
        "dates": stages.read(wh, stages.DIM_DATE),
        "patient_versions": stages.read(wh, stages.DIM_PATIENT),
        "facts": batches.stored_view(wh),
        "summary": stages.read(wh, stages.SUMMARY),
    }


def fingerprints(wh: Warehouse) -> dict[str, tuple[int, int]]:
    """Row count and order-independent content hash of every table."""
    out = {}
    for name, df in _tables(wh).items():
        cols = CONTENT[name] or df.columns
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum(F.xxhash64(*cols, *[F.col(c).isNull() for c in cols]).cast("decimal(38,0)")), F.lit(0)).alias("h")).first()
        out[name] = (int(row["n"]), int(row["h"]))
    return out


def rerun_and_compare(wh: Warehouse, lines: DataFrame, manifest: DataFrame, d) -> DataFrame:
    """Load every day, fingerprint, rerun day ``d`` and fingerprint again.

    The newest loaded day is rerun through gold alone; an older day makes gold rebuild in date
    order, as the daily gold step rejects out-of-order days.
    """
    d = as_date(d)
    batches.run_batches(wh, lines, manifest)
    before = fingerprints(wh)
    stages.bronze_stage(wh, lines, manifest, d)
    stages.silver_stage(wh, d)
    newest = stages.newest_loaded_day(wh)
    if newest is None or d >= newest:
        stages.gold_stage(wh, d)
    else:
        batches.gold_rebuild(wh)
    after = fingerprints(wh)
    rows = [(name, before[name][0], after[name][0], before[name] != after[name]) for name in CONTENT]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, changed boolean")
