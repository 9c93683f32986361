"""Resume the daily chain after the scheduler stopped.

``pending`` (one row per run date: ``run_date``, ``restart_task``) comes from the run log. Dates
run in date order, each from its restart task onward. Gold must see days in order, so when a
pending date is older than the newest modelled day, gold is rebuilt once at the end instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestar.schemas import TASK_ORDER
from carestar.plans import batches, stages
from carestar.sources.tables import Warehouse


def resume(wh: Warehouse, lines: DataFrame, manifest: DataFrame, pending: DataFrame, now=None) -> DataFrame:
    """Run every pending date from its restart task; returns what ran per date."""
    # One row per pending run date: bounded by the calendar.
    plan = sorted((r["run_date"], r["restart_task"]) for r in pending.select("run_date", "restart_task").collect())
    ran, rebuild = [], False
    for d, task in plan:
        start = TASK_ORDER.index(task)
        landed = cleaned = None
        if start <= TASK_ORDER.index("load_bronze"):
            landed = stages.bronze_stage(wh, lines, manifest, d, now)
        if start <= TASK_ORDER.index("transform_silver"):
            cleaned = stages.silver_stage(wh, d)
        newest = stages.newest_loaded_day(wh)
        if rebuild or (newest is not None and d < newest):
            rebuild = True
            step = "rebuild"
        else:
            stages.gold_stage(wh, d, now)
            step = "gold"
        ran.append((d, task, landed, cleaned, step))
    if rebuild:
        batches.gold_rebuild(wh, now)
    return wh.spark.createDataFrame(
        ran, "run_date date, restart_task string, bronze_rows bigint, silver_rows bigint, gold string")
