"""Physical-plan checks: pruned scans, pushed day filters, skew-safe ranking, no Python UDFs."""

from __future__ import annotations

import datetime as dt

from carestar.plans import jobs
from tests.conftest import data_dir


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_reaches_the_scan_and_ranking_is_limited_before_the_shuffle(spark):
    source = data_dir("sf0.001")
    df = jobs.clean_of(spark, source, dt.date(2024, 6, 1))
    plan = _formatted(df)
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date,2024-06-01)]" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_read_only_the_columns_they_need(spark):
    source = data_dir("sf0.001")
    plan = _formatted(jobs.kpi_cost_by_disease(spark, source))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "source_seq" in line][0]
    assert "patient_name" not in scan and "gender" not in scan


def test_no_python_udf_anywhere_in_the_report_plans(spark):
    source = data_dir("sf0.001")
    for job in (jobs.daily_summary, jobs.daily_census, jobs.care_episodes, jobs.feed_quality_report):
        plan = _formatted(job(spark, source))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
