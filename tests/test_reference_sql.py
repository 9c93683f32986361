"""Every job with a stated answer equals its independent DuckDB statement, value for value."""

from __future__ import annotations

import pytest

from carestar.plans import jobs
from carestar.plans.reference_sql import ORACLES
from tests.conftest import assert_same_rows, data_dir, duck

# Job behind each reference statement.
JOBS = {
    "merge_hospital_members": jobs.merge_hospital_members,
    "patient_record_export": jobs.patient_record_export,
    "summary_revisions": jobs.summary_revisions,
    "hospital_case_mix": jobs.hospital_case_mix,
    "overlapping_stays": jobs.overlapping_stays,
    "extract_batch": jobs.extract_batch,
    "silver_clean": lambda s, d: jobs.clean_of(s, d, jobs.newest_day(s, d)),
    "record_hash": jobs.record_hashes,
    "coerce_dates": jobs.coerce_dates,
    "trim_text": jobs.trim_text,
    "safe_cast": jobs.safe_cast,
    "normalize_gender": jobs.normalize_genders,
    "stay_days": jobs.stay_lengths,
    "require_not_null": jobs.require_not_null,
    "dedup_latest": jobs.dedup_latest_lines,
    "null_tokens": jobs.null_tokens,
    "evolve_schema": jobs.evolve_schema,
    "header_check": jobs.header_check,
    "manifest_reconcile": jobs.manifest_reconcile,
    "exact_repeats": jobs.exact_repeats,
    "late_files": jobs.late_files,
    "quarantine_rejects": jobs.quarantine_rejects,
    "daily_summary": jobs.daily_summary,
    "summary_alert": jobs.summary_alert,
    "kpi_cost_by_disease": jobs.kpi_cost_by_disease,
    "kpi_avg_stay_by_hospital": jobs.kpi_avg_stay_by_hospital,
    "kpi_daily_flow": jobs.kpi_daily_flow,
    "kpi_top_hospitals": jobs.kpi_top_hospitals,
    "union_dates": jobs.union_dates,
    "dim_date_merge": jobs.dim_date_merge,
    "distinct_members": jobs.distinct_members,
    "late_encounters": jobs.late_encounters,
    "stay_distribution": jobs.stay_distribution,
    "cost_by_hospital_month": jobs.cost_by_hospital_month,
    "monthly_disease_trend": jobs.monthly_disease_trend,
    "readmissions_30d": jobs.readmissions_30d,
    "care_episodes": jobs.care_episodes,
    "cost_outliers": jobs.cost_outliers,
    "daily_census": jobs.daily_census,
    "version_churn": jobs.version_churn,
    "patient_as_of": jobs.patient_as_of,
    "feed_quality_report": jobs.feed_quality_report,
    "placeholder_share": jobs.placeholder_share,
    "task_run_stats": jobs.task_run_stats,
    "max_key": jobs.max_key,
    "resume_runs": jobs.resume_runs,
    "volume_anomalies": jobs.volume_anomalies,
    "history_integrity": jobs.history_integrity,
    "summary_diff": jobs.summary_diff,
    "restated_lines": jobs.restated_lines,
    "dimension_key_check": jobs.dimension_key_check,
    "fact_asof_join": jobs.fact_asof_join,
    "detect_changes": jobs.detect_changes,
    "assign_keys": jobs.assign_keys,
    "hospital_name_variants": jobs.hospital_name_variants,
    "backfill_keys": jobs.backfill_keys,
    "backfill_patient_keys": jobs.backfill_patient_keys,
    "dim_hospital_merge": jobs.dim_hospital_merge,
    "dim_disease_merge": jobs.dim_disease_merge,
    "scd2_apply": jobs.scd2_apply,
    "fact_star_join": jobs.fact_star_join,
}


def test_every_statement_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_equals_reference_sql(spark, folder, name):
    source = data_dir(folder)
    got = JOBS[name](spark, source)
    want = duck(source).sql(ORACLES[name])
    assert got.columns == [c for c in want.columns], f"{name}: columns differ"
    assert_same_rows(got.collect(), want.fetchall(), name)
