"""Each analysis that has reference SQL returns the same rows as DuckDB on sf0.01."""

from __future__ import annotations

import pytest

from experiment_analytics.plans import analyses, jobs, monitoring
from experiment_analytics.plans import reference_sql as sql
from experiment_analytics.streaming import conversions, incremental
from experiment_analytics.streaming import queries as streams
from tests.conftest import assert_matches_sql

CASES = [
    ("login_report", sql.LOGIN_REPORT_SQL),
    ("engaged_days_report", sql.ENGAGED_DAYS_REPORT_SQL),
    ("message_report", sql.MESSAGE_REPORT_SQL),
    ("login_comparison_wide", sql.LOGIN_COMPARISON_WIDE_SQL),
    ("cohort_report", sql.COHORT_REPORT_SQL),
    ("arm_summary", sql.ARM_SUMMARY_SQL),
    ("experiment_population", sql.EXPERIMENT_POPULATION_SQL),
    ("attributed_events", sql.ATTRIBUTED_EVENTS_SQL),
    ("user_cohort_labels", sql.USER_COHORT_LABELS_SQL),
    ("activation_cohorts", sql.ACTIVATION_COHORTS_SQL),
    ("event_name_reports", sql.EVENT_NAME_REPORTS_SQL),
    ("holdout_report", sql.HOLDOUT_REPORT_SQL),
    ("engagement_event_normalization_report", sql.ENGAGEMENT_EVENT_NORMALIZATION_REPORT_SQL),
    ("location_segment_reports", sql.LOCATION_SEGMENT_REPORTS_SQL),
    ("device_segment_reports", sql.DEVICE_SEGMENT_REPORTS_SQL),
    ("language_segment_reports", sql.LANGUAGE_SEGMENT_REPORTS_SQL),
    ("tenure_segment_reports", sql.TENURE_SEGMENT_REPORTS_SQL),
    ("intent_to_treat_report", sql.INTENT_TO_TREAT_REPORT_SQL),
    ("pre_exposure_balance", sql.PRE_EXPOSURE_BALANCE_SQL),
    ("winsorized_login_report", sql.WINSORIZED_LOGIN_REPORT_SQL),
    ("all_experiments_scorecard", sql.ALL_EXPERIMENTS_SCORECARD_SQL),
    ("population_funnel", sql.POPULATION_FUNNEL_SQL),
    ("activity_quality_daily", sql.ACTIVITY_QUALITY_DAILY_SQL),
    ("late_arrival_profile", sql.LATE_ARRIVAL_PROFILE_SQL),
    ("orphan_accounts", sql.ORPHAN_ACCOUNTS_SQL),
    ("assignment_conflicts", sql.ASSIGNMENT_CONFLICTS_SQL),
    ("experiment_overlap", sql.EXPERIMENT_OVERLAP_SQL),
    ("exposure_daily_counts", sql.EXPOSURE_DAILY_COUNTS_SQL),
    ("activation_cohorts_by_experiment", sql.ACTIVATION_COHORTS_BY_EXPERIMENT_SQL),
    ("arm_cohort_mix", sql.ARM_COHORT_MIX_SQL),
    ("daily_arm_metrics", sql.DAILY_ARM_METRICS_SQL),
    ("weekly_retention_by_arm", sql.WEEKLY_RETENTION_BY_ARM_SQL),
    ("event_mix_by_arm", sql.EVENT_MIX_BY_ARM_SQL),
    ("heavy_user_outliers", sql.HEAVY_USER_OUTLIERS_SQL),
    ("sessions_per_user_report", sql.SESSIONS_PER_USER_REPORT_SQL),
    ("time_to_first_message", sql.TIME_TO_FIRST_MESSAGE_SQL),
    ("mean_difference_intervals", sql.MEAN_DIFFERENCE_INTERVALS_SQL),
    ("minimum_detectable_effect", sql.MINIMUM_DETECTABLE_EFFECT_SQL),
    ("dedupe_activity", sql.DEDUPE_ACTIVITY_SQL),
    ("activity_daily_rollup", sql.ACTIVITY_DAILY_ROLLUP_SQL),
    ("load_members", sql.LOAD_MEMBERS_SQL),
    ("ingest_activity", sql.INGEST_ACTIVITY_SQL),
    ("ingest_assignments", sql.INGEST_ASSIGNMENTS_SQL),
    ("user_metric_table", sql.USER_METRIC_TABLE_SQL),
    ("nightly_experiment_reports", sql.NIGHTLY_EXPERIMENT_REPORTS_SQL),
    ("scorecard_csv", sql.SCORECARD_CSV_SQL),
    ("scorecard_history_merge", sql.SCORECARD_HISTORY_MERGE_SQL),
    ("streaming_login_counts", sql.STREAMING_LOGIN_COUNTS_SQL),
    ("streaming_daily_arm_activity", sql.STREAMING_DAILY_ARM_ACTIVITY_SQL),
    ("streaming_exposure_registry", sql.STREAMING_EXPOSURE_REGISTRY_SQL),
    ("activation_month_segment_reports", sql.ACTIVATION_MONTH_SEGMENT_REPORTS_SQL),
    ("guardrail_scorecard", sql.GUARDRAIL_SCORECARD_SQL),
    ("existing_accounts_scorecard", sql.EXISTING_ACCOUNTS_SCORECARD_SQL),
    ("weekly_active_units_by_arm", sql.WEEKLY_ACTIVE_UNITS_BY_ARM_SQL),
    ("late_data_restatement", sql.LATE_DATA_RESTATEMENT_SQL),
    ("action_transitions_by_arm", sql.ACTION_TRANSITIONS_BY_ARM_SQL),
    ("exposure_feature_table", sql.EXPOSURE_FEATURE_TABLE_SQL),
    ("streaming_message_conversions", sql.STREAMING_MESSAGE_CONVERSIONS_SQL),
]

MODULES = (analyses, monitoring, jobs, streams, incremental, conversions)


def _query(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, reference):
    df = _query(name)(spark, sf001)
    assert_matches_sql(df, duck, reference)
