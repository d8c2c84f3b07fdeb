"""Physical-plan checks: no Cartesian products or nested-loop joins, no
Python evaluation, filters and column pruning reach the scan, and the
sessions pipeline shuffles the event log only once."""

from __future__ import annotations

import pytest

from tests.golden import events
from tidemark.operators import engagement
from tidemark.plans import reports

REPORTS = [
    "daily_active_users", "weekly_active_users", "monthly_active_users_frame", "dau_by_platform",
    "fill_calendar_dau", "yoy_mau_growth_by_lag", "yoy_mau_growth_by_calendar", "rolling_active_users",
    "rolling_active_users_dense", "rolling_mau_growth", "stickiness", "stickiness_by_platform", "users_from_events",
    "user_first_last_activity", "new_users_weekly", "resurrected_users", "churned_users", "quick_ratio",
    "growth_accounting_weekly", "rolling_new_users", "new_user_share", "day1_retention", "day7_retention",
    "day_n_retention_curve", "cohort_sizes", "cohort_activity", "weekly_cohort_retention",
    "cohort_retention_by_channel", "retention_by_platform", "monthly_cohort_retention", "event_gaps", "session_numbers", "sessions_frame",
    "user_time_spent", "time_spent_per_dau", "user_session_counts", "sessions_per_user", "time_per_session",
    "engagement_daily_summary", "session_length_quantiles", "weekly_engagement_summary", "sessions_by_platform",
    "month_end_arr",
    "subscriber_net_movement", "arr_cohort_retention", "arr_cohort_retention_by_plan",
    "expansion_contraction", "churned_arr", "arr_movements", "net_revenue_retention", "gross_revenue_retention",
    "arr_waterfall", "subscriber_arr_balance", "arr_from_ledger", "clean_ledger", "daily_event_volume",
    "rolling_volume", "moving_stats", "outlier_thresholds", "flag_outliers", "volume_alerts",
    "volume_alerts_iqr15", "volume_alerts_by_event_name", "event_name_profile", "late_arrival_profile",
    "approx_daily_active_users", "approx_rolling_active_users", "approx_monthly_active_users_by_country",
    "kpi_daily_dashboard",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_or_python(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans a {bad}"


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    try:
        plan = _plan(reports.daily_active_users(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "IsNotNull(user_id)" in plan
    assert "In(event_name" in plan
    assert "GreaterThanOrEqual(event_date" in plan
    assert "ReadSchema: struct<user_id:bigint,event_date:date,event_name:string>" in plan


@pytest.mark.parametrize("name", ["sessions_frame", "sessions_by_platform"])
def test_sessions_shuffle_the_log_once(spark, small_dir, name):
    df = getattr(reports, name)(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["event_gaps", "session_numbers"])
def test_gap_rows_deduplicate_on_the_flags_partitioning(spark, small_dir, name):
    df = getattr(reports, name)(spark, small_dir)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    shuffles = [line.strip() for line in final.splitlines() if "Exchange hashpartitioning" in line]
    # Events and bucket summaries shuffle on the user key; copies are left
    # out there instead of shuffling every output column.
    assert shuffles and all("hashpartitioning(ukey#" in line for line in shuffles), shuffles


@pytest.mark.parametrize("name, scans", [("kpi_daily_dashboard", 2), ("new_user_share", 1)])
def test_event_log_is_read_as_often_as_needed(spark, small_dir, name, scans):
    plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "FileScan" in line and "app_events" in line]) == scans


@pytest.mark.parametrize("name", ["event_gaps", "session_numbers"])
def test_event_rows_are_sorted_once_and_not_kept_in_a_table(spark, small_dir, name):
    plan = getattr(reports, name)(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    # one row for each user and hour is small, one for each event isn't
    assert aggregates and not [line for line in aggregates if "name#" in line], aggregates


def test_copies_of_events_add_one_row_without_a_gap(spark):
    # made-up events: three copies after a gap, then two names at one time, of which one has copies
    rows = [(1, "2024-01-01 10:00:00", "click")] * 3 + [(1, "2024-01-01 10:05:00", n) for n in ("click", "view", "view", "view")]
    got = engagement.event_gaps(events(spark, rows)).collect()
    found = sorted((r.time.minute, r.name, -1 if r.mins_since_last_event is None else float(r.mins_since_last_event)) for r in got)
    assert found == [(0, "click", -1), (0, "click", 0), (5, "click", 5), (5, "view", 0)]
