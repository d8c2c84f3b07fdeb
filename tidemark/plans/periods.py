"""Every report for a period and a list of target events that the caller chooses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import as_date, is_target
from tidemark.operators import (
    activity,
    approx,
    dashboard,
    engagement,
    funnel,
    growth,
    outliers,
    profiles,
    retention,
    revenue,
)
from tidemark.operators.series import fill_calendar, growth_by_calendar, growth_by_lag
from tidemark.sources import tables

# What reports on active users and retention read of an event.
ACTIVITY_COLUMNS = ["user_id", "event_date", "event_name", "platform"]


@dataclass(frozen=True)
class Inputs:
    """The tables that reports start from.

    ``activity`` has at least one row for each distinct combination of
    ``ACTIVITY_COLUMNS`` in ``events``, with the earliest time of each.
    ``user_days`` is the same or has one row for each user, date and platform,
    with the flag ``is_active`` for those with a target event.
    ``counts`` is the log or its ``outliers.event_counts``, ``numbered`` the
    log or its ``engagement.numbered_events``. ``volume`` and ``sessions`` are
    the events per day and the sessions (with their platform) of the period.
    All but ``events`` can be read from storage, so that many reports share
    one pass over the log.
    """

    events: DataFrame
    activity: DataFrame
    user_days: DataFrame
    counts: DataFrame
    numbered: DataFrame
    volume: DataFrame
    sessions: DataFrame
    platform_sessions: DataFrame
    users: DataFrame
    arr_daily: DataFrame
    arr_history: DataFrame
    arr_ledger: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str, start, last=None) -> Inputs:
        """The tables under ``base``, without rows dated after ``last``; volume and sessions begin at ``start``."""

        def table(name: str, date: str) -> DataFrame:
            df = tables.read_table(spark, base, name)
            return df if last is None else df.where(F.col(date).isNull() | (F.col(date) <= F.lit(as_date(last))))

        events = table("app_events", "event_date")
        return cls(
            events=events,
            activity=events,
            user_days=events,
            counts=events,
            numbered=events,
            volume=outliers.daily_event_volume(events, start),
            sessions=engagement.sessions(events, 30, start),
            platform_sessions=engagement.sessions_with_platform(events, 30, start),
            users=table("app_users", "created_date"),
            arr_daily=table("arr_daily", "date"),
            arr_history=table("arr_history", "activity_date"),
            arr_ledger=table("arr_ledger", "activity_date"),
        )


def every_report(
    i: Inputs, start: str | dt.date, end: str | dt.date, targets: Iterable[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Each report by name, built when called.

    Reports that look back before ``start`` do so as far as the inputs reach.
    """
    end = as_date(end)
    as_of = end + dt.timedelta(days=1)
    acts, seen, users, sessions = i.activity, i.user_days, i.users, i.sessions
    done = seen.where(F.col("is_active") if "is_active" in seen.columns else is_target("event_name", targets))
    arr = (i.arr_daily, i.arr_history, i.arr_ledger)
    plans = users.select(F.col("user_id").alias("subscriber_id"), "plan")

    def active(grain: str, name: str = "users", by: tuple[str, ...] = ()) -> DataFrame:
        return activity.active_users(done, grain, start, end, None, name, by)

    def growth_of_mau(growth_fn) -> DataFrame:
        return growth_fn(active("month", "mau"), "month", "mau", 12, "mau_12_months_ago", "yoy_mau_growth")

    def weekly_volume() -> DataFrame:
        return outliers.rolling_volume(i.volume, 7)

    def thresholds(iqr_k: float = 1.0) -> DataFrame:
        return outliers.outlier_thresholds(outliers.moving_stats(weekly_volume(), 14), 2.0, iqr_k)

    def alerts(iqr_k: float = 1.0) -> DataFrame:
        return outliers.volume_alerts_from_flags(outliers.flag_outliers(thresholds(iqr_k)))

    return {
        "daily_active_users": lambda: active("day"),
        "weekly_active_users": lambda: active("week"),
        "monthly_active_users": lambda: active("month", "mau"),
        "dau_by_platform": lambda: active("day", by=("platform",)),
        "fill_calendar_dau": lambda: fill_calendar(active("day"), "date", start, as_of, "day", zero_cols=["users"]),
        "yoy_mau_growth_by_lag": lambda: growth_of_mau(growth_by_lag),
        "yoy_mau_growth_by_calendar": lambda: growth_of_mau(growth_by_calendar),
        "rolling_active_users": lambda: activity.rolling_active_users(done, 30, start, end),
        "rolling_active_users_dense": lambda: activity.rolling_active_users(done, 30, start, end, dense=True),
        "rolling_mau_growth": lambda: activity.rolling_growth(done, 30, 30),
        "stickiness": lambda: activity.stickiness(done, 30, start, end),
        "stickiness_by_platform": lambda: activity.stickiness(done, 30, start, end, by=["platform"]),
        "users_from_events": lambda: activity.users_from_events(acts),
        "user_first_last_activity": lambda: activity.user_first_last_activity(seen, users),
        "new_users_weekly": lambda: growth.new_users(users, start),
        "resurrected_users": lambda: growth.resurrected_users(seen, users, start),
        "churned_users": lambda: growth.churned_users(seen, users, start),
        "quick_ratio": lambda: growth.quick_ratio(seen, users, start),
        "growth_accounting_weekly": lambda: growth.growth_accounting(seen, users, start),
        "rolling_new_users": lambda: growth.rolling_new_users(users, 30, start),
        "new_user_share": lambda: growth.new_user_share(done, users, 30, start),
        "day1_retention": lambda: retention.day_n_retention(done, users, 1, start),
        "day7_retention": lambda: retention.day_n_retention(done, users, 7, start),
        "day_n_retention_curve": lambda: retention.day_n_retention_curve(done, users, 1, 30, start),
        "cohort_sizes": lambda: retention.cohort_sizes(users, start),
        "cohort_activity": lambda: retention.cohort_activity(done, users, start),
        "weekly_cohort_retention": lambda: retention.weekly_cohort_retention(done, users, start),
        "monthly_cohort_retention": lambda: retention.monthly_cohort_retention(done, users, start),
        "cohort_retention_by_channel": lambda: retention.weekly_cohort_retention(
            done, users, start, by=["signup_channel"], pct_name="retention"
        ),
        "retention_by_platform": lambda: retention.retention_by_first_platform(acts, users, start, targets),
        "activation_events": lambda: retention.activation_events(acts, users, start, end - dt.timedelta(days=29)),
        "event_gaps": lambda: engagement.event_gaps(i.numbered, 30, start),
        "session_numbers": lambda: engagement.session_numbers(i.numbered, 30, start),
        "user_time_spent": lambda: engagement.user_time_spent(sessions),
        "time_spent_per_dau": lambda: engagement.time_spent_per_dau(sessions),
        "user_session_counts": lambda: engagement.user_session_counts(sessions),
        "sessions_per_user": lambda: engagement.sessions_per_user(sessions),
        "time_per_session": lambda: engagement.time_per_session(sessions),
        "engagement_daily_summary": lambda: engagement.engagement_daily_summary(sessions),
        "weekly_engagement_summary": lambda: engagement.weekly_engagement_summary(sessions),
        "session_length_quantiles": lambda: engagement.session_length_quantiles(sessions),
        "sessions_by_platform": lambda: engagement.platform_sessions(i.platform_sessions),
        "time_spent_per_dau_by_platform": lambda: engagement.platform_time_spent(i.platform_sessions),
        "purchase_funnel": lambda: funnel.purchase_funnel(i.numbered, 30, start),
        "month_end_arr": lambda: revenue.month_end_arr(i.arr_daily, start),
        "subscriber_net_movement": lambda: revenue.subscriber_net_movement(i.arr_history, start),
        "expansion_contraction": lambda: revenue.expansion_contraction(i.arr_history, start),
        "churned_arr": lambda: revenue.churned_arr(i.arr_ledger, start),
        "arr_movements": lambda: revenue.arr_movements(*arr, start, as_of),
        "net_revenue_retention": lambda: revenue.net_revenue_retention(*arr, start, as_of),
        "net_revenue_retention_by_plan": lambda: revenue.net_revenue_retention_by_plan(
            i.arr_history, i.arr_ledger, plans, start, as_of
        ),
        "gross_revenue_retention": lambda: revenue.gross_revenue_retention(*arr, start, as_of),
        "arr_waterfall": lambda: revenue.arr_waterfall(i.arr_ledger, start, as_of),
        "subscriber_arr_balance": lambda: revenue.subscriber_arr_balance(i.arr_ledger, end),
        "arr_from_ledger": lambda: revenue.arr_from_ledger(i.arr_ledger, end),
        "arr_cohort_retention": lambda: revenue.arr_cohort_retention(i.arr_ledger, end),
        "arr_cohort_retention_by_plan": lambda: revenue.arr_cohort_retention(i.arr_ledger, end, plans, ["plan"]),
        "rolling_volume": weekly_volume,
        "moving_stats": lambda: outliers.moving_stats(weekly_volume(), 14),
        "outlier_thresholds": thresholds,
        "flag_outliers": lambda: outliers.flag_outliers(thresholds()),
        "volume_alerts": alerts,
        "volume_alerts_iqr15": lambda: alerts(1.5),
        "volume_alerts_by_event_name": lambda: outliers.volume_alerts(i.counts, start, by=["event_name"]),
        "volume_alert_drivers": lambda: outliers.volume_alert_drivers(i.counts, start),
        "event_name_profile": lambda: profiles.event_name_profile(acts, None if i.counts is i.events else i.counts),
        "late_arrival_profile": lambda: profiles.late_arrival_profile(i.events),
        "approx_daily_active_users": lambda: approx.approx_active_users(done, start, end),
        "approx_rolling_active_users": lambda: approx.approx_rolling_active_users(done, 30, start),
        "approx_monthly_active_users_by_country": lambda: approx.approx_active_users_by(
            done, users, ["country"], start, end
        ),
        "kpi_daily_dashboard": lambda: dashboard.kpi_daily_dashboard(done, i.volume, users, start, end, None),
    }
