"""The standard reports, each a job of (spark, base folder) -> DataFrame.

Each job reads the tables it needs from ``base`` with their declared
schemas and applies the operators with the product's standard parameters:
activity from 2022-01-01, page views, clicks and purchases as the events
that make a user active, and calendars that end the day before 2025-01-01.
Output columns and types are fixed here, in the order a report shows them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import canonical_name
from tidemark.operators import (
    activity,
    approx,
    attribution,
    dashboard,
    engagement,
    funnel,
    growth,
    outliers,
    paid_usage,
    paths,
    profiles,
    retention,
    revenue,
)
from tidemark.operators.series import fill_calendar, growth_by_calendar, growth_by_lag
from tidemark.sources import loaders, tables

# Standard report parameters.
START = "2022-01-01"
END = "2024-12-31"
AS_OF = "2025-01-01"
# Event names that make a user active, matched exactly as stored.
TARGETS = ("page_view", "click", "purchase")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return tables.app_events(spark, base)


def _users(spark: SparkSession, base: str) -> DataFrame:
    return tables.app_users(spark, base)


# --- active users ----------------------------------------------------------


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_users(_events(spark, base), "day", START, END, TARGETS)


def weekly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_users(_events(spark, base), "week", START, END, TARGETS)


def monthly_active_users_frame(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_users(_events(spark, base), "month", START, END, TARGETS, value_name="mau")


def dau_by_platform(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_users(_events(spark, base), "day", START, END, TARGETS, by=["platform"]).select(
        "date", "platform", "users"
    )


def fill_calendar_dau(spark: SparkSession, base: str) -> DataFrame:
    return fill_calendar(daily_active_users(spark, base), "date", START, AS_OF, "day", zero_cols=["users"])


def yoy_mau_growth_by_lag(spark: SparkSession, base: str) -> DataFrame:
    return growth_by_lag(
        monthly_active_users_frame(spark, base), "month", "mau", 12, "mau_12_months_ago", "yoy_mau_growth"
    )


def yoy_mau_growth_by_calendar(spark: SparkSession, base: str) -> DataFrame:
    return growth_by_calendar(
        monthly_active_users_frame(spark, base), "month", "mau", 12, "mau_12_months_ago", "yoy_mau_growth"
    ).select("month", "mau", "mau_12_months_ago", "yoy_mau_growth")


def rolling_active_users(spark: SparkSession, base: str) -> DataFrame:
    return activity.rolling_active_users(_events(spark, base), 30, START, None, TARGETS)


def rolling_active_users_dense(spark: SparkSession, base: str) -> DataFrame:
    return activity.rolling_active_users(_events(spark, base), 30, START, END, TARGETS, dense=True)


def rolling_mau_growth(spark: SparkSession, base: str) -> DataFrame:
    return activity.rolling_growth(_events(spark, base), 30, 30, TARGETS)


def stickiness(spark: SparkSession, base: str) -> DataFrame:
    return activity.stickiness(_events(spark, base), 30, START, None, TARGETS)


def stickiness_by_platform(spark: SparkSession, base: str) -> DataFrame:
    return activity.stickiness(_events(spark, base), 30, START, None, TARGETS, by=["platform"])


def users_from_events(spark: SparkSession, base: str) -> DataFrame:
    return activity.users_from_events(_events(spark, base))


def user_first_last_activity(spark: SparkSession, base: str) -> DataFrame:
    return activity.user_first_last_activity(_events(spark, base), _users(spark, base))


# --- growth accounting -----------------------------------------------------


def new_users_weekly(spark: SparkSession, base: str) -> DataFrame:
    return growth.new_users(_users(spark, base), START)


def resurrected_users(spark: SparkSession, base: str) -> DataFrame:
    return growth.resurrected_users(_events(spark, base), _users(spark, base), START)


def churned_users(spark: SparkSession, base: str) -> DataFrame:
    return growth.churned_users(_events(spark, base), _users(spark, base), START)


def quick_ratio(spark: SparkSession, base: str) -> DataFrame:
    return growth.quick_ratio(_events(spark, base), _users(spark, base), START)


def growth_accounting_weekly(spark: SparkSession, base: str) -> DataFrame:
    return growth.growth_accounting(_events(spark, base), _users(spark, base), START)


def rolling_new_users(spark: SparkSession, base: str) -> DataFrame:
    return growth.rolling_new_users(_users(spark, base), 30, START)


def new_user_share(spark: SparkSession, base: str) -> DataFrame:
    return growth.new_user_share(_events(spark, base), _users(spark, base), 30, START, TARGETS)


# --- retention -------------------------------------------------------------


def day1_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.day_n_retention(_events(spark, base), _users(spark, base), 1, START, TARGETS)


def day7_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.day_n_retention(_events(spark, base), _users(spark, base), 7, START, TARGETS)


def day_n_retention_curve(spark: SparkSession, base: str) -> DataFrame:
    return retention.day_n_retention_curve(_events(spark, base), _users(spark, base), 1, 30, START, TARGETS)


def cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    return retention.cohort_sizes(_users(spark, base), START)


def cohort_activity(spark: SparkSession, base: str) -> DataFrame:
    return retention.cohort_activity(_events(spark, base), _users(spark, base), START, TARGETS)


def weekly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.weekly_cohort_retention(_events(spark, base), _users(spark, base), START, TARGETS)


def cohort_retention_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return retention.weekly_cohort_retention(
        _events(spark, base), _users(spark, base), START, TARGETS, by=["signup_channel"], pct_name="retention"
    ).select(
        "starting_week", "signup_channel", "weeks_since_created", "cohort_size", "retained_users", "retention"
    )


def retention_by_platform(spark: SparkSession, base: str) -> DataFrame:
    return retention.retention_by_first_platform(_events(spark, base), _users(spark, base), START, TARGETS)


def monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.monthly_cohort_retention(_events(spark, base), _users(spark, base), START, TARGETS).select(
        "cohort_month", "months_since_created", "cohort_size", "retained_users", "retention"
    )


def activation_events(spark: SparkSession, base: str) -> DataFrame:
    # The last cohort whose first 30 days end by END.
    last = dt.date.fromisoformat(END) - dt.timedelta(days=29)
    return retention.activation_events(_events(spark, base), _users(spark, base), START, last)


# --- engagement ------------------------------------------------------------


def event_gaps(spark: SparkSession, base: str) -> DataFrame:
    return engagement.event_gaps(_events(spark, base), 30, START)


def session_numbers(spark: SparkSession, base: str) -> DataFrame:
    return engagement.session_numbers(_events(spark, base), 30, START)


def sessions_frame(spark: SparkSession, base: str) -> DataFrame:
    return engagement.sessions(_events(spark, base), 30, START)


def user_time_spent(spark: SparkSession, base: str) -> DataFrame:
    return engagement.user_time_spent(sessions_frame(spark, base))


def time_spent_per_dau(spark: SparkSession, base: str) -> DataFrame:
    return engagement.time_spent_per_dau(sessions_frame(spark, base))


def user_session_counts(spark: SparkSession, base: str) -> DataFrame:
    return engagement.user_session_counts(sessions_frame(spark, base))


def sessions_per_user(spark: SparkSession, base: str) -> DataFrame:
    return engagement.sessions_per_user(sessions_frame(spark, base))


def time_per_session(spark: SparkSession, base: str) -> DataFrame:
    return engagement.time_per_session(sessions_frame(spark, base))


def sessions_by_platform(spark: SparkSession, base: str) -> DataFrame:
    return engagement.sessions_by_first_platform(_events(spark, base), 30, START).select(
        "date", "platform", F.col("sessions").cast("bigint"), "avg_time_per_session"
    )


def time_spent_per_dau_by_platform(spark: SparkSession, base: str) -> DataFrame:
    return engagement.time_spent_per_dau_by_platform(_events(spark, base), 30, START)


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnel.purchase_funnel(_events(spark, base), 30, START)


def engagement_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return engagement.engagement_daily_summary(sessions_frame(spark, base))


def weekly_engagement_summary(spark: SparkSession, base: str) -> DataFrame:
    return engagement.weekly_engagement_summary(sessions_frame(spark, base))


def session_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return engagement.session_length_quantiles(sessions_frame(spark, base))


# --- revenue ---------------------------------------------------------------


def _revenue_inputs(spark: SparkSession, base: str):
    return tables.arr_daily(spark, base), tables.arr_history(spark, base), tables.arr_ledger(spark, base)


def month_end_arr(spark: SparkSession, base: str) -> DataFrame:
    return revenue.month_end_arr(tables.arr_daily(spark, base), START)


def subscriber_net_movement(spark: SparkSession, base: str) -> DataFrame:
    return revenue.subscriber_net_movement(tables.arr_history(spark, base), START)


def expansion_contraction(spark: SparkSession, base: str) -> DataFrame:
    return revenue.expansion_contraction(tables.arr_history(spark, base), START)


def churned_arr(spark: SparkSession, base: str) -> DataFrame:
    return revenue.churned_arr(tables.arr_ledger(spark, base), START)


def arr_movements(spark: SparkSession, base: str) -> DataFrame:
    return revenue.arr_movements(*_revenue_inputs(spark, base), START, AS_OF)


def net_revenue_retention(spark: SparkSession, base: str) -> DataFrame:
    return revenue.net_revenue_retention(*_revenue_inputs(spark, base), START, AS_OF)


def net_revenue_retention_by_plan(spark: SparkSession, base: str) -> DataFrame:
    plans = _users(spark, base).select(F.col("user_id").alias("subscriber_id"), "plan")
    return revenue.net_revenue_retention_by_plan(
        tables.arr_history(spark, base), tables.arr_ledger(spark, base), plans, START, AS_OF
    )


def gross_revenue_retention(spark: SparkSession, base: str) -> DataFrame:
    return revenue.gross_revenue_retention(*_revenue_inputs(spark, base), START, AS_OF)


def arr_waterfall(spark: SparkSession, base: str) -> DataFrame:
    return revenue.arr_waterfall(tables.arr_ledger(spark, base), START, AS_OF)


def subscriber_arr_balance(spark: SparkSession, base: str) -> DataFrame:
    return revenue.subscriber_arr_balance(tables.arr_ledger(spark, base), END)


def arr_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return revenue.arr_cohort_retention(tables.arr_ledger(spark, base), END)


def arr_cohort_retention_by_plan(spark: SparkSession, base: str) -> DataFrame:
    plans = _users(spark, base).select(F.col("user_id").alias("subscriber_id"), "plan")
    return revenue.arr_cohort_retention(tables.arr_ledger(spark, base), END, plans, ["plan"])


def arr_from_ledger(spark: SparkSession, base: str) -> DataFrame:
    return revenue.arr_from_ledger(tables.arr_ledger(spark, base), END)


def clean_ledger(spark: SparkSession, base: str) -> DataFrame:
    return revenue.clean_ledger(tables.arr_ledger(spark, base))


# --- event volume ----------------------------------------------------------


def daily_event_volume(spark: SparkSession, base: str) -> DataFrame:
    return outliers.daily_event_volume(_events(spark, base), START)


def rolling_volume(spark: SparkSession, base: str) -> DataFrame:
    return outliers.rolling_volume(daily_event_volume(spark, base), 7)


def moving_stats(spark: SparkSession, base: str) -> DataFrame:
    return outliers.moving_stats(rolling_volume(spark, base), 14)


def outlier_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return outliers.outlier_thresholds(moving_stats(spark, base), 2.0, 1.0)


def flag_outliers(spark: SparkSession, base: str) -> DataFrame:
    return outliers.flag_outliers(outlier_thresholds(spark, base))


def volume_alerts(spark: SparkSession, base: str) -> DataFrame:
    return outliers.volume_alerts(_events(spark, base), START, 7, 14, 2.0, 1.0)


def volume_alerts_iqr15(spark: SparkSession, base: str) -> DataFrame:
    return outliers.volume_alerts(_events(spark, base), START, 7, 14, 2.0, 1.5)


def volume_alerts_by_event_name(spark: SparkSession, base: str) -> DataFrame:
    return outliers.volume_alerts(_events(spark, base), START, 7, 14, 2.0, 1.0, by=["event_name"])


def volume_alert_drivers(spark: SparkSession, base: str) -> DataFrame:
    return outliers.volume_alert_drivers(_events(spark, base), START, 7, 14, 2.0, 1.0)


# --- profiles --------------------------------------------------------------


def event_name_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.event_name_profile(_events(spark, base))


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.late_arrival_profile(_events(spark, base))


# --- approximate counts ----------------------------------------------------


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_active_users(_events(spark, base), START, END, TARGETS)


def approx_rolling_active_users(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_rolling_active_users(_events(spark, base), 30, START, TARGETS)


def approx_monthly_active_users_by_country(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_active_users_by(
        _events(spark, base), _users(spark, base), ["country"], START, END, TARGETS
    ).select("month", "country", "mau")


# --- the daily dashboard ---------------------------------------------------


def kpi_daily_dashboard(spark: SparkSession, base: str) -> DataFrame:
    events = _events(spark, base)
    volume = outliers.daily_event_volume(events, START)
    return dashboard.kpi_daily_dashboard(events, volume, _users(spark, base), START, END, TARGETS)


# --- paths, attribution and properties ---------------------------------------


def purchase_last_touch(spark: SparkSession, base: str) -> DataFrame:
    columns = {c: F.col(c) for c in ("user_id", "event_time", "event_name", "platform")}
    events = loaders.first_deliveries(_events(spark, base), START, END, **columns)
    return attribution.last_touch(events).select(
        "event_id",
        "user_id",
        F.col("event_time").alias("purchased_at"),
        F.col("platform").alias("purchase_platform"),
        F.col("touch_time").alias("viewed_at"),
        "touch_platform",
    )


def cart_conversion(spark: SparkSession, base: str) -> DataFrame:
    columns = {c: F.col(c) for c in ("user_id", "event_time", "event_name", "platform")}
    carts = attribution.first_follow_up(loaders.first_deliveries(_events(spark, base), START, END, **columns))
    return carts.select(
        "event_id", "user_id", "platform", F.col("event_time").alias("carted_at"), F.col("follow_up_time").alias("purchased_at")
    )


def frequent_event_paths(spark: SparkSession, base: str) -> DataFrame:
    return paths.frequent_paths(paths.event_triples(_events(spark, base), 30, START))


def event_properties_profile(spark: SparkSession, base: str) -> DataFrame:
    none = F.expr("cast(array() as array<struct<key: string, type: string>>)")
    keys = F.when(F.col("properties").isNull(), none).otherwise(profiles.property_types("properties"))
    columns = {"event_name": canonical_name("event_name"), "keys": keys}
    return profiles.event_properties_profile(loaders.first_deliveries(_events(spark, base), START, END, **columns))


# --- deeper views of active and paying users ---------------------------------


def active_users_rollup(spark: SparkSession, base: str) -> DataFrame:
    return activity.active_users_rollup(_events(spark, base), _users(spark, base), START, END, TARGETS)


def approx_user_overlap(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_user_overlap(_events(spark, base), START, END, TARGETS)


def retention_survival(spark: SparkSession, base: str) -> DataFrame:
    return retention.retention_survival(_events(spark, base), _users(spark, base), START, END, TARGETS)


def paying_user_engagement(spark: SparkSession, base: str) -> DataFrame:
    return paid_usage.paying_user_engagement(sessions_frame(spark, base), tables.arr_ledger(spark, base), END)


def paid_conversion(spark: SparkSession, base: str) -> DataFrame:
    return retention.paid_conversion(_users(spark, base), tables.arr_ledger(spark, base), START, END)


def arr_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return revenue.arr_reconciliation(tables.arr_history(spark, base), tables.arr_ledger(spark, base))
