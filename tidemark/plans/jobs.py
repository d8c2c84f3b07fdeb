"""Jobs that write tables: loads, the saved metric tables and the nightly refresh.

Each job takes the input folder and, optionally, an output folder; without
one it writes under the session's shared checkpoint folder, in a fresh
folder per run. Every job returns the table it wrote, read back from
storage.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import as_date, is_target, ts_ntz_lit
from tidemark.operators import changes, churn, engagement, forecast, outliers
from tidemark.plans import reports
from tidemark.plans.periods import ACTIVITY_COLUMNS, Inputs, every_report
from tidemark.session import work_dir
from tidemark.sources import erasure, loaders, tables
from tidemark.sources.store import commit_snapshot, read_snapshot


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_dir(spark, name)


def load_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate and deduplicate raw events into the events table (partitioned by date)."""
    out = _out(spark, out_dir, "load_events")
    report = loaders.load_events(tables.app_events(spark, base), out, reports.START, reports.END)
    return read_snapshot(spark, report["events_table"]).select(*loaders.EVENT_COLUMNS)


def load_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the user snapshots into the users table, latest version per user."""
    out = _out(spark, out_dir, "load_users")
    root = os.path.join(out, "users")
    loaders.load_users(tables.app_users(spark, base), root)
    return read_snapshot(spark, root).select(*loaders.USER_COLUMNS)


def load_arr_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean the ARR ledger into one row per movement, quarantining bad rows."""
    out = _out(spark, out_dir, "load_arr_ledger")
    report = loaders.load_arr_ledger(tables.arr_ledger(spark, base), out)
    return read_snapshot(spark, report["ledger_table"])


def monthly_active_users(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Compute monthly active users and save them as the monthly_active_users table."""
    root = os.path.join(_out(spark, out_dir, "monthly_active_users"), "monthly_active_users")
    commit_snapshot(reports.monthly_active_users_frame(spark, base), root, (), {"job": "monthly_active_users"})
    return read_snapshot(spark, root)


def sessionize_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build the sessions table and save it partitioned by date."""
    root = os.path.join(_out(spark, out_dir, "sessionize_events"), "sessions")
    commit_snapshot(reports.sessions_frame(spark, base), root, ["date"], {"job": "sessionize_events"})
    return read_snapshot(spark, root).select(
        "date", "user_id", "user_session_number", "session_start_at", "session_end_at", "session_length"
    )


def snapshot_changes(
    spark: SparkSession, base: str, old: str = "2024-12-01", new: str = "2025-01-01", out_dir: str | None = None
) -> DataFrame:
    """How late arrivals restated the sessions table between two days.

    Saves the table as it was known before ``old`` and before ``new`` as two versions, and
    compares these. ``changes.version_changes`` does the same for any two saved versions.
    """
    root = os.path.join(_out(spark, out_dir, "snapshot_changes"), "sessions")
    events, versions = tables.app_events(spark, base), []
    for day in (old, new):
        sessions = engagement.sessions(events.where(F.col("received_at") < ts_ntz_lit(day)), 30, reports.START)
        versions.append(spark.read.parquet(commit_snapshot(sessions, root, (), {"received_before": day})["path"]))
    return changes.version_changes(*versions, ["date", "user_id", "user_session_number"])


def churn_risk_scores(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the churn model on the time before mid-2024 and score the weeks since.

    A later run can score new weeks with ``churn.score`` and the saved model.
    """
    model = os.path.join(_out(spark, out_dir, "churn_risk_scores"), "churn_model")
    events, users = tables.app_events(spark, base), tables.app_users(spark, base)
    churn.fit(events, users, "2024-07-01", model)
    return churn.score(events, users, model, "2024-07-01", "2024-12-23")


def forget_users_of_country(
    spark: SparkSession, base: str, country: str = "SE", out_dir: str | None = None
) -> DataFrame:
    """Load the events, users and sessions tables and forget the users of one country in them.

    For example when the product leaves a market. Returns the events table afterwards;
    ``erasure.forget_users`` does the same for any list of users in tables that exist, and
    returns what it changed.
    """
    out = _out(spark, out_dir, "forget_users")
    load_events(spark, base, out)
    load_users(spark, base, out)
    sessionize_events(spark, base, out)
    users = tables.app_users(spark, base).where(F.col("country") == country)
    erasure.forget_users(users, tables.app_events(spark, base), out)
    return read_snapshot(spark, os.path.join(out, "events")).select(*loaders.EVENT_COLUMNS)


def active_users_forecast(
    spark: SparkSession,
    base: str,
    start: str | dt.date = "2024-01-01",
    end: str | dt.date = "2024-12-02",
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast daily active users per platform for four weeks, and compare past forecasts with the truth.

    Forecasts are made for every Monday from ``start`` to ``end`` and for the day after the
    latest data, whose outcome isn't known yet. All are saved as the table
    active_users_forecast; those of the Mondays are returned.
    """
    out = _out(spark, out_dir, "active_users_forecast")
    commit_snapshot(reports.dau_by_platform(spark, base), os.path.join(out, "dau_by_platform"))
    daily = read_snapshot(spark, os.path.join(out, "dau_by_platform"))
    latest = daily.agg(F.max("date")).first()[0]
    start, end = as_date(start), as_date(end)
    mondays = [d for d in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)) if d.weekday() == 0]
    coming = [latest + dt.timedelta(days=1)] if latest else []
    forecasts = forecast.with_outcome(forecast.forecast_daily(daily, mondays + coming), daily, latest)
    root = os.path.join(out, "active_users_forecast")
    commit_snapshot(forecasts, root, (), {"job": "active_users_forecast", "latest": latest})
    return read_snapshot(spark, root).where(F.col("forecast_date").isin(mondays))


# Headline metrics of a period: the first column of each is its period, the last its value.
HEADLINE_METRICS = [
    "daily_active_users",
    "weekly_active_users",
    "monthly_active_users",
    "rolling_active_users",
    "stickiness",
    "day1_retention",
    "quick_ratio",
    "time_spent_per_dau",
    "volume_alerts",
    "net_revenue_retention",
]


def metrics_for_period(
    spark: SparkSession,
    base: str,
    start: str | dt.date = "2024-01-01",
    end: str | dt.date | None = "2024-06-30",
    targets: tuple[str, ...] = ("add_to_cart", "purchase"),
    out_dir: str | None = None,
) -> DataFrame:
    """Headline metrics from ``start`` to ``end``, with ``targets`` as the events that make a user active.

    Without ``end`` the period is the single day ``start``. Saved as the table
    metrics_for_period, one row per metric and date; unknown values are left out.
    """
    start = as_date(start)
    end = as_date(end) or start
    found = every_report(Inputs.read(spark, base, start), start, end, targets)
    parts = []
    for name in HEADLINE_METRICS:
        df = found[name]()
        period, value = F.col(df.columns[0]), F.col(df.columns[-1]).cast("double")
        parts.append(df.select(F.lit(name).alias("metric"), period.alias("period"), value.alias("value")))
    rows = reduce(DataFrame.unionByName, parts).where((F.col("period") <= F.lit(end)) & F.col("value").isNotNull())
    root = os.path.join(_out(spark, out_dir, "metrics_for_period"), "metrics_for_period")
    commit_snapshot(rows, root, (), {"start": start, "end": end, "targets": list(targets)})
    return read_snapshot(spark, root)


def nightly_metrics_refresh(
    spark: SparkSession, base: str, day: str | dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run every report on the data through ``day`` and save each as a table.

    Without ``day`` the refresh covers the latest event date. The event log is
    first turned into a few tables that the reports start from: who did what on
    each day, the events per day, the events in order with their session
    numbers, and the sessions. So no report sorts the log by itself. Each table
    is written as a new snapshot, so readers keep the previous night's until it
    is committed. Returns one row per report and shared result: its name, the
    day, the committed version, the row count and the location.
    """
    out = _out(spark, out_dir, "nightly_metrics_refresh")
    day = as_date(day) or tables.app_events(spark, base).agg(F.max("event_date")).first()[0]
    written = []

    def store(table: str, df: DataFrame) -> tuple[dict, DataFrame]:
        entry = commit_snapshot(df, os.path.join(out, table), (), {"job": "nightly", "through": day})
        return entry, spark.read.schema(df.schema).parquet(entry["path"])

    def save(table: str, df: DataFrame) -> DataFrame:
        entry, saved = store(table, df)
        written.append((table, day, entry["version"], saved.count(), entry["path"]))
        return saved

    raw = Inputs.read(spark, base, reports.START, day)
    first_at = F.min("event_time").alias("event_time")
    activity = save("user_activity", raw.events.groupBy(*ACTIVITY_COLUMNS).agg(first_at))
    is_active = F.max(is_target("event_name", reports.TARGETS)).alias("is_active")
    _, user_days = store("user_days", activity.groupBy("user_id", "event_date", "platform").agg(is_active))
    _, counts = store("event_counts", outliers.event_counts(raw.events))
    _, numbered = store("numbered_events", engagement.numbered_events(raw.events, 30, reports.START))
    _, sessions = store("platform_sessions", engagement.sessions_with_platform(numbered))
    shared = replace(
        raw,
        activity=activity,
        user_days=user_days,
        counts=counts,
        numbered=numbered,
        volume=save("daily_event_volume", outliers.daily_event_volume(counts, reports.START)),
        sessions=save("sessions", sessions.drop("platform")),
        platform_sessions=sessions,
    )
    for name, report in every_report(shared, reports.START, day, reports.TARGETS).items():
        save(name, report())
    return spark.createDataFrame(
        written, "table string, through_date date, version bigint, rows bigint, path string"
    )
