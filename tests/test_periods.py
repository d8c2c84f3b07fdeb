"""Reports for a chosen period, the nightly refresh and the churn model."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F
from tidemark.operators import churn
from tidemark.plans import jobs, reports
from tidemark.plans.compare import diff, spark_frame
from tidemark.plans.periods import Inputs, every_report
from tidemark.sources import tables


def test_nightly_refresh_saves_every_report(spark, small_dir, tmp_path):
    saved = {r.table: r for r in jobs.nightly_metrics_refresh(spark, small_dir, out_dir=str(tmp_path)).collect()}
    names = set(every_report(Inputs.read(spark, small_dir, reports.START), reports.START, reports.END, ()))
    assert set(saved) == names | {"user_activity", "daily_event_volume", "sessions"}
    assert {r.through_date for r in saved.values()} == {dt.date(2024, 12, 31)}
    for name in ("kpi_daily_dashboard", "growth_accounting_weekly", "engagement_daily_summary", "volume_alerts",
                 "activation_events", "weekly_cohort_retention", "fill_calendar_dau", "user_first_last_activity"):
        expected = spark_frame(getattr(reports, name)(spark, small_dir))
        assert not diff(spark_frame(spark.read.parquet(saved[name].path)), expected), name


def test_reports_of_an_earlier_day_ignore_later_rows(spark, small_dir):
    found = every_report(Inputs.read(spark, small_dir, reports.START, "2023-06-30"), reports.START, "2023-06-30",
                         reports.TARGETS)
    for name in ("daily_active_users", "volume_alerts", "time_per_session"):
        whole = getattr(reports, name)(spark, small_dir).where("date <= DATE'2023-06-30'")
        assert not diff(spark_frame(found[name]()), spark_frame(whole)), name


def test_metrics_for_a_period_equal_the_reports(spark, small_dir, tmp_path):
    found = jobs.metrics_for_period(spark, small_dir, reports.START, reports.END, reports.TARGETS, str(tmp_path))
    for name in jobs.HEADLINE_METRICS:
        report = jobs.reports.monthly_active_users_frame if name == "monthly_active_users" else getattr(reports, name)
        df = report(spark, small_dir)
        value = F.col(df.columns[-1]).cast("double").alias("value")
        expected = df.select(F.col(df.columns[0]).alias("period"), value).where("value IS NOT NULL")
        actual = found.where(F.col("metric") == name).select("period", "value")
        assert not diff(spark_frame(actual), spark_frame(expected)), name


def test_metrics_for_one_day(spark, small_dir, tmp_path):
    found = jobs.metrics_for_period(spark, small_dir, "2024-03-04", None, ("purchase",), str(tmp_path)).collect()
    assert found and {r.period for r in found} == {dt.date(2024, 3, 4)}


def test_churn_risk_beats_the_overall_share(spark, small_dir, tmp_path):
    scored = jobs.churn_risk_scores(spark, small_dir, str(tmp_path)).toPandas()
    assert scored.churn_risk.between(0, 1).all()
    assert scored.churned[scored.week == dt.date(2024, 12, 23)].isna().all()
    known = scored.dropna()
    gone = known.churned.astype(float)
    ranks = known.churn_risk.rank()
    area = (ranks[gone == 1].mean() - (gone.sum() + 1) / 2) / (gone == 0).sum()
    assert area >= 0.75
    assert ((gone - known.churn_risk) ** 2).mean() <= 0.85 * gone.var(ddof=0)


def test_churn_scores_see_no_later_event(spark, small_dir, tmp_path):
    events, users = tables.app_events(spark, small_dir), tables.app_users(spark, small_dir)
    churn.fit(events, users, "2024-07-01", str(tmp_path / "model"))
    week = ("2024-09-02", "2024-09-02")
    whole = churn.score(events, users, str(tmp_path / "model"), *week)
    early = churn.score(events.where("event_date < DATE'2024-09-09'"), users, str(tmp_path / "model"), *week)
    assert not diff(spark_frame(early), spark_frame(whole))
