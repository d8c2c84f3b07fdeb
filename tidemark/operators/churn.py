"""Predict which of a week's active users are gone the week after.

The log is reduced to one row per user and active week; everything the model
sees is that week and the ones before it, so a score never looks ahead. The
model is fitted once, saved, and scores later weeks as they come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import as_date, date_lit, week_start

FEATURES = [
    "log_days",
    "last_day",
    "log_events",
    "log_gap",
    "first_week",
    "share_4",
    "share_12",
    "recent_days",
    "log_tenure",
    "active_last_week",
]


def user_weeks(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per known user and active week with what the model sees, and whether the user churned.

    Users without a sign-up date, and weeks before the sign-up week, have no
    row. ``churned`` is whether the user has no activity in the week after.
    """
    days = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "event_date").agg(F.count("*").alias("events"))
    weeks = days.groupBy("user_id", week_start("event_date").alias("week")).agg(
        F.count("*").alias("days"),
        F.max(F.weekday("event_date")).alias("last_day"),
        F.sum("events").alias("events"),
    )
    number = F.unix_date("week")
    by_week = Window.partitionBy("user_id").orderBy("week")

    def last(n: int):
        return Window.partitionBy("user_id").orderBy(number).rangeBetween(-7 * (n - 1), 0)

    gap = F.datediff("week", F.lag("week").over(by_week)) / 7
    seen = weeks.select(
        "user_id",
        "week",
        "last_day",
        F.log1p("days").alias("log_days"),
        F.log1p("events").alias("log_events"),
        F.coalesce(F.log(gap), F.lit(0.0)).alias("log_gap"),
        gap.isNull().cast("int").alias("first_week"),
        F.coalesce(gap == 1, F.lit(False)).cast("int").alias("active_last_week"),
        F.count("*").over(last(4)).alias("weeks_4"),
        F.count("*").over(last(12)).alias("weeks_12"),
        F.log1p(F.sum("days").over(last(4))).alias("recent_days"),
        F.coalesce(F.lead("week").over(by_week) > F.date_add("week", 7), F.lit(True)).alias("churned"),
    )
    tenure = F.datediff("week", week_start("created_date")) / 7 + 1
    return (
        seen.join(users.where(F.col("created_date").isNotNull()).select("user_id", "created_date"), "user_id")
        .where(tenure >= 1)
        .withColumn("log_tenure", F.log(tenure))
        .withColumn("share_4", F.col("weeks_4") / F.least(tenure, F.lit(4)))
        .withColumn("share_12", F.col("weeks_12") / F.least(tenure, F.lit(12)))
        .select("user_id", "week", "churned", *FEATURES)
    )


def fit(events: DataFrame, users: DataFrame, before: str | dt.date, path: str) -> None:
    """Fit the model on the events dated before ``before`` and save it at ``path``.

    The last week in that time is left out, as the week after it isn't known.
    """
    known = user_weeks(events.where(F.col("event_date") < date_lit(before)), users)
    rows = known.where(F.col("week") <= date_lit(as_date(before) - dt.timedelta(days=14)))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(rows.withColumn("label", F.col("churned").cast("double")))
    model.write().save(path)


def score(events: DataFrame, users: DataFrame, path: str, first_week, last_week) -> DataFrame:
    """Churn risk of every user active in the weeks from ``first_week`` to ``last_week``.

    Uses the model saved at ``path``. ``churned`` is NULL in the last week,
    as the week after it isn't complete.
    """
    weeks = user_weeks(events, users).where(F.col("week").between(date_lit(first_week), date_lit(last_week)))
    return PipelineModel.load(path).transform(weeks).select(
        "user_id",
        "week",
        vector_to_array("probability")[1].alias("churn_risk"),
        F.when(F.col("week") < date_lit(last_week), F.col("churned")).alias("churned"),
    )
