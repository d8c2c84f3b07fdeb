"""Forecasts of daily active users from the recent level and the usual shape of a week.

The input has one row per date and group, so its size is bounded by the calendar. A
forecast takes the group's daily mean over the last weeks and spreads it over the
weekdays as they shared the users of the last half year. Averages over weeks keep
single odd days, such as an outage, from being repeated four times.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_daily(
    daily: DataFrame,
    made_on: Iterable[dt.date],
    by: str = "platform",
    value: str = "users",
    days_ahead: int = 28,
    level_weeks: int = 4,
    shape_weeks: int = 26,
) -> DataFrame:
    """Expected ``value`` for ``days_ahead`` days from each date in ``made_on``, itself included.

    ``daily`` has columns date, ``by`` and ``value``; a date without a row counts as 0, and
    NULL is a group of its own. Each forecast uses only earlier dates, and covers every group
    that has one. A group with no users in the last half year is expected to have none.
    Returns forecast_date, ``by``, date and expected_users.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(made_on))]).cast("array<date>")
    age = F.date_diff("forecast_date", "date")
    in_shape = age <= 7 * shape_weeks
    history = daily.select("date", by, value, F.explode(F.filter(days, lambda d: d > F.col("date"))).alias("forecast_date"))
    learnt = history.groupBy("forecast_date", by).agg(
        F.sum(F.when(age <= 7 * level_weeks, F.col(value)).otherwise(0)).alias("level"),
        F.sum(F.when(in_shape, F.col(value)).otherwise(0)).alias("total"),
        F.array(
            *[F.sum(F.when(in_shape & (F.dayofweek("date") == d), F.col(value)).otherwise(0)) for d in range(1, 8)]
        ).alias("by_weekday"),
    )
    ahead = F.sequence(F.col("forecast_date"), F.date_add("forecast_date", days_ahead - 1))
    share = F.element_at("by_weekday", F.dayofweek("date")) / F.nullif("total", F.lit(0))
    return learnt.withColumn("date", F.explode(ahead)).select(
        "forecast_date", by, "date", F.coalesce(share * F.col("level") / level_weeks, F.lit(0.0)).alias("expected_users")
    )


def with_outcome(
    forecasts: DataFrame, daily: DataFrame, known_through: dt.date | None, by: str = "platform", value: str = "users"
) -> DataFrame:
    """Add what ``value`` turned out to be: 0 for a date without a row, NULL after ``known_through``."""
    actual = daily.select(F.col("date").alias("day"), F.col(by).alias("group"), F.col(value).alias("actual"))
    joined = forecasts.join(actual, (F.col("date") == F.col("day")) & F.col(by).eqNullSafe(F.col("group")), "left")
    known = F.col("date") <= F.lit(known_through).cast("date")
    return joined.select(*forecasts.columns, F.when(known, F.coalesce("actual", F.lit(0))).cast("long").alias(value))
