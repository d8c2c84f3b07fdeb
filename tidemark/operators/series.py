"""Operators on small time series: calendars, lagged growth, gap filling.

A series here has one row per period (day, week or month), so its size is
bounded by the calendar span, not by the data volume. Windows without a
partition key are therefore safe on it: they run as one small task after the
large inputs have been reduced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import as_date, growth_percent

_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}


def _align(d: dt.date, grain: str) -> dt.date:
    if grain == "week":
        return d - dt.timedelta(days=d.weekday())
    if grain == "month":
        return d.replace(day=1)
    return d


def calendar(
    spark: SparkSession,
    start: str | dt.date,
    end: str | dt.date,
    grain: str = "day",
    name: str = "date",
) -> DataFrame:
    """One row per period from ``start`` to ``end`` inclusive.

    Weeks start on Monday and months on the 1st; ``start`` and ``end`` are
    aligned to their period first. An empty range gives an empty frame.
    """
    lo, hi = _align(as_date(start), grain), _align(as_date(end), grain)
    schema = T.StructType([T.StructField(name, T.DateType(), False)])
    if lo > hi:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr(_STEP[grain]))).alias(name)
    )


def fill_calendar(
    series: DataFrame,
    time_col: str,
    start: str | dt.date,
    as_of: str | dt.date,
    grain: str = "day",
    zero_cols: Iterable[str] = (),
) -> DataFrame:
    """Give ``series`` one row per period from ``start`` to the day before ``as_of``.

    Flow columns listed in ``zero_cols`` become 0 where the period has no
    row; every other column (a level such as ARR) stays NULL, since a
    missing level is unknown rather than zero.
    """
    last = as_date(as_of) - dt.timedelta(days=1)
    spine = calendar(series.sparkSession, start, last, grain, time_col)
    filled = spine.join(series, time_col, "left")
    zero = set(zero_cols)
    out: list[Column] = []
    for c in filled.columns:
        if c in zero:
            dtype = filled.schema[c].dataType
            out.append(F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)


def growth_by_lag(
    series: DataFrame,
    time_col: str,
    value_col: str,
    periods: int,
    prior_name: str,
    growth_name: str,
) -> DataFrame:
    """Percent change against the row ``periods`` positions earlier.

    Offsets count rows, so a missing period stretches them; use
    ``growth_by_calendar`` or fill the calendar first for calendar offsets.
    """
    w = Window.orderBy(time_col)
    return series.withColumn(prior_name, F.lag(value_col, periods).over(w)).withColumn(
        growth_name, growth_percent(value_col, prior_name)
    )


def growth_by_calendar(
    series: DataFrame,
    time_col: str,
    value_col: str,
    months: int,
    prior_name: str,
    growth_name: str,
) -> DataFrame:
    """Percent change against the period exactly ``months`` calendar months earlier."""
    prior = series.select(
        F.add_months(F.col(time_col), months).alias(time_col),
        F.col(value_col).alias(prior_name),
    )
    return series.join(prior, time_col, "left").withColumn(
        growth_name, growth_percent(value_col, prior_name)
    )
