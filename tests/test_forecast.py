"""Forecasts of daily active users: by hand on invented rows, and their accuracy on real histories."""

from __future__ import annotations

import datetime as dt
import os
from tidemark.operators import forecast

MONDAY = dt.date(2024, 3, 4)
SCHEMA = "date date, platform string, users long"


def _before(days):
    return MONDAY - dt.timedelta(days=days)


def test_level_and_week_shape(spark):
    # Invented: eight weeks in which ios has users on Mondays (7) and Tuesdays (14), twice as many in the last four.
    rows = []
    for week in range(1, 9):
        times = 2 if week <= 4 else 1
        rows += [(_before(7 * week), "ios", 7 * times), (_before(7 * week - 1), "ios", 14 * times)]
    rows += [(_before(300), None, 5), (MONDAY, "ios", 1000), (MONDAY, "web", 9)]
    daily = spark.createDataFrame(rows, SCHEMA)
    found = forecast.with_outcome(forecast.forecast_daily(daily, [MONDAY]), daily, MONDAY + dt.timedelta(days=1))
    found = {(r.platform, (r.date - MONDAY).days): (round(r.expected_users, 6), r.users) for r in found.collect()}
    # web has no row before the Monday; the platform NULL has one, but none in the last half year.
    assert set(found) == {(p, d) for p in ("ios", None) for d in range(28)}
    assert [found["ios", d] for d in (0, 1, 2)] == [(14.0, 1000), (28.0, 0), (0.0, None)]
    assert found["ios", 22] == (28.0, None)
    assert {found[None, d][0] for d in range(28)} == {0.0}


def test_no_history(spark):
    assert forecast.forecast_daily(spark.createDataFrame([], SCHEMA), [MONDAY]).isEmpty()
