"""Properties checked against brute-force Python versions on random rows.

The random logs include repeated events, ties in time, anonymous (NULL)
users and events just under and over the session timeout.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random

import pytest

from tests.golden import d
from tidemark.operators import activity, engagement
from tidemark.sources.tables import APP_EVENTS_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def random_log(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = rng.choice([None, 1, 2, 3, 4, 5, 5, 5, 5])
        t = BASE + dt.timedelta(seconds=rng.choice([rng.randrange(0, 40 * 86400), rng.randrange(0, 3 * 86400)]))
        t = t.replace(microsecond=rng.choice([0, 100000, 900000]))
        name = rng.choice(["page_view", "click", "purchase", "error", "Click"])
        rows.append((i, user, t, t.date(), name, "ios", None, None, t))
    for r in rng.sample(rows, 40):  # repeated deliveries
        rows.append(r[:8] + (r[8] + dt.timedelta(hours=1),))
    for r in rng.sample(rows, 20):  # ties in time, and gaps of exactly 1799 and 1800 seconds
        for delta in (0, 1799, 1800):
            t = r[2].replace(microsecond=0) + dt.timedelta(seconds=delta)
            rows.append((10_000 + len(rows), r[1], t, t.date(), r[4], "web", None, None, t))
    return rows


def brute_sessions(rows, timeout=1800):
    """Sessions by a plain per-user scan in (time, name) order."""
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append((r[2], r[4], r[3]))
    out = {}
    for user, evs in by_user.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        number, prev = 0, None
        numbers = []
        for t, _name, _date in evs:
            sec = calendar.timegm(t.timetuple())
            if prev is None or sec - prev >= timeout:
                number += 1
            numbers.append(number)
            prev = sec
        # Events at one instant share the highest number reached at that instant.
        last_at = {}
        for (t, _n, _d), num in zip(evs, numbers):
            last_at[t] = num
        for t, _name, date in evs:
            key = (date, user, last_at[t])
            lo, hi = out.get(key, (t, t))
            out[key] = (min(lo, t), max(hi, t))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_match_a_plain_scan(spark, seed):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, APP_EVENTS_SCHEMA)
    expected = brute_sessions(rows)
    for split in (3600, 7 * 86400):
        got = {
            (r.date, r.user_id, r.user_session_number): (r.session_start_at, r.session_end_at)
            for r in engagement.sessions(df, 30, None, split).collect()
        }
        assert got == expected


def test_repeats_and_order_change_nothing(spark):
    rows = random_log(3)
    df = spark.createDataFrame(rows, APP_EVENTS_SCHEMA)
    doubled = spark.createDataFrame(rows + rows[::-1], APP_EVENTS_SCHEMA).repartition(7)
    a = sorted(map(tuple, engagement.sessions(df).collect()), key=str)
    b = sorted(map(tuple, engagement.sessions(doubled).collect()), key=str)
    assert a == b
    ra = activity.rolling_active_users(df, 30, None, None, ["page_view"]).collect()
    rb = activity.rolling_active_users(doubled, 30, None, None, ["page_view"]).collect()
    assert sorted(ra) == sorted(rb)


@pytest.mark.parametrize("days", [1, 7, 30])
def test_rolling_distinct_matches_brute_force(spark, days):
    rows = random_log(4)
    df = spark.createDataFrame(rows, APP_EVENTS_SCHEMA)
    targets = ["page_view", "click"]
    active = {(r[1], r[3]) for r in rows if r[1] is not None and r[4] in targets}
    dates = sorted({dd for _, dd in active})
    expected = {
        day: len({u for u, dd in active if day - dt.timedelta(days=days - 1) <= dd <= day}) for day in dates
    }
    got = {r.date: r.rolling_mau_30_days for r in activity.rolling_active_users(df, days, None, None, targets).collect()}
    assert got == expected
    if days == 1:
        dau = {r.date: r.users for r in activity.active_users(df, "day", None, None, targets).collect()}
        assert got == dau


def test_later_events_never_change_earlier_windows(spark):
    rows = random_log(5)
    cut = d("2024-01-20")
    early = [r for r in rows if r[3] <= cut]
    full = spark.createDataFrame(rows, APP_EVENTS_SCHEMA)
    part = spark.createDataFrame(early, APP_EVENTS_SCHEMA)
    a = {r.date: r[1] for r in activity.rolling_active_users(full).collect() if r.date <= cut}
    b = {r.date: r[1] for r in activity.rolling_active_users(part).collect()}
    assert a == b


def test_dau_never_exceeds_rolling_mau_and_retention_is_a_percent(spark, small_dir):
    from tidemark.plans import reports

    for r in reports.stickiness(spark, small_dir).collect():
        assert 0 < r.dau <= r.rolling_mau_30_days
        assert 0 < r.dau_over_mau <= 1
    for r in reports.day_n_retention_curve(spark, small_dir).collect():
        assert 0 <= r.retention <= 100 and r.returned_users <= r.new_users
    for r in reports.weekly_cohort_retention(spark, small_dir).collect():
        assert 0 < r.weekly_retention_over_starting_week <= 100


def test_growth_by_lag_equals_calendar_without_gaps(spark):
    from tidemark.operators.series import growth_by_calendar, growth_by_lag

    rng = random.Random(7)
    months = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(36)]
    series = spark.createDataFrame([(m, rng.randrange(0, 50)) for m in months], "month date, mau bigint")
    a = {r.month: r.growth for r in growth_by_lag(series, "month", "mau", 12, "prior", "growth").collect()}
    b = {r.month: r.growth for r in growth_by_calendar(series, "month", "mau", 12, "prior", "growth").collect()}
    assert a == b
