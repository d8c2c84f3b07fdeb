"""Hand-built cases with expected values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import arr_daily, arr_history, arr_ledger, d, events, users
from tidemark.operators import activity, engagement, growth, revenue
from tidemark.operators.series import growth_by_calendar, growth_by_lag


def _by(df, key):
    return {r[key]: r for r in df.collect()}


# --- sessions ------------------------------------------------------------------

SESSION_ROWS = [
    (1, "2024-01-01 10:00:00", "page_view", 1),
    (1, "2024-01-01 10:00:00", "page_view", 1),  # the same event delivered twice
    (1, "2024-01-01 10:29:59", "page_view"),  # 1799 s: same session
    (1, "2024-01-01 10:59:59", "page_view"),  # 1800 s: new session
    (1, "2024-01-01 23:50:00", "page_view"),
    (1, "2024-01-02 00:05:00", "page_view"),  # crosses midnight
    (1, "2024-01-02 00:15:00", "page_view"),
    (2, "2024-01-01 09:00:00.900000", "page_view"),
    (2, "2024-01-01 09:30:00.100000", "page_view"),  # 1800 whole-second boundaries apart
    (2, "2024-02-01 09:00:00", "page_view"),
    (None, "2024-01-01 08:00:00", "click"),  # anonymous events form one user
    (None, "2024-01-01 08:10:00", "click"),
]


@pytest.mark.parametrize("split_seconds", [3600, 60, 86400 * 40])
def test_sessions_by_hand(spark, split_seconds):
    ev = events(spark, SESSION_ROWS)
    s = engagement.sessions(ev, 30, "2024-01-01", split_seconds)
    got = sorted(
        (r.date.isoformat(), -1 if r.user_id is None else r.user_id, r.user_session_number, str(r.session_length))
        for r in s.collect()
    )
    assert got == sorted(
        [
            ("2024-01-01", 1, 1, "29.98"),
            ("2024-01-01", 1, 2, "0.00"),
            ("2024-01-01", 1, 3, "0.00"),
            ("2024-01-02", 1, 3, "10.00"),
            ("2024-01-01", 2, 1, "0.00"),
            ("2024-01-01", 2, 2, "0.00"),
            ("2024-02-01", 2, 3, "0.00"),
            ("2024-01-01", -1, 1, "10.00"),
        ]
    )


def test_event_gaps_by_hand(spark):
    ev = events(spark, SESSION_ROWS)
    g = engagement.event_gaps(ev, 30, "2024-01-01")
    rows = g.where("user_id = 1").orderBy("time", "mins_since_last_event").collect()
    mins = [None if r.mins_since_last_event is None else str(r.mins_since_last_event) for r in rows]
    # The repeated event gives one extra row with a 0.00 gap.
    assert mins == [None, "0.00", "29.98", "30.00", "770.02", "15.00", "10.00"]
    assert [r.new_session for r in rows] == [1, 0, 0, 1, 1, 0, 0]
    assert [r.new_day for r in rows] == [1, 0, 0, 0, 0, 1, 0]
    two = g.where("user_id = 2").orderBy("time").collect()
    assert str(two[1].mins_since_last_event) == "30.00" and two[1].new_session == 1
    assert str(two[2].mins_since_last_event) == "44610.00" and two[2].new_day == 1


def test_sessions_by_first_platform_by_hand(spark):
    rows = [
        (1, "2024-01-01 10:00:00", "page_view", 1),  # ties with the click below; the click sorts first
        (1, "2024-01-01 10:00:00", "click", 2),
        (1, "2024-01-01 10:10:00", "page_view", 3),
        (1, "2024-01-01 11:00:00", "page_view", 4),  # new session, platform unknown
        (1, "2024-01-01 23:50:00", "page_view", 5),  # new session that crosses midnight
        (1, "2024-01-02 00:05:00", "page_view", 6),
        (None, "2024-01-01 08:00:00", "click", 7),
    ]
    platform = {1: "ios", 2: "android", 3: "web", 4: None, 5: "ios", 6: "web", 7: "ios"}
    ev = events(spark, rows)
    ev = ev.withColumn(
        "platform", F.element_at(F.create_map(*[F.lit(x) for kv in platform.items() for x in kv]), F.col("event_id"))
    )
    got = {
        (r.date.isoformat(), r.platform): (r.sessions, r.avg_time_per_session)
        for r in engagement.sessions_by_first_platform(ev, 30, "2024-01-01").collect()
    }
    assert got == {
        ("2024-01-01", "android"): (1, 10.0),
        ("2024-01-01", None): (1, 0.0),
        ("2024-01-01", "ios"): (2, 0.0),
        ("2024-01-02", "web"): (1, 0.0),
    }


def test_engagement_means_by_hand(spark):
    ev = events(spark, [r for r in SESSION_ROWS if r[0] is not None])
    s = engagement.sessions(ev, 30, "2024-01-01")
    summary = _by(engagement.engagement_daily_summary(s), "date")
    jan1 = summary[d("2024-01-01")]
    assert jan1.active_users == 2 and jan1.sessions == 5
    assert jan1.time_spent_per_dau == pytest.approx(14.99)
    assert jan1.daily_sessions_per_user == pytest.approx(2.5)
    assert jan1.avg_time_per_session == pytest.approx(5.996)
    assert summary[d("2024-01-02")].time_spent_per_dau == pytest.approx(10.0)
    assert summary[d("2024-02-01")].avg_time_per_session == pytest.approx(0.0)


# --- growth and retention --------------------------------------------------------

GROWTH_EVENTS = [
    (1, "2024-01-01 09:00:00", "page_view"),
    (1, "2024-01-02 09:00:00", "page_view"),
    (1, "2024-01-02 10:00:00", "page_view"),
    (1, "2024-01-16 09:00:00", "page_view"),
    (2, "2024-01-01 09:00:00", "page_view"),
    (2, "2024-01-02 09:00:00", "error"),
    (3, "2024-01-08 09:00:00", "page_view"),
    (4, "2024-01-15 09:00:00", "page_view"),
    (4, "2024-01-30 09:00:00", "page_view"),
    (4, "2024-01-31 09:00:00", "page_view"),
    (4, "2024-01-31 09:00:00", "Page_View"),  # a case variant is not a target
    (None, "2024-01-03 09:00:00", "page_view"),  # anonymous activity never counts
]
GROWTH_USERS = [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-01-07"), (4, "2024-01-08"), (5, "2024-01-22"),
                (6, None)]
TARGETS = ["page_view"]


def test_daily_and_rolling_active_users(spark):
    ev = events(spark, GROWTH_EVENTS)
    dau = _by(activity.active_users(ev, "day", "2024-01-01", "2024-12-31", TARGETS), "date")
    assert {k.isoformat(): v.users for k, v in dau.items()} == {
        "2024-01-01": 2, "2024-01-02": 1, "2024-01-08": 1, "2024-01-15": 1, "2024-01-16": 1,
        "2024-01-30": 1, "2024-01-31": 1,
    }
    rolling = _by(activity.rolling_active_users(ev, 30, "2024-01-01", None, TARGETS), "date")
    assert {k.isoformat(): v.rolling_mau_30_days for k, v in rolling.items()} == {
        "2024-01-01": 2, "2024-01-02": 2, "2024-01-08": 3, "2024-01-15": 4, "2024-01-16": 4,
        "2024-01-30": 4, "2024-01-31": 3,
    }
    dense = _by(activity.rolling_active_users(ev, 30, "2024-01-01", "2024-03-05", TARGETS, dense=True), "date")
    assert len(dense) == 65
    assert dense[d("2024-01-20")].rolling_mau_30_days == 4
    assert dense[d("2024-02-05")].rolling_mau_30_days == 3  # users 1, 3 and 4
    assert dense[d("2024-02-20")].rolling_mau_30_days == 1  # user 4 only
    assert dense[d("2024-03-05")].rolling_mau_30_days == 0


def test_weekly_growth_accounting(spark):
    ev, us = events(spark, GROWTH_EVENTS), users(spark, GROWTH_USERS)
    qr = _by(growth.quick_ratio(ev, us, "2024-01-01"), "week")
    got = {k.isoformat(): (v.new_users, v.resurrected_users, v.churned_users, v.quick_ratio) for k, v in qr.items()}
    assert got == {
        "2024-01-01": (3, 0, 0, 0.0),
        "2024-01-08": (1, 0, 2, 0.5),
        "2024-01-15": (0, 1, 1, 1.0),
        "2024-01-22": (1, 0, 2, 0.5),
        "2024-01-29": (0, 1, 0, 0.0),
    }


def test_rolling_new_users_and_share(spark):
    ev, us = events(spark, GROWTH_EVENTS), users(spark, GROWTH_USERS)
    rn = _by(growth.rolling_new_users(us, 30, "2024-01-01"), "date")
    assert {k.isoformat(): v.rolling_new_users_30_days for k, v in rn.items()} == {
        "2024-01-01": 2, "2024-01-07": 3, "2024-01-08": 4, "2024-01-22": 5,
    }
    share = _by(growth.new_user_share(ev, us, 30, "2024-01-01", TARGETS), "date")
    assert share[d("2024-01-30")].rolling_new_users_30_days == 5
    assert share[d("2024-01-30")].new_users_to_mau_rate == pytest.approx(5 / 4)
    assert share[d("2024-01-31")].rolling_new_users_30_days == 3


# --- year over year with a missing month ----------------------------------------


def test_growth_by_lag_and_calendar(spark):
    rows = [(d("2023-01-01"), 100)] + [(d(f"2023-{m:02d}-01"), 110) for m in range(3, 13)]
    rows += [(d("2024-01-01"), 150), (d("2024-02-01"), 120), (d("2024-03-01"), 220)]
    series = spark.createDataFrame(rows, "month date, mau bigint")
    lag = _by(growth_by_lag(series, "month", "mau", 12, "prior", "growth"), "month")
    cal = _by(growth_by_calendar(series, "month", "mau", 12, "prior", "growth"), "month")
    assert (lag[d("2024-01-01")].prior, lag[d("2024-02-01")].prior) == (None, 100)
    assert lag[d("2024-02-01")].growth == pytest.approx(20.0)
    assert lag[d("2024-03-01")].growth == pytest.approx(100.0)
    assert cal[d("2024-01-01")].growth == pytest.approx(50.0)
    assert cal[d("2024-02-01")].prior is None and cal[d("2024-02-01")].growth is None
    assert cal[d("2024-03-01")].growth == pytest.approx(100.0)


# --- revenue retention ------------------------------------------------------------


def test_net_revenue_retention_by_hand(spark):
    rev = arr_daily(spark, [("2024-01-15", "900"), ("2024-01-31", "1000"), ("2024-02-10", "1100"),
                            ("2024-02-28", "1200"), ("2024-03-31", "0"), ("2024-04-30", "50")])
    hist = arr_history(spark, [(1, "2024-02-05", "100", "0"), (1, "2024-02-20", "0", "-30"),
                               (2, "2024-02-07", "10", "-60"), (3, "2024-02-09", "25", None)])
    led = arr_ledger(spark, [(1, 9, "2024-02-15", "churn", "-120"), (2, 9, "2024-02-16", "new", "275"),
                             (3, 9, "2024-03-10", "churn", "-1200"), (4, 9, "2024-04-02", "new", "50"),
                             (5, 9, "2024-04-03", "Churn", "-7")])
    nrr = _by(revenue.net_revenue_retention(rev, hist, led, "2024-01-01", "2024-06-01"), "month")
    got = {
        k.isoformat(): (v.starting_arr, v.ending_arr, v.expansion_arr, v.contraction_arr, v.churn_arr,
                        v.net_churn_arr, v.net_revenue_retention)
        for k, v in nrr.items()
    }
    D = Decimal
    assert got == {
        "2024-01-01": (None, D(1000), D(0), D(0), D(0), D(0), None),
        "2024-02-01": (D(1000), D(1200), D(70), D(-50), D(-120), D(-100), 90.0),
        "2024-03-01": (D(1200), D(0), D(0), D(0), D(-1200), D(-1200), 0.0),
        "2024-04-01": (D(0), D(50), D(0), D(0), D(0), D(0), None),
        "2024-05-01": (D(50), None, D(0), D(0), D(0), D(0), 100.0),
    }


def test_arr_waterfall_balances(spark):
    led = arr_ledger(spark, [(1, 1, "2021-12-20", "new", "100"), (2, 1, "2022-01-05", " Expansion", "20"),
                             (2, 1, "2022-01-05", " Expansion", "20"), (3, 2, "2022-02-01", "new", "50"),
                             (4, 1, "2022-02-10", "churn", "-120"), (5, 1, "2022-03-01", "reactivation", "30")])
    wf = _by(revenue.arr_waterfall(led, "2022-01-01", "2022-04-01"), "month")
    jan, feb, mar = wf[d("2022-01-01")], wf[d("2022-02-01")], wf[d("2022-03-01")]
    assert (jan.starting_arr, jan.expansion_arr, jan.ending_arr) == (Decimal(100), Decimal(20), Decimal(120))
    assert (feb.new_arr, feb.churn_arr, feb.ending_arr) == (Decimal(50), Decimal(-120), Decimal(50))
    assert (mar.new_arr, mar.ending_arr) == (Decimal(30), Decimal(80))
    for r in wf.values():
        assert r.starting_arr + r.new_arr + r.expansion_arr + r.contraction_arr + r.churn_arr == r.ending_arr
    bal = {(r.subscriber_id, r.month.isoformat()): r.arr
           for r in revenue.subscriber_arr_balance(led, "2022-03-31").collect()}
    assert bal[(1, "2021-12-01")] == 100 and bal[(1, "2022-02-01")] == 0 and bal[(1, "2022-03-01")] == 30
    assert bal[(2, "2022-03-01")] == 50 and (2, "2022-01-01") not in bal


# --- outliers -----------------------------------------------------------------------


def test_retention_is_rounded_once(spark):
    from tidemark.operators.revenue import _retention_pct

    rows = spark.createDataFrame([(-9_900_001, 200_000_000), (-99, 200), (-250, 200), (5, 0)], "net long, arr long")
    rows = rows.selectExpr("cast(net as decimal(38,0)) net", "cast(arr as decimal(38,0)) arr")
    assert [r[0] for r in rows.select(_retention_pct("net", "arr")).collect()] == [95.0, 50.5, -25.0, None]
