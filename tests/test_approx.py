"""Approximate reports against their exact counterparts."""

from __future__ import annotations

import bisect
import os

import pytest

from tests.conftest import data_root, duck
from tidemark.plans import reports


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def _errors(est: dict, exact: dict) -> list[float]:
    assert set(est) == set(exact)
    return sorted(abs(est[k] - exact[k]) / exact[k] for k in exact)


def _within(errors, p95=0.02, worst=0.06):
    assert errors[-1] <= worst
    assert errors[int(0.95 * (len(errors) - 1))] <= p95


def test_approx_rolling_active_users(spark, mid_dir):
    exact = {r.date: r[1] for r in reports.rolling_active_users(spark, mid_dir).collect()}
    est = {r.date: r[1] for r in reports.approx_rolling_active_users(spark, mid_dir).collect()}
    _within(_errors(est, exact))


def test_approx_mau_by_country(spark, mid_dir):
    sql = """
    SELECT CAST(date_trunc('month', e.event_date) AS DATE) AS month, u.country, count(DISTINCT e.user_id) AS mau
    FROM app_events e LEFT JOIN app_users u ON u.user_id = e.user_id
    WHERE e.event_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
      AND e.event_name IN ('page_view', 'click', 'purchase') AND e.user_id IS NOT NULL
    GROUP BY 1, 2
    """
    exact = {(r[0], r[1]): r[2] for r in duck(mid_dir).execute(sql).fetchall()}
    est = {(r.month, r.country): r.mau for r in reports.approx_monthly_active_users_by_country(spark, mid_dir).collect()}
    _within(_errors(est, exact))
    for key, value in exact.items():
        if value < 100:
            assert est[key] == value


def test_session_length_quantiles_are_actual_values_near_rank(spark, small_dir):
    sessions = reports.sessions_frame(spark, small_dir).select("date", "session_length").collect()
    by_date = {}
    for r in sessions:
        by_date.setdefault(r.date, []).append(r.session_length)
    for r in reports.session_length_quantiles(spark, small_dir).collect():
        values = sorted(by_date[r.date])
        assert r.sessions == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            n = len(values)
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = q * n
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack
