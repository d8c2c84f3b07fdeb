"""Builders for small hand-written inputs with the tables' schemas.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.sources.tables import (
    APP_EVENTS_SCHEMA,
    APP_USERS_SCHEMA,
    ARR_DAILY_SCHEMA,
    ARR_HISTORY_SCHEMA,
    ARR_LEDGER_SCHEMA,
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def events(spark, rows):
    """Rows of (user_id, event_time text, event_name[, event_id]); ids are assigned in order."""
    out = []
    for i, r in enumerate(rows):
        user, time, name = r[0], ts(r[1]), r[2]
        event_id = r[3] if len(r) > 3 else 1000 + i
        out.append((event_id, user, time, time.date(), name, "web", None, None, time + dt.timedelta(seconds=5)))
    return spark.createDataFrame(out, APP_EVENTS_SCHEMA)


def users(spark, rows):
    """Rows of (user_id, created_date text or None[, signup_channel])."""
    out = []
    for r in rows:
        channel = r[2] if len(r) > 2 else "organic"
        out.append((r[0], d(r[1]) if r[1] else None, channel, "US", "free", ts("2024-12-31 00:00:00")))
    return spark.createDataFrame(out, APP_USERS_SCHEMA)


def arr_daily(spark, rows):
    return spark.createDataFrame([(d(a), Decimal(b)) for a, b in rows], ARR_DAILY_SCHEMA)


def arr_history(spark, rows):
    return spark.createDataFrame(
        [(s, d(a), None if e is None else Decimal(e), None if c is None else Decimal(c)) for s, a, e, c in rows],
        ARR_HISTORY_SCHEMA,
    )


def arr_ledger(spark, rows):
    """Rows of (activity_id, subscriber_id, date text, type, amount text)."""
    return spark.createDataFrame(
        [(i, s, d(a), t, Decimal(m), ts(f"{a} 12:00:00")) for i, s, a, t, m in rows], ARR_LEDGER_SCHEMA
    )
