"""Forgetting users in the stored tables. All users and events here are invented."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.golden import ts
from tidemark.sources import erasure, loaders
from tidemark.sources.tables import APP_EVENTS_SCHEMA

T = ts("2024-03-01 10:00:00")


def _event(event_id, user, properties, minutes=1, date=T.date()):
    return (event_id, user, T, date, "click", "web", None, properties, T + dt.timedelta(minutes=minutes))


def _report(df):
    return {r.table: (r.rows_changed, r.version, r.replaced_path is not None) for r in df.collect()}


def test_missing_tables_and_empty_list(spark, tmp_path):
    raw = spark.createDataFrame([_event(1, 5, None)], APP_EVENTS_SCHEMA)
    nobody = spark.createDataFrame([], "user_id long")
    assert erasure.forget_users(nobody, raw, str(tmp_path)).isEmpty()
    loaders.load_events(raw, str(tmp_path))
    assert {v[0] for v in _report(erasure.forget_users(nobody, raw, str(tmp_path))).values()} == {0}
