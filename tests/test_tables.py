"""Loaders, snapshot tables and the streaming jobs on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from tests.golden import arr_ledger, events, ts
from tidemark.operators import engagement
from tidemark.sources import loaders
from tidemark.sources.tables import APP_EVENTS_SCHEMA, ARR_LEDGER_SCHEMA
from tidemark.streaming import jobs as sj


def test_ledger_quarantine_reasons(spark):
    led = arr_ledger(spark, [(1, 1, "2024-01-01", " New", "10"), (1, 1, "2024-01-01", " New", "10"),
                             (2, 1, "2024-01-02", "upgrade", "5"), (3, 1, "2024-01-03", "churn", "5"),
                             (4, 1, "2024-01-04", "expansion", "0")])
    good, bad = loaders.split_ledger(led)
    assert [(r.activity_id, r.activity_type) for r in good.collect()] == [(1, "new")]
    assert {r.activity_id: r.reject_reason for r in bad.collect()} == {
        2: "unknown_activity_type", 3: "sign_disagrees_with_type", 4: "zero_movement"}


def _land(spark, landing, batches, schema):
    """Write each batch of rows as one arrival file, with file times in batch order."""
    os.makedirs(landing, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(landing, f"batch={i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i, 1_600_000_000 + i))


# Made-up event rows for the stream: the late event in the second batch joins
# two sessions of user 1 into one and shifts the later session numbers.
STREAM_BATCHES = [
    [(1, "2024-01-01 10:00:00", "click"), (1, "2024-01-01 11:00:00", "click"), (1, "2024-01-02 09:00:00", "click"),
     (None, "2024-01-01 10:00:00", "page_view"), (2, "2024-01-01 10:00:00", "click")],
    [(1, "2024-01-01 10:25:00", "click"), (1, "2024-01-01 10:50:00", "click"),
     (1, "2024-01-02 09:00:00", "click", 5002), (2, "2024-01-03 10:00:00", "page_view")],
    [(1, "2024-01-01 23:59:00", "click"), (1, "2024-01-02 00:10:00", "click"), (3, "2024-01-05 10:00:00", "click")],
]


def _stream_rows(spark):
    out, n = [], 0
    for batch in STREAM_BATCHES:
        rows = []
        for r in batch:
            rows.append(events(spark, [r if len(r) > 3 else (*r, 5000 + n)]).collect()[0])
            n += 1
        out.append(rows)
    return out


def test_streaming_sessions_equal_the_batch_job_after_every_batch(spark, tmp_path):
    batches = _stream_rows(spark)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
        sj.sessions(stream, out, ck, {"availableNow": True}, compact_every=1).awaitTermination()
        return sorted(tuple(r) for r in sj.read_sessions(spark, out).fillna(-1, ["user_id"]).collect())

    for n in range(len(batches)):
        _land(spark, os.path.join(landing, str(n)), batches[n : n + 1], APP_EVENTS_SCHEMA)
        got = run()
        so_far = spark.createDataFrame([r for b in batches[: n + 1] for r in b], APP_EVENTS_SCHEMA)
        want = engagement.sessions(so_far, 30, "2022-01-01").fillna(-1, ["user_id"]).collect()
        assert got == sorted(tuple(r) for r in want), n
    assert sorted(r.batch_id for r in sj.read_progress(spark, out).collect()) == [0, 1, 2]
    # a stop between the last write and the commit makes Spark run the batch again
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ck, "commits", name))
    assert run() == got


def test_streaming_sessions_store_few_rows_of_a_busy_user(spark, tmp_path):
    # a made-up robot clicks every ten seconds over midnight, and a late click joins its two sessions
    start = dt.datetime(2024, 1, 31, 22, 50)
    times = [start + dt.timedelta(seconds=10 * n) for n in range(900) if not 300 <= n < 490]
    rows = events(spark, [(1, str(at), "click", n) for n, at in enumerate([*times, start + dt.timedelta(seconds=3900)])]).collect()
    landing, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for n, batch in enumerate((rows[:-1], rows[-1:])):
        _land(spark, os.path.join(landing, str(n)), [batch], APP_EVENTS_SCHEMA)
        stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
        sj.sessions(stream, out, ck, {"availableNow": True}).awaitTermination()
        got = sorted((r.date.day, r.user_session_number) for r in sj.read_sessions(spark, out).collect())
        assert got == [[(1, 2), (31, 1)], [(1, 1), (31, 1)]][n]
    assert spark.read.parquet(os.path.join(out, "session_events")).count() <= 8  # not one for each event


def test_streaming_sessions_count_every_delivery_like_the_batch_job(spark, tmp_path):
    # made-up event 7 is delivered again with its user filled in
    rows = events(spark, [(None, "2024-01-01 10:00:00", "click", 7), (4, "2024-01-01 10:00:00", "click", 7)]).collect()
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, landing, [rows], APP_EVENTS_SCHEMA)
    stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
    sj.sessions(stream, out, str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    want = engagement.sessions(spark.createDataFrame(rows, APP_EVENTS_SCHEMA), 30, "2022-01-01").collect()
    assert len(want) == 2 and sorted(map(str, sj.read_sessions(spark, out).collect())) == sorted(map(str, want))


def test_streaming_volume_alerts_before_the_first_counted_event(spark, tmp_path):
    landing = str(tmp_path / "in")
    _land(spark, landing, [[events(spark, [(1, "2021-06-01 10:00:00", "click", 1)]).collect()[0]]], APP_EVENTS_SCHEMA)
    stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
    sj.volume_alerts(stream, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()


def test_streaming_counts_and_ingest(spark, tmp_path):
    batches = _stream_rows(spark)
    landing = str(tmp_path / "in")
    _land(spark, landing, batches, APP_EVENTS_SCHEMA)
    stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
    sj.active_users(stream, str(tmp_path / "au"), str(tmp_path / "ck1"), {"availableNow": True},
                    targets=["click", "page_view"], compact_every=2).awaitTermination()
    dau = {r.date: r.users for r in sj.read_upserted(spark, str(tmp_path / "au"), "daily_active_users",
                                                      ["date"]).collect()}
    assert dau == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 2): 1, dt.date(2024, 1, 3): 1, dt.date(2024, 1, 5): 1}
    stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
    sj.event_ingest(stream, str(tmp_path / "ev"), str(tmp_path / "ck2"), {"availableNow": True}).awaitTermination()
    ids = [r.event_id for r in sj.read_events_table(spark, str(tmp_path / "ev")).collect()]
    assert len(ids) == len(set(ids)) == 11  # 12 rows arrive; the redelivered 5002 is stored once


def test_streaming_rolling_users_write_few_files(spark, tmp_path):
    days = [dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n) for n in range(50)]
    rows = events(spark, [(user, str(day), "click", 100 * n + user) for n, day in enumerate(days) for user in range(1, 13)]).collect()
    landing, out = str(tmp_path / "in"), tmp_path / "out"
    _land(spark, landing, [rows], APP_EVENTS_SCHEMA)
    stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
    sj.rolling_active_users(stream, str(out), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    got = {r.date: r.rolling_mau_30_days for r in sj.read_upserted(spark, str(out), "rolling_active_users", ["date"]).collect()}
    assert got == {day.date(): 12 for day in days}
    # two months, and one file for each core at most, not one for each task and day
    assert len(list((out / "user_days").rglob("*.parquet"))) <= 2 * spark.sparkContext.defaultParallelism


def test_streaming_carts_are_corrected_by_late_events(spark, tmp_path):
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 1, 22, 0)
    # made-up carts and purchases around two midnights, arriving in any order, some twice
    names = ["add_to_cart", "purchase", "purchase ", "click"]
    rows = [(pick.choice([1, 2, None]), str(start + dt.timedelta(minutes=15 * pick.randrange(180))), pick.choice(names), i) for i in range(160)]
    rows = events(spark, rows + pick.sample(rows, 20)).collect()
    pick.shuffle(rows)
    landing, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for n in range(4):
        _land(spark, os.path.join(landing, str(n)), [rows[45 * n : 45 * n + 45]], APP_EVENTS_SCHEMA)
        stream = sj.arrivals(spark, landing, APP_EVENTS_SCHEMA, 1)
        sj.cart_conversion(stream, out, ck, {"availableNow": True}, compact_every=2).awaitTermination()
        seen = {r.event_id: r for r in rows[: 45 * n + 45]}.values()
        want = {}
        for c in (r for r in seen if r.event_name == "add_to_cart"):
            bought = [p.event_time for p in seen if p.event_name == "purchase" and p.user_id == c.user_id is not None
                      and dt.timedelta() <= p.event_time - c.event_time <= dt.timedelta(hours=1)]
            want[c.event_id] = (c.user_id, "web", c.event_time, min(bought, default=None))
        got = sj.read_cart_conversion(spark, out).collect()
        assert len(got) == len(want) and {r.event_id: tuple(r)[1:] for r in got} == want, n


def test_streaming_ledger_ingest(spark, tmp_path):
    rows = [(1, 1, dt.date(2024, 1, 1), "new", Decimal("10.00"), ts("2024-01-01 01:00:00")),
            (2, 1, dt.date(2024, 1, 5), "Churn", Decimal("-10.00"), ts("2024-01-06 01:00:00")),
            (3, 2, dt.date(2024, 1, 5), "churn", Decimal("4.00"), ts("2024-01-06 01:00:00"))]
    landing = str(tmp_path / "in")
    _land(spark, landing, [rows[:2], rows[1:]], ARR_LEDGER_SCHEMA)
    stream = sj.arrivals(spark, landing, ARR_LEDGER_SCHEMA, 1)
    sj.ledger_ingest(stream, str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
    clean = sorted((r.activity_id, r.activity_type) for r in sj.read_clean_ledger(spark, str(tmp_path / "out")).collect())
    assert clean == [(1, "new"), (2, "churn")]
    bad = spark.read.parquet(str(tmp_path / "out" / "arr_ledger_quarantine")).collect()
    assert [r.activity_id for r in bad] == [3]
