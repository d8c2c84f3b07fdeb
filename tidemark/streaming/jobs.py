"""Streaming and incremental jobs over arriving files.

Every job reads a stream of arriving rows (for example the event files a
collector lands, in arrival order) and keeps its result tables current
with Structured Streaming. Progress and operator state live in the
checkpoint folder, so a stopped job resumes exactly where it left off; the
sinks write through ``foreachBatch`` with replay-safe appends (see
``changelog``). No watermark is used: every late row still counts, so
de-duplication state is kept for the whole stream (use the RocksDB state
store on large streams).

The same jobs serve as incremental batch refreshes: started with the
``availableNow`` trigger they process everything that has arrived since
the last run, in batches, and stop.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import as_date, date_lit, epoch_seconds, is_target, ts_ntz_lit
from tidemark.operators import activity, attribution, engagement, outliers
from tidemark.sources import loaders
from tidemark.sources.store import commit_snapshot, read_snapshot
from tidemark.streaming.changelog import append_changes, compact, current, read_changes

Trigger = dict


def arrivals(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing under ``landing_dir`` (subfolders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def _run(df: DataFrame, sink, checkpoint: str, trigger: Trigger, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**trigger).start()


def _maybe_compact(
    spark: SparkSession,
    root: str,
    keys: list[str],
    batch_id: int,
    every: int,
    partition_by: Iterable[str] = (),
    group: Iterable[str] = (),
) -> None:
    """Compact a changelog before every ``every``-th micro-batch (never when ``every`` is 0)."""
    if every and batch_id and batch_id % every == 0:
        compact(spark, root, keys, batch_id, partition_by, group)


def _read_or_none(spark: SparkSession, path: str, where=None) -> DataFrame | None:
    """A plain table of appended files; None before the first one."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df if where is None else df.where(where)


def _read_folders(spark: SparkSession, root: str, column: str, values: Iterable) -> DataFrame | None:
    """The rows of a table partitioned by ``column`` that have one of the values; only their folders are listed."""
    try:
        return spark.read.option("basePath", root).parquet(f"{root}/{column}={{{','.join(map(str, values))}}}")
    except AnalysisException:  # none of them is there yet
        return None


def _append(rows: DataFrame, root: str, column: str) -> None:
    """Append rows to a table partitioned by ``column``.

    Rows of a folder are brought together first. Otherwise, every task would write a
    file to every folder, and small files would take most of the time.
    """
    rows.repartition(column).write.mode("append").partitionBy(column).parquet(root)


def _dealt(rows: DataFrame, month: str) -> DataFrame:
    """Rows dealt out so that each month is written to as many files as there are cores, at most."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(month, F.pmod(F.xxhash64(*rows.columns), F.lit(cores)))


def _append_by_month(rows: DataFrame, root: str) -> None:
    """Append rows to a store with one folder for each month of event_date and as many files in it as there are cores."""
    rows = _dealt(rows.withColumn("event_month", F.trunc("event_date", "month")), "event_month")
    rows.write.mode("append").partitionBy("event_month").parquet(root)


def _read_months(spark: SparkSession, root: str, dates: Iterable[dt.date]) -> DataFrame | None:
    """The rows of such a store that have one of the dates."""
    dates = [d for d in dates if d]
    stored = _read_folders(spark, root, "event_month", sorted({d.replace(day=1) for d in dates}))
    return None if stored is None else stored.where(F.col("event_date").isin(dates)).drop("event_month")


# --- ingest ------------------------------------------------------------------


def event_ingest(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Trigger,
    start="2022-01-01",
    end="2024-12-31",
) -> StreamingQuery:
    """Append arriving events to the events table, one row per event_id.

    Each micro-batch validates its rows, keeps the first-arrived copy of
    each event, and drops events the table already holds. A copy has the
    same event_date as the original, so that check reads only the table
    partitions of the batch's dates. Invalid rows go to the quarantine
    table with their reason.
    """
    events_dir = os.path.join(out_dir, "events")
    quarantine_dir = os.path.join(out_dir, "events_quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new, invalid = loaders.split_events(batch, start, end)
        # from the raw rows, since those without repeats would have to be computed twice
        valid = batch.where(loaders.event_reject_reason(start, end).isNull())
        dates = [r[0] for r in valid.select("event_date").distinct().collect()]
        stored = _read_folders(spark, events_dir, "event_date", dates)
        if stored is not None:
            new = new.join(stored.select("event_id"), "event_id", "left_anti")
        _append(new.select(*loaders.EVENT_COLUMNS), events_dir, "event_date")
        seen = read_changes(spark, quarantine_dir)
        if seen is None or seen.where(F.col("batch_id") == batch_id).isEmpty():
            append_changes(invalid, quarantine_dir, batch_id)

    return _run(stream, sink, checkpoint, trigger)


def read_events_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(loaders.APP_EVENTS_SCHEMA).parquet(os.path.join(out_dir, "events")).select(
        *loaders.EVENT_COLUMNS
    )


def ledger_ingest(stream: DataFrame, out_dir: str, checkpoint: str, trigger: Trigger) -> StreamingQuery:
    """Load booked ARR movements into the clean ledger, quarantining bad rows.

    A repeated activity_id repeats its whole row (same activity date), so a
    movement already loaded or quarantined is found by reading only the
    batch's activity dates.
    """
    clean_dir = os.path.join(out_dir, "arr_ledger_clean")
    quarantine_dir = os.path.join(out_dir, "arr_ledger_quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, bad = loaders.split_ledger(batch)
        dates = [r[0] for r in batch.select("activity_date").distinct().collect()]
        for part, root in ((good, clean_dir), (bad, quarantine_dir)):
            stored = _read_folders(spark, root, "activity_date", dates)
            known = [stored.select("activity_date", "activity_id")] if stored is not None else []
            other_root = quarantine_dir if root == clean_dir else clean_dir
            other = _read_folders(spark, other_root, "activity_date", dates)
            if other is not None:
                known.append(other.select("activity_date", "activity_id"))
            new = part
            for k in known:
                new = new.join(k, ["activity_date", "activity_id"], "left_anti")
            _append(new, root, "activity_date")

    return _run(stream, sink, checkpoint, trigger)


def read_clean_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "arr_ledger_clean")).select(
        "activity_id", "subscriber_id", "activity_date", "activity_type", "activity_arr_movement", "recorded_at"
    )


# --- active users ------------------------------------------------------------


def active_users(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Trigger,
    grain: str = "day",
    start="2022-01-01",
    end="2024-12-31",
    targets: Iterable[str] | None = ("page_view", "click", "purchase"),
    table: str = "daily_active_users",
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep exact active-user counts per day (or month) current.

    Distinct (period, user) pairs are kept in streaming state, so each
    pair counts once however late or often it arrives; each micro-batch
    upserts only the periods it changed.
    """
    period = "date" if grain == "day" else grain
    value = "users" if grain != "month" else "mau"
    cond = F.col("user_id").isNotNull() & is_target("event_name", targets)
    cond = cond & (F.col("event_date") >= date_lit(start)) & (F.col("event_date") <= date_lit(end))
    key = F.col("event_date") if grain == "day" else F.trunc("event_date", grain)
    counts = (
        stream.where(cond)
        .select(key.alias(period), "user_id")
        .dropDuplicates([period, "user_id"])
        .groupBy(period)
        .agg(F.count("*").cast("bigint").alias(value))
    )
    root = os.path.join(out_dir, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _maybe_compact(batch.sparkSession, root, [period], batch_id, compact_every)
        append_changes(batch, root, batch_id)

    return _run(counts, sink, checkpoint, trigger, "update")


def read_upserted(spark: SparkSession, out_dir: str, table: str, keys: list[str]) -> DataFrame | None:
    return current(spark, os.path.join(out_dir, table), keys)


def rolling_active_users(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Trigger,
    days: int = 30,
    start="2022-01-01",
    targets: Iterable[str] | None = ("page_view", "click", "purchase"),
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep the exact rolling distinct active users current.

    New user-days (each emitted once by the streaming de-duplication) are
    appended to a user-day table partitioned by month. A user-day on date d
    changes the windows of dates d .. d + days - 1 only, so each batch
    recomputes just those dates from the user-days of the window span and
    upserts them.
    """
    pairs = (
        stream.where(F.col("user_id").isNotNull() & is_target("event_name", targets))
        .select("event_date", "user_id")
        .dropDuplicates(["event_date", "user_id"])
    )
    days_root = os.path.join(out_dir, "user_days")
    table_root = os.path.join(out_dir, "rolling_active_users")
    start_d = as_date(start)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # the de-duplication would run again for each use
        try:
            _append_by_month(batch, days_root)
            span = batch.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
        finally:
            batch.unpersist()
        if span["lo"] is None:
            return
        lo = max(span["lo"], start_d)
        hi = span["hi"] + dt.timedelta(days=days - 1)
        if lo > hi:
            return
        window_lo = lo - dt.timedelta(days=days - 1)
        stored = spark.read.parquet(days_root).where(
            (F.col("event_month") >= F.lit(window_lo.replace(day=1)))
            & (F.col("event_date") >= F.lit(window_lo))
            & (F.col("event_date") <= F.lit(hi))
        )
        fresh = activity.rolling_distinct_users(stored, days, lo, hi)
        _maybe_compact(spark, table_root, ["date"], batch_id, compact_every)
        append_changes(fresh, table_root, batch_id)

    return _run(pairs, sink, checkpoint, trigger)


# --- carts -------------------------------------------------------------------


def cart_conversion(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Trigger,
    within_minutes: int = 60,
    start="2022-01-01",
    end="2024-12-31",
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep a table of filled carts current that tells when their user bought, if within the time given.

    Arriving cart and purchase events are added to a store partitioned by month, each
    event once. A cart can only change with its user's events of its own or the next
    day. So each micro-batch looks at its users' carts on its dates and the days before
    them, and upserts these. A late event corrects carts however late it comes.
    """
    store = os.path.join(out_dir, "cart_events")
    table = os.path.join(out_dir, "cart_conversion")
    day = dt.timedelta(days=1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = {c: F.col(c) for c in ("user_id", "event_time", "event_date", "event_name", "platform")}
        rows = loaders.first_deliveries(batch, start, end, **columns).where(F.col("event_name").isin("add_to_cart", "purchase"))
        rows = rows.persist()
        try:
            merge(spark, rows, columns, batch_id)
        finally:
            rows.unpersist()

    def merge(spark: SparkSession, rows: DataFrame, columns: Iterable[str], batch_id: int) -> None:
        dates = {r[0] for r in rows.select("event_date").distinct().collect()}
        if not dates:
            return
        _maybe_compact(spark, table, ["event_id"], batch_id, compact_every)
        stored = _read_months(spark, store, dates)
        new = rows if stored is None else rows.join(stored.select("event_date", "event_id"), ["event_date", "event_id"], "left_anti")
        _append_by_month(new.select("event_id", *columns), store)
        # read from the store, which also holds the batch's rows if it is run again
        carts_on = dates | {d - day for d in dates}
        known = _read_months(spark, store, carts_on | {d + day for d in carts_on})
        users = rows.where("user_id is not null").select("user_id").distinct()
        anonymous = known.where("user_id is null").join(rows.select("event_id"), "event_id", "left_semi")
        known = known.join(users, "user_id", "left_semi").unionByName(anonymous)
        carts = attribution.first_follow_up(known, within_minutes=within_minutes)
        append_changes(carts.where(F.to_date("event_time").isin(list(carts_on))), table, batch_id)

    return _run(stream, sink, checkpoint, trigger)


def read_cart_conversion(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = current(spark, os.path.join(out_dir, "cart_conversion"), ["event_id"])
    return rows.select("event_id", "user_id", "platform", F.col("event_time").alias("carted_at"), F.col("follow_up_time").alias("purchased_at"))


# --- volume alerts -----------------------------------------------------------


def volume_alerts(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Trigger,
    start="2022-01-01",
    rows: int = 7,
    days: int = 14,
    sigma: float = 2.0,
    iqr_k: float = 1.0,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep daily distinct-event counts and the event-volume alerts current.

    Distinct (date, event_id) pairs live in streaming state; each batch
    upserts the changed daily counts, then recomputes the alerts over the
    daily series (one row per date) and commits them as a new snapshot, so
    an alert withdrawn by late rows disappears.
    """
    counts = (
        stream.where(F.col("event_date") >= date_lit(start))
        .select(F.col("event_date").alias("date"), "event_id")
        .dropDuplicates(["date", "event_id"])
        .groupBy("date")
        .agg(F.count("*").cast("bigint").alias("daily_events"))
    )
    daily_root = os.path.join(out_dir, "daily_event_volume")
    alerts_root = os.path.join(out_dir, "volume_alerts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _maybe_compact(spark, daily_root, ["date"], batch_id, compact_every)
        append_changes(batch, daily_root, batch_id)
        daily = current(spark, daily_root, ["date"])
        if daily is None:  # no event on or after the start yet
            return
        stats = outliers.moving_stats(outliers.rolling_volume(daily, rows), days)
        flags = outliers.flag_outliers(outliers.outlier_thresholds(stats, sigma, iqr_k))
        commit_snapshot(outliers.volume_alerts_from_flags(flags), alerts_root, (), {"batch_id": batch_id})

    return _run(counts, sink, checkpoint, trigger, "update")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return read_snapshot(spark, os.path.join(out_dir, "volume_alerts"))


# --- sessions ----------------------------------------------------------------

_SESSION_KEYS = ["date", "user_id", "user_session_number"]
_USER = ["ukey", "anon"]  # see engagement.by_user
_USER_DAY = ["date", "user_id"]  # a micro-batch writes all sessions of a user's day or none


def sessions(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Trigger,
    timeout_minutes: int = 30,
    start="2022-01-01",
    seed_lookback_days: int = 62,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep the sessions table current as events arrive, late ones included.

    Arriving events are reduced to the stretches of time that sessions depend on
    (``engagement.stretches``) and added to a store partitioned by month. Events that
    arrive again change nothing there. For each user in a batch, let c be the earliest
    date of their arriving events: rows dated before c cannot change, since an event only
    affects later gaps and numbers. The user's rows from c on are recomputed from the
    store, continuing from the last session row before c (its end time and number), and
    upserted. They replace the user's days as a whole, so sessions that a late event
    merged away are gone. Work per batch is bounded by how late events arrive, not by the
    length of a user's history.

    The continuation point comes from a per-user summary of each user's
    last session row (one row per user), which serves every user whose new
    events all follow their known history. Only users with late events
    before their last row need the session table: their last row before c
    is looked up within ``seed_lookback_days`` first and, for users with no
    row there, over all earlier dates, so the lookup is exact either way.
    """
    store = os.path.join(out_dir, "session_events")
    table = os.path.join(out_dir, "sessions")
    summary_root = os.path.join(out_dir, "session_users")
    progress = os.path.join(out_dir, "progress")
    scoped = stream.where(F.col("event_time") >= ts_ntz_lit(start)).select("user_id", "event_time", "received_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = engagement.by_user(engagement.stretches(batch, timeout_minutes)).persist()
        users = arrived.groupBy(*_USER).agg(F.min("event_date").alias("cut")).persist()
        try:
            first = users.agg(F.min("cut")).first()[0]
            if first is None:
                return
            _append_by_month(arrived, store)
            _merge_sessions(spark, users, first, batch_id)
        finally:
            users.unpersist()
            arrived.unpersist()
        # The checkpoint already makes a restart resume after the last
        # committed batch; this record shows how far arrivals were merged.
        stats = batch.agg(F.max("received_at").alias("last_received_at"), F.count("*").alias("rows"))
        stats.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(progress)

    def _merge_sessions(spark: SparkSession, users: DataFrame, first: dt.date, batch_id: int) -> None:
        _maybe_compact(spark, summary_root, ["user_id"], batch_id, compact_every)
        _maybe_compact(spark, table, _SESSION_KEYS, batch_id, compact_every, ["month"], _USER_DAY)
        known = _changes_of(spark, summary_root, users, batch_id)
        if known is not None:
            known = _last_rows(known, [*_USER, "cut"]).persist()
            users = users.join(_seeds(spark, table, known, first, seed_lookback_days, batch_id), _USER, "left")
        found = spark.read.parquet(store).where(
            (F.col("event_month") >= F.lit(first.replace(day=1))) & (F.col("event_date") >= F.lit(first))
        )
        found = found.drop("event_month").join(users, _USER).where(F.col("event_date") >= F.col("cut"))
        rows = engagement.sessions_from_stretches(found, timeout_minutes).withColumn("month", F.trunc("date", "month"))
        try:
            append_changes(_dealt(rows, "month"), table, batch_id, ["month"])
        finally:
            if known is not None:
                known.unpersist()
        # The summary reads this batch's rows back instead of recomputing them.
        fresh = read_changes(spark, table).where(F.col("batch_id") == batch_id)
        append_changes(_last_rows(fresh, ["user_id"]), summary_root, batch_id)

    return _run(scoped, sink, checkpoint, trigger)


def _last_rows(changes: DataFrame, users: list[str]) -> DataFrame:
    """Each user's last session row: of their last date, as the newest micro-batch has it."""
    last = F.max(F.struct("date", "batch_id", "user_session_number", "session_end_at")).alias("last")
    rows = changes.groupBy(*users).agg(last)
    return rows.select(*users, *[F.col(f"last.{c}").alias(c) for c in ("date", "user_session_number", "session_end_at")])


def _changes_of(spark: SparkSession, root: str, users: DataFrame, batch_id: int, where=None) -> DataFrame | None:
    """The changes before a micro-batch to rows of ``users``, with their cut date."""
    rows = read_changes(spark, root)
    if rows is None:
        return None
    rows = rows.where(F.col("batch_id") < batch_id)
    return engagement.by_user(rows if where is None else rows.where(where)).join(users, _USER)


def _seeds(spark: SparkSession, table: str, known: DataFrame, first: dt.date, lookback: int, batch_id: int) -> DataFrame:
    """For users with sessions before their cut, the whole second at which these end and their number.

    ``known`` has the last session row of each user with any history.
    """
    earlier = F.col("date") < F.col("cut")
    found = [known.where(earlier)]
    late = known.where(~earlier).select(*_USER, "cut")
    if not late.isEmpty():
        lo = first - dt.timedelta(days=lookback)
        month = F.lit(lo.replace(day=1))
        recent = (F.col("month") >= month) & (F.col("date") >= F.lit(lo))
        found.append(_last_rows(_changes_of(spark, table, late, batch_id, recent).where(earlier), _USER))
        # Users with no row in the recent span are looked up over all earlier dates.
        rest = late.join(found[-1], _USER, "left_anti")
        older = (F.col("month") <= month) & (F.col("date") < F.lit(lo))
        found.append(_last_rows(_changes_of(spark, table, rest, batch_id, older).where(earlier), _USER))
    end = epoch_seconds("session_end_at").alias("seed_sec")
    seeds = [f.select(*_USER, end, F.col("user_session_number").alias("seed_number")) for f in found]
    return reduce(DataFrame.unionByName, seeds)


def read_progress(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Per merged batch of the sessions job: its id, last arrival time and row count."""
    return _read_or_none(spark, os.path.join(out_dir, "progress"))


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame | None:
    rows = current(spark, os.path.join(out_dir, "sessions"), _SESSION_KEYS, group=_USER_DAY)
    if rows is None:
        return None
    return rows.select(*_SESSION_KEYS, "session_start_at", "session_end_at", "session_length")
