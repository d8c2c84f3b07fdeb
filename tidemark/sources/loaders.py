"""Loaders that validate raw inputs and write the clean tables.

Each loader takes the raw rows as a DataFrame read with the declared
schema, splits them into valid rows and quarantined rows with a reason,
removes repeats with a mergeable aggregate (so copies are dropped
map-side, before the shuffle), and commits both outputs as snapshot
tables. Reruns over the same input commit identical contents.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import as_date, ts_ntz_lit
from tidemark.operators.revenue import classify_ledger
from tidemark.sources.store import commit_snapshot, read_snapshot
from tidemark.sources.tables import APP_EVENTS_SCHEMA, APP_USERS_SCHEMA

EVENT_COLUMNS = [f.name for f in APP_EVENTS_SCHEMA.fields]
USER_COLUMNS = [f.name for f in APP_USERS_SCHEMA.fields]


def event_reject_reason(start: str | dt.date, end: str | dt.date) -> Column:
    """Why an event row is invalid, or NULL when it is valid."""
    lo = ts_ntz_lit(as_date(start))
    hi = ts_ntz_lit(as_date(end) + dt.timedelta(days=1))
    t = F.col("event_time")
    return (
        F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(t.isNull(), F.lit("missing_event_time"))
        .when(F.col("event_date").isNull() | (F.col("event_date") != F.to_date(t)), F.lit("event_date_mismatch"))
        .when((t < lo) | (t >= hi), F.lit("event_time_out_of_range"))
        .when(F.col("event_name").isNull(), F.lit("missing_event_name"))
        .when(F.col("received_at").isNull(), F.lit("missing_received_at"))
    )


def dedupe_events(valid: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first, other columns as stored."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    return (
        valid.groupBy("event_id")
        .agg(F.min(F.struct("received_at", *rest)).alias("r"))
        .select("event_id", *[F.col(f"r.{c}").alias(c) for c in rest], F.col("r.received_at").alias("received_at"))
        .select(*EVENT_COLUMNS)
    )


def first_deliveries(raw: DataFrame, start: str | dt.date, end: str | dt.date, **columns: Column) -> DataFrame:
    """event_id and ``columns`` of the valid events, each as it was first delivered.

    The columns are computed before repeats are removed, so long texts that they only
    look into are never shuffled.
    """
    valid = raw.where(event_reject_reason(start, end).isNull())
    kept = [c.alias(n) for n, c in columns.items()]
    first = valid.groupBy("event_id").agg(F.min(F.struct("received_at", *kept)).alias("first"))
    return first.select("event_id", *[F.col(f"first.{n}").alias(n) for n in columns])


def split_events(raw: DataFrame, start: str | dt.date, end: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """(deduplicated valid events, invalid rows with ``reject_reason``)."""
    tagged = raw.select(*EVENT_COLUMNS).withColumn("reject_reason", event_reject_reason(start, end))
    valid = dedupe_events(tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    invalid = tagged.where(F.col("reject_reason").isNotNull())
    return valid, invalid


def load_events(raw: DataFrame, out_dir: str, start="2022-01-01", end="2024-12-31") -> dict:
    """Validate, deduplicate and write the events table partitioned by event_date.

    Writes ``out_dir/events`` and ``out_dir/events_quarantine``. The counts of rows read,
    written, repeated and quarantined are kept in both commit entries and returned.
    """
    bad = event_reject_reason(start, end).isNotNull()
    counts = raw.agg(
        F.count("*").alias("rows_read"),
        F.count_distinct(F.when(~bad, F.col("event_id"))).alias("rows_written"),
        F.count(F.when(bad, 1)).alias("rows_quarantined"),
    ).first().asDict()
    counts["rows_repeated"] = counts["rows_read"] - counts["rows_written"] - counts["rows_quarantined"]
    valid, invalid = split_events(raw, start, end)
    events_root = os.path.join(out_dir, "events")
    quarantine_root = os.path.join(out_dir, "events_quarantine")
    info = {"job": "load_events", **counts}
    commit_snapshot(valid, events_root, ["event_date"], info)
    commit_snapshot(invalid, quarantine_root, (), info)
    return {**counts, "events_table": events_root, "quarantine_table": quarantine_root}


def merge_users(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of user snapshots into the stored rows, one row per user.

    The row with the greatest ``updated_at`` wins; on a tie the stored row
    is kept. Batch rows without a user_id are ignored.
    """
    rest = [c for c in USER_COLUMNS if c not in ("user_id", "updated_at")]
    incoming = batch.where(F.col("user_id").isNotNull()).select(*USER_COLUMNS).withColumn("stored", F.lit(0))
    rows = incoming
    if stored is not None:
        rows = stored.select(*USER_COLUMNS).withColumn("stored", F.lit(1)).unionByName(incoming)
    winner = F.max(F.struct("updated_at", "stored", *rest)).alias("w")
    return (
        rows.groupBy("user_id")
        .agg(winner)
        .select("user_id", *[F.col(f"w.{c}").alias(c) for c in rest], F.col("w.updated_at").alias("updated_at"))
        .select(*USER_COLUMNS)
    )


def load_users(batch: DataFrame, table_root: str) -> dict:
    """Merge a batch of user snapshots into the users table at ``table_root``."""
    spark = batch.sparkSession
    stored = read_snapshot(spark, table_root, APP_USERS_SCHEMA)
    merged = merge_users(stored, batch)
    commit_snapshot(merged, table_root, (), {"job": "load_users"})
    rejected = batch.where(F.col("user_id").isNull()).count()
    return {
        "rows_read": batch.count(),
        "rows_rejected": rejected,
        "users": read_snapshot(spark, table_root).count(),
        "users_table": table_root,
    }


def split_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean ledger rows, quarantined rows with ``reject_reason``)."""
    classified = classify_ledger(raw)
    good = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = classified.where(F.col("reject_reason").isNotNull())
    return good, bad


def load_arr_ledger(raw: DataFrame, out_dir: str) -> dict:
    """Write the clean ARR ledger and its quarantine.

    The load counts are kept in both commit entries and returned.
    """
    good, bad = split_ledger(raw)
    stats = raw.agg(
        F.count("*").alias("read"),
        F.count_distinct("activity_id").alias("ids"),
        F.count(F.when(F.col("activity_type") != F.lower(F.trim("activity_type")), 1)).alias("cleaned"),
    ).first()
    quarantined = bad.count()
    counts = {
        "rows_read": stats["read"],
        "rows_repeated": stats["read"] - stats["ids"],
        "rows_cleaned": stats["cleaned"],
        "rows_quarantined": quarantined,
        "rows_written": stats["ids"] - quarantined,
    }
    ledger_root = os.path.join(out_dir, "arr_ledger_clean")
    quarantine_root = os.path.join(out_dir, "arr_ledger_quarantine")
    info = {"job": "load_arr_ledger", **counts}
    commit_snapshot(good, ledger_root, (), info)
    commit_snapshot(bad, quarantine_root, (), info)
    return {**counts, "ledger_table": ledger_root, "quarantine_table": quarantine_root}
