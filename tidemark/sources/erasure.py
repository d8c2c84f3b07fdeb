"""Remove chosen users' personal data from the stored tables, on request.

Events stay, so that counts of events don't change, but lose their user and their
properties. Users and sessions are dropped. Each table gets a new version, and the report
names the one that it replaces: its files still hold the data until the storage's own
retention removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import commit_snapshot, latest_commit, read_snapshot

PERSONAL_COLUMNS = ("user_id", "properties")
#: Tables that keep their rows without the personal columns, and tables that lose the users' rows.
BLANKED = {"events": ["event_date"], "events_quarantine": []}
DROPPED = {"users": [], "sessions": ["date"]}

#: So many users or events (about 100 MB in memory) are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000

REPORT_SCHEMA = "table string, rows_changed bigint, version bigint, replaced_path string"


def personal_events(deliveries: DataFrame, listed: DataFrame) -> DataFrame:
    """IDs of the events that name a listed user in any delivery, also one that no table kept."""
    return deliveries.join(listed, "user_id", "left_semi").where("event_id is not null").select("event_id").distinct()


def _sendable(keys: DataFrame) -> tuple[DataFrame, bool]:
    """``keys``, marked to be sent to every executor if they are few enough, and whether they are.

    Joins with them then leave the rows of a stored table where they are.
    """
    few = keys.count() <= BROADCAST_KEYS
    return (F.broadcast(keys) if few else keys), few


def forget_users(users: DataFrame, deliveries: DataFrame, out_dir: str) -> DataFrame:
    """Forget the users in column user_id of ``users`` in the tables under ``out_dir``.

    ``deliveries`` are the raw events that the tables were loaded from. Tables that don't
    exist are passed over, and those that hold nothing of these users keep their version, so
    a second run changes nothing. Nulls, repeated IDs and users without data have no effect.
    Fails if a table still names a listed user afterwards. Returns one row per table: rows
    changed, current version and the path of the version replaced (null if none was).
    """
    spark = users.sparkSession
    listed = users.select("user_id").where("user_id is not null").distinct().persist()
    events = personal_events(deliveries, listed)
    by_user, in_place = _sendable(listed.withColumn("by_user", F.lit(True)))
    held, report = [listed], []
    for table, partition in {**BLANKED, **DROPPED}.items():
        root = os.path.join(out_dir, table)
        before = latest_commit(spark, root)
        if before is None:
            continue
        stored = read_snapshot(spark, root)
        found = stored.join(by_user, "user_id", "left")
        personal = F.col("by_user").isNotNull()
        stays = in_place
        if table in BLANKED:
            # Few rows are personal only because another delivery names the user, so whole rows
            # needn't be moved to find them.
            others = found.where(~personal).select("event_id").join(events, "event_id", "left_semi").distinct().persist()
            held.append(others)
            by_event, few = _sendable(others.withColumn("by_event", F.lit(True)))
            stays = in_place and few
            found = found.join(by_event, "event_id", "left")
            personal = personal | F.col("by_event").isNotNull()
            holds_data = F.coalesce(*[F.col(c).cast("string") for c in PERSONAL_COLUMNS]).isNotNull()
            changed = found.where(personal & holds_data).count()
            columns = [
                F.when(~personal, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in stored.columns
            ]
            kept = found.select(*columns)
        else:
            changed = found.where(personal).count()
            kept = found.where(~personal).select(*stored.columns)
        if changed:
            info = {**before["info"], "forget_users": {"rows_changed": changed}}
            after = commit_snapshot(kept, root, partition, info, rebalance=not stays)
            left = spark.read.schema(stored.schema).parquet(after["path"]).join(listed, "user_id", "left_semi")
            if not left.isEmpty():
                raise RuntimeError(f"{table} still names users who were to be forgotten")
            report.append((table, changed, after["version"], before["path"]))
        else:
            report.append((table, 0, before["version"], None))
    for keys in held:
        keys.unpersist()
    return spark.createDataFrame(report, REPORT_SCHEMA)
