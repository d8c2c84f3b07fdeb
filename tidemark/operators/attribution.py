"""Which earlier event led to a later one, and which later one followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_seconds


def last_touch(
    events: DataFrame, target: str = "purchase", touch: str = "page_view", within_hours: int = 168, split_seconds: int = 3600
) -> DataFrame:
    """Every ``target`` event with the time and platform of its user's latest ``touch`` event before it.

    ``events``: one row per event_id, with user_id, event_time, event_name and platform.
    A touch counts from exactly ``within_hours`` before the target through its own time;
    of touches at one time, that with the greatest event_id. Targets without a touch or a
    user have nulls.

    Each user's events are cut into buckets of ``split_seconds``, so that a very active
    account is dealt to many tasks. A table with one row for each bucket carries the
    latest touch into the buckets after it.

    Columns: event_id, user_id, event_time, platform, touch_time, touch_platform.
    """
    is_touch = F.col("event_name") == touch
    found = F.when(is_touch & F.col("user_id").isNotNull(), F.struct("event_time", "event_id", "platform"))
    rows = events.where(F.col("event_name").isin(target, touch)).select(
        "event_id",
        # users are kept apart from the anonymous events, which never have a touch
        F.coalesce("user_id", F.lit(0)).alias("ukey"),
        F.col("user_id").isNull().alias("anon"),
        "event_time",
        "event_name",
        "platform",
        F.floor(epoch_seconds("event_time") / split_seconds).alias("bucket"),
        found.alias("touch"),
    )
    keys = ["ukey", "anon", "bucket"]
    # all rows of one time are read, so a touch at the target's own time counts
    until_now = Window.partitionBy(*keys).orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("touch", F.max("touch").over(until_now))
    before = Window.partitionBy("ukey", "anon").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys).agg(F.max("touch").alias("latest")).select(*keys, F.max("latest").over(before).alias("carried"))
    rows = rows.where(F.col("event_name") == target).join(carried, keys, "left")
    latest = F.coalesce("touch", "carried")
    recent = latest["event_time"] >= F.col("event_time") - F.expr(f"INTERVAL '{within_hours}' HOUR")
    return rows.select(
        "event_id",
        F.when(~F.col("anon"), F.col("ukey")).alias("user_id"),
        "event_time",
        "platform",
        F.when(recent, latest["event_time"]).alias("touch_time"),
        F.when(recent, latest["platform"]).alias("touch_platform"),
    )


def first_follow_up(events: DataFrame, cause: str = "add_to_cart", effect: str = "purchase", within_minutes: int = 60) -> DataFrame:
    """Every ``cause`` event with the time of its user's first ``effect`` event up to ``within_minutes`` later.

    Both ends count. Events without a user, or without a follow-up in time, have NULL.
    Users are cut into buckets of that length, so a follow-up lies in an event's own bucket
    or the next one, whose first ``effect`` is looked up.

    Columns: event_id, user_id, event_time, platform, follow_up_time.
    """
    keys = ["ukey", "anon", "bucket"]
    rows = events.where(F.col("event_name").isin(cause, effect)).select(
        "event_id",
        F.coalesce("user_id", F.lit(0)).alias("ukey"),
        F.col("user_id").isNull().alias("anon"),
        "event_time",
        "event_name",
        "platform",
        F.floor(epoch_seconds("event_time") / (60 * within_minutes)).alias("bucket"),
        F.when((F.col("event_name") == effect) & F.col("user_id").isNotNull(), F.col("event_time")).alias("effect"),
    )
    onward = Window.partitionBy(*keys).orderBy("event_time").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    following = rows.where("effect is not null").groupBy("ukey", "anon", (F.col("bucket") - 1).alias("bucket")).agg(F.min("effect").alias("next"))
    found = rows.withColumn("own", F.min("effect").over(onward)).where(F.col("event_name") == cause).join(following, keys, "left")
    first = F.coalesce("own", "next")
    in_time = first <= F.col("event_time") + F.expr(f"INTERVAL '{within_minutes}' MINUTE")
    return found.select("event_id", F.when(~F.col("anon"), F.col("ukey")).alias("user_id"), "event_time", "platform", F.when(in_time, first).alias("follow_up_time"))
