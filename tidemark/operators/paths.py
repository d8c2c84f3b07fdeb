"""The paths that users take through the product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import canonical_name, epoch_seconds, ts_ntz_lit

_STEPS = ["first_event", "second_event", "third_event"]


def event_triples(events: DataFrame, timeout_minutes: int = 30, start: str | dt.date | None = None, split_seconds: int = 3600) -> DataFrame:
    """user_id, first_event, second_event and third_event: all three events in direct succession in a session.

    Equal events of a user at one time count once, and different ones are ordered by
    name. Names are compared without outer spaces and in lower case.

    Users are cut into buckets of ``split_seconds``, within which each event finds the
    two after it. The last two events of a bucket find theirs in a small table of every
    bucket's first and last two.
    """
    known = F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_name").isNotNull()
    if start is not None:
        known = known & (F.col("event_time") >= ts_ntz_lit(start))
    second = epoch_seconds("event_time")
    rows = events.where(known).select(
        "user_id", F.floor(second / split_seconds).alias("bucket"), "event_time", canonical_name("event_name").alias("name"), second.alias("sec")
    ).distinct()
    order = ["event_time", "name"]

    def following(window) -> dict:
        return {f"next{i}": F.lead(F.struct("name", "sec"), i).over(window) for i in (1, 2)}

    in_bucket = Window.partitionBy("user_id", "bucket").orderBy(*order)
    rows = rows.withColumns({**following(in_bucket), "place": F.row_number().over(in_bucket)})
    last_two = F.col("next2").isNull()
    border = rows.where(last_two | (F.col("place") <= 2)).withColumn("last_two", last_two)
    border = border.withColumns(following(Window.partitionBy("user_id").orderBy(*order))).where("last_two")
    complete = rows.where(~last_two).drop("place").unionByName(border.drop("place", "last_two"))
    timeout = timeout_minutes * 60
    one_session = (F.col("next1.sec") - F.col("sec") < timeout) & (F.col("next2.sec") - F.col("next1.sec") < timeout)
    return complete.where(one_session).select(
        "user_id", F.col("name").alias(_STEPS[0]), F.col("next1.name").alias(_STEPS[1]), F.col("next2.name").alias(_STEPS[2])
    )


def frequent_paths(triples: DataFrame, top: int | None = None) -> DataFrame:
    """How often each path was taken, by how many users, and its rank by the former; ties share a rank.

    Occurrences are counted per user first, so a very active account is one row for
    each path. With ``top``, only paths of that rank or better are returned.
    """
    of_users = triples.groupBy(*_STEPS, "user_id").agg(F.count("*").alias("paths"))
    counted = of_users.groupBy(*_STEPS).agg(F.sum("paths").alias("paths"), F.count("*").alias("users"))
    # ranks come from the few distinct counts, not from one sorted list of all paths
    sizes = counted.groupBy("paths").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("paths")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("paths", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    ranked = counted.join(ranks, "paths").select(*_STEPS, "paths", "users", "rank")
    return ranked if top is None else ranked.where(F.col("rank") <= top)
