"""Sessions and engagement.

An event opens a session when it is the user's first or comes at least
``timeout_minutes`` (in whole seconds, times truncated to the second) after
the user's previous event. Sessions are numbered from 1 per user and never
reset; a session's part on each date is its own row.

Ordering every event of a user in one window would put a very active
account (a monitoring bot, or the anonymous NULL user) into one task. The
timeline is instead cut into fixed buckets of ``split_seconds``: gaps and
running counts are computed inside each (user, bucket) partition, and a
small per-user table with one row per active bucket carries the previous
bucket's last event and the number of sessions opened before it. That
table has at most one row per user and hour of the calendar span, so it
stays bounded however many events one user sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ColumnOrName, col, epoch_seconds, mean, minutes_2dp, ts_ntz_lit

_KEYS = ["ukey", "anon", "bucket"]
_USER = ["ukey", "anon"]
_COPY = ["copy", "copied_gap"]


def numbered_events(events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600) -> DataFrame:
    """Every event with its place among its user's sessions, to be stored.

    The operators here that take events also take these, and then don't put the log in order
    again. Timeout, start and ``split_seconds`` are those given here.
    """
    return _keyed_flags(events, timeout_minutes, start, split_seconds, ("platform",))


def _events_in_scope(
    events: DataFrame, start: str | dt.date | None, split_seconds: int, extra: tuple[str, ...] = ()
) -> DataFrame:
    cond = F.col("event_time").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_time") >= ts_ntz_lit(start))
    sec = epoch_seconds("event_time")
    return events.where(cond).select(
        # NULL users form one user; a flag keeps them apart from any real id
        # while every key stays a plain, non-nullable equi-join column. The
        # user id itself is rebuilt from the two at the end, and dates are
        # derived from the seconds (event_date is the date of event_time),
        # so both uses of this frame read the same columns and share one
        # shuffle.
        F.coalesce("user_id", F.lit(0)).alias("ukey"),
        F.col("user_id").isNull().alias("anon"),
        "event_time",
        "event_name",
        sec.alias("sec"),
        F.coalesce(F.floor(sec / F.lit(split_seconds)), F.lit(0)).alias("bucket"),
        *extra,
    )


def _day(sec: ColumnOrName) -> Column:
    """Days since the epoch of a whole-second value from ``epoch_seconds``."""
    return F.floor(col(sec) / F.lit(86400)).cast("int")


def session_flags(
    events: DataFrame,
    timeout_minutes: int = 30,
    start: str | dt.date | None = None,
    split_seconds: int = 3600,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every event with its gap to the user's previous event and session number.

    Columns: user_id, event_date, event_time, event_name, gap_seconds,
    new_session, new_day, user_session_number (see ``_keyed_flags``), then
    the input columns named in ``extra``, passed through unchanged.
    """
    return _keyed_flags(events, timeout_minutes, start, split_seconds, extra).drop(*_KEYS, *_COPY)


def _keyed_flags(
    events: DataFrame,
    timeout_minutes: int,
    start: str | dt.date | None,
    split_seconds: int,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Session flags that keep the (ukey, anon, bucket) partition columns.

    The result stays hash-partitioned on those columns, so any grouping
    that includes them runs without another shuffle of the events.

    Columns: ukey, anon, bucket, user_id, event_date, event_time,
    event_name, gap_seconds, new_session, new_day, user_session_number,
    copy, copied_gap. Ties in time are ordered by event name; events at one
    instant share a session number. ``copy`` is 0 for a user's first event
    of its time and name, 1 for the second and 2 for any later one;
    ``copied_gap`` is the gap of the event just before. Events that
    ``numbered_events`` has numbered are returned as they are.
    """
    if "user_session_number" in events.columns:
        return events
    timeout = timeout_minutes * 60
    # Extra columns break the remaining ties after time and name. No flag
    # depends on the order of rows tied in time, but the per-bucket branch
    # then reads the same columns as the event branch, so the log is
    # shuffled once.
    w_bucket = Window.partitionBy(*_KEYS).orderBy("event_time", "event_name", *extra)
    e = _events_in_scope(events, start, split_seconds, extra)
    # Equal events stand next to each other in that order, so copies are
    # told by the rows before them, without a table of all events in memory.
    same = lambda n: F.coalesce(
        (F.lag("event_time", n).over(w_bucket) == F.col("event_time"))
        & F.lag("event_name", n).over(w_bucket).eqNullSafe(F.col("event_name")),
        F.lit(False),
    )
    e = e.select(
        "*",
        F.lag("sec").over(w_bucket).alias("prev_sec"),
        F.lag("sec", 2).over(w_bucket).alias("earlier_sec"),
        F.when(same(2), 2).when(same(1), 1).otherwise(0).alias("copy"),
    )
    within_new = F.col("prev_sec").isNotNull() & (F.col("sec") - F.col("prev_sec") >= timeout)
    # The sessions opened inside the bucket so far are counted here, while
    # the events are in order; after the join they'd have to be sorted again.
    w_running = Window.partitionBy(*_KEYS).orderBy("event_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    e = e.select("*", within_new.cast("int").alias("within_new"))
    e = e.select("*", F.sum("within_new").over(w_running).alias("opened"))

    # One row per user and bucket: its first second, its last event and the
    # sessions opened inside it; a per-user window then carries the previous
    # bucket's last event and the sessions opened up to each bucket's first.
    w_user = Window.partitionBy(*_USER).orderBy("bucket")
    # The last event's second is the bucket's largest, since seconds grow
    # with event_time; plain min and max keep this a hash aggregate.
    buckets = e.groupBy(*_KEYS).agg(
        F.min("sec").alias("first_sec"),
        F.max("sec").alias("last_sec"),
        F.sum("within_new").alias("n_within"),
    )
    buckets = buckets.select(
        *_KEYS,
        "first_sec",
        "n_within",
        F.lag("last_sec").over(w_user).alias("carry_sec"),
    )
    carry_sec = F.col("carry_sec")
    first_new = (carry_sec.isNull() | (F.col("first_sec") - carry_sec >= timeout)).cast("int")
    before = w_user.rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        *_KEYS,
        "carry_sec",
        (first_new + F.coalesce(F.sum(first_new + F.col("n_within")).over(before), F.lit(0))).alias("offset"),
    )

    before_sec = F.coalesce("prev_sec", "carry_sec")
    gap = F.col("sec") - before_sec
    return e.join(carried, _KEYS, "inner").select(
        *_KEYS,
        F.when(~F.col("anon"), F.col("ukey")).alias("user_id"),
        F.date_from_unix_date(_day("sec")).alias("event_date"),
        "event_time",
        "event_name",
        gap.alias("gap_seconds"),
        (gap.isNull() | (gap >= timeout)).cast("int").alias("new_session"),
        (gap.isNull() | (_day("sec") != _day(before_sec))).cast("int").alias("new_day"),
        (F.col("offset") + F.col("opened")).cast("bigint").alias("user_session_number"),
        "copy",
        (F.col("prev_sec") - F.coalesce("earlier_sec", "carry_sec")).alias("copied_gap"),
        *extra,
    )


def event_gaps(events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600) -> DataFrame:
    """Minutes since each user's previous event with new-session and new-day flags.

    The result is a set of distinct rows: exact duplicate events give one
    extra row with a gap of 0.00.
    """
    f = _keyed_flags(events, timeout_minutes, start, split_seconds)
    # Every copy has a gap of 0, so the second one adds a row unless the first has that gap too.
    adds_row = (F.col("copy") == 0) | ((F.col("copy") == 1) & ~F.col("copied_gap").eqNullSafe(F.lit(0)))
    return f.where(adds_row).select(
        F.col("event_date").alias("date"),
        "user_id",
        F.col("event_time").alias("time"),
        F.col("event_name").alias("name"),
        minutes_2dp("gap_seconds").alias("mins_since_last_event"),
        "new_session",
        "new_day",
    )


def session_numbers(events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600) -> DataFrame:
    """Each distinct (date, user, time, name) with its session number."""
    f = _keyed_flags(events, timeout_minutes, start, split_seconds)
    return f.where(F.col("copy") == 0).select(
        F.col("event_date").alias("date"),
        "user_id",
        F.col("event_time").alias("time"),
        F.col("event_name").alias("name"),
        "user_session_number",
    )


def stretches(events: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """The first and last event of each user in each stretch of time: all that sessions depend on.

    A stretch is shorter than the timeout and ends at midnight, so its events belong to one
    session row. Columns: user_id, event_date, first_at, last_at.
    """
    seconds = max(1, timeout_minutes * 60)
    stretch = F.floor(epoch_seconds("event_time") / F.lit(seconds)).alias("stretch")
    rows = events.where("event_time is not null").groupBy("user_id", F.to_date("event_time").alias("event_date"), stretch)
    return rows.agg(F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")).drop("stretch")


def by_user(df: DataFrame) -> DataFrame:
    """``df`` with user_id as two columns without nulls, ukey and anon, that plain joins can use."""
    return df.select(
        F.coalesce("user_id", F.lit(0)).alias("ukey"),
        F.col("user_id").isNull().alias("anon"),
        *[c for c in df.columns if c != "user_id"],
    )


def sessions_from_stretches(found: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Join stretches (with the columns of ``by_user``) into one row per (date, user, session number).

    Stretches may overlap or repeat. Columns seed_sec and seed_number, if there are any,
    continue each user's earlier history: the whole second of its last event and its number of
    sessions. A user has few stretches a day, however many events, so one window can order them.
    """
    order = Window.partitionBy(*_USER).orderBy("first_at", "last_at")
    seeded = "seed_sec" in found.columns
    before = F.max(epoch_seconds("last_at")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(before, "seed_sec") if seeded else before
    gap = epoch_seconds("first_at") - before
    opens = (gap.isNull() | (gap >= timeout_minutes * 60)).cast("int")
    number = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    number = number + F.coalesce("seed_number", F.lit(0)) if seeded else number
    rows = found.withColumn("opens", opens).withColumn("user_session_number", number.cast("bigint"))
    return (
        rows.groupBy(F.col("event_date").alias("date"), *_USER, "user_session_number")
        .agg(F.min("first_at").alias("session_start_at"), F.max("last_at").alias("session_end_at"))
        .select(
            "date",
            F.when(~F.col("anon"), F.col("ukey")).alias("user_id"),
            "user_session_number",
            "session_start_at",
            "session_end_at",
            minutes_2dp(epoch_seconds("session_end_at") - epoch_seconds("session_start_at")).alias("session_length"),
        )
    )


def sessions_from_flags(flags: DataFrame) -> DataFrame:
    """Collapse numbered events into one row per (date, user, session number)."""
    return (
        flags.groupBy(F.col("event_date").alias("date"), "user_id", "user_session_number")
        .agg(F.min("event_time").alias("session_start_at"), F.max("event_time").alias("session_end_at"))
        .withColumn(
            "session_length",
            minutes_2dp(epoch_seconds("session_end_at") - epoch_seconds("session_start_at")),
        )
    )


def sessions(events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600) -> DataFrame:
    """The sessions table: start, end and length in minutes per (date, user, session).

    A session that crosses midnight gives one row per date with the same
    number; a lone event has length 0.
    """
    return sessions_from_flags(session_flags(events, timeout_minutes, start, split_seconds))


def sessions_with_platform(
    events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600
) -> DataFrame:
    """Session rows (date, user, session number) with their start, end, length and platform.

    The platform is that of the row's first event: the earliest by time,
    then event name, then platform, a known platform before NULL.
    """
    flags = _keyed_flags(events, timeout_minutes, start, split_seconds, extra=("platform",))
    # The first event of a session row is the one that opens the session or the
    # day, or a copy of it on another platform. A hash aggregate puts all other
    # events of the row together; the sort-based minimum over (time, name,
    # platform) then runs on those few rows only.
    keys = [F.col("event_date").alias("date"), "user_id", "user_session_number"]
    can_be_first = (F.col("new_session") == 1) | (F.col("new_day") == 1) | (F.col("copy") > 0)
    parts = flags.groupBy(
        *keys,
        can_be_first.alias("can_be_first"),
        F.when(can_be_first, F.col("event_name")).alias("event_name"),
        F.when(can_be_first, F.col("platform")).alias("platform"),
    ).agg(F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"))
    first = F.struct("first_at", "event_name", F.col("platform").isNull().alias("unknown"), "platform")
    first = F.when(F.col("can_be_first"), first)
    rows = parts.groupBy("date", "user_id", "user_session_number").agg(
        F.min("first_at").alias("session_start_at"),
        F.max("last_at").alias("session_end_at"),
        F.min(first).alias("first"),
    )
    seconds = epoch_seconds("session_end_at") - epoch_seconds("session_start_at")
    return rows.select(
        "date",
        "user_id",
        "user_session_number",
        "session_start_at",
        "session_end_at",
        minutes_2dp(seconds).alias("session_length"),
        F.col("first.platform").alias("platform"),
    )


def sessions_by_first_platform(
    events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600
) -> DataFrame:
    """Session rows and mean session length per day and platform (see ``platform_sessions``)."""
    return platform_sessions(sessions_with_platform(events, timeout_minutes, start, split_seconds))


def platform_sessions(rows: DataFrame) -> DataFrame:
    """Session rows and mean session length per day and platform, from ``sessions_with_platform``.

    A NULL platform is its own group. Lengths are those of the sessions table.
    """
    return rows.groupBy("date", "platform").agg(
        F.count("*").alias("sessions"),
        mean("session_length").alias("avg_time_per_session"),
    )


def time_spent_per_dau_by_platform(
    events: DataFrame, timeout_minutes: int = 30, start=None, split_seconds: int = 3600
) -> DataFrame:
    """Mean minutes per active user per day and platform (see ``platform_time_spent``)."""
    return platform_time_spent(sessions_with_platform(events, timeout_minutes, start, split_seconds))


def platform_time_spent(rows: DataFrame) -> DataFrame:
    """Mean minutes per active user per day and platform, from ``sessions_with_platform``.

    Users with 0 minutes are included. A user with sessions on two platforms counts in both.
    """
    per_user = rows.groupBy("date", "platform", "user_id").agg(F.sum("session_length").alias("minutes"))
    return per_user.groupBy("date", "platform").agg(mean("minutes").alias("time_spent_per_dau"))


def user_day_engagement(sessions_df: DataFrame) -> DataFrame:
    """Per (date, user): minutes spent and number of session rows."""
    return sessions_df.groupBy("date", "user_id").agg(
        F.sum("session_length").alias("total_time_spent"),
        F.count("*").alias("number_of_daily_sessions"),
    )


def user_time_spent(sessions_df: DataFrame) -> DataFrame:
    """Minutes per user and day: the sum of that day's rounded session lengths."""
    return user_day_engagement(sessions_df).select(
        "date", "user_id", F.col("total_time_spent").cast("decimal(28,2)").alias("total_time_spent")
    )


def user_session_counts(sessions_df: DataFrame) -> DataFrame:
    """Sessions per user and day; a session crossing midnight counts on both dates."""
    return user_day_engagement(sessions_df).select(
        "date", "user_id", F.col("number_of_daily_sessions").cast("bigint")
    )


def time_spent_per_dau(sessions_df: DataFrame) -> DataFrame:
    """Mean minutes per active user per day, users with 0 minutes included."""
    return user_day_engagement(sessions_df).groupBy("date").agg(
        mean("total_time_spent").alias("time_spent_per_dau")
    )


def sessions_per_user(sessions_df: DataFrame) -> DataFrame:
    """Mean sessions per active user per day."""
    return user_day_engagement(sessions_df).groupBy("date").agg(
        mean("number_of_daily_sessions").alias("daily_sessions_per_user")
    )


def time_per_session(sessions_df: DataFrame) -> DataFrame:
    """Mean session length per day, zero-length sessions included."""
    return sessions_df.groupBy("date").agg(mean("session_length").alias("avg_time_per_session"))


def engagement_daily_summary(sessions_df: DataFrame) -> DataFrame:
    """Active users, sessions and the three engagement means per day, in one pass."""
    per_user = user_day_engagement(sessions_df)
    total = F.sum("total_time_spent").cast("double")
    n_sessions = F.sum("number_of_daily_sessions")
    n_users = F.count("*")
    return per_user.groupBy("date").agg(
        n_users.cast("bigint").alias("active_users"),
        n_sessions.cast("bigint").alias("sessions"),
        (total / n_users).alias("time_spent_per_dau"),
        (n_sessions.cast("double") / n_users).alias("daily_sessions_per_user"),
        (total / n_sessions).alias("avg_time_per_session"),
    )


def weekly_engagement_summary(sessions_df: DataFrame) -> DataFrame:
    """Active users, session rows and engagement means per Monday week.

    A user counts once per week however many days they were active (the
    NULL user counting as one); time per user is the week's total minutes
    over those users.
    """
    per_user = sessions_df.groupBy(F.trunc("date", "week").alias("week"), "user_id").agg(
        F.sum("session_length").alias("minutes"), F.count("*").alias("sessions")
    )
    total = F.sum("minutes").cast("double")
    n_sessions = F.sum("sessions")
    n_users = F.count("*")
    return per_user.groupBy("week").agg(
        n_users.cast("bigint").alias("active_users"),
        n_sessions.cast("bigint").alias("sessions"),
        (total / n_users).alias("time_spent_per_wau"),
        (n_sessions.cast("double") / n_users).alias("sessions_per_user"),
        (total / n_sessions).alias("avg_time_per_session"),
    )


def session_length_quantiles(sessions_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of session length.

    Uses mergeable quantile summaries, so each date is aggregated map-side
    before the shuffle. With the default accuracy the rank error is at most
    1/10000 of the date's row count, and each value is an actual length.
    """
    q = F.percentile_approx("session_length", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions_df.groupBy("date")
        .agg(F.count("*").alias("sessions"), q.alias("q"))
        .select(
            "date",
            F.col("sessions").cast("bigint"),
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
