"""Active-user counts: daily, weekly, monthly and rolling windows.

Input is an event log with at least ``user_id``, ``event_date`` and
``event_name``. Every operator first reduces the log to distinct
(user, period) pairs; Spark does that with a map-side partial aggregate, so
repeated rows and one very active account cost no more than a normal user
once the data leaves the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import as_date, date_lit, is_target, period_start, ratio
from tidemark.operators.series import calendar, growth_by_lag

_PERIOD_NAME = {"day": "date", "week": "week", "month": "month"}


def target_activity(
    events: DataFrame,
    targets: Iterable[str] | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Events by known users whose name is a target, within the date bounds.

    Only ``user_id`` and ``event_date`` are kept, so the scan reads two
    columns plus the event name used by the pushed-down filter.
    """
    cond = F.col("user_id").isNotNull() & is_target("event_name", targets)
    if start is not None:
        cond = cond & (F.col("event_date") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= date_lit(end))
    return events.where(cond).select("user_id", "event_date")


def active_users(
    events: DataFrame,
    grain: str = "day",
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    targets: Iterable[str] | None = None,
    value_name: str = "users",
    by: Iterable[str] = (),
) -> DataFrame:
    """Distinct users with a target event per day, Monday week or month.

    Periods without activity are absent. ``by`` adds grouping columns of
    the event log (for example ``platform``); NULL forms its own group.
    """
    by = list(by)
    cond = F.col("user_id").isNotNull() & is_target("event_name", targets)
    if start is not None:
        cond = cond & (F.col("event_date") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= date_lit(end))
    period = _PERIOD_NAME[grain]
    return (
        events.where(cond)
        .groupBy(period_start("event_date", grain).alias(period), *by)
        .agg(F.count_distinct("user_id").alias(value_name))
    )


def active_users_rollup(
    events: DataFrame,
    users: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    targets: Iterable[str] | None = None,
    by: str = "platform",
    attributes: Iterable[str] = ("country", "plan"),
) -> DataFrame:
    """Distinct monthly active users by ``by`` and user attributes, with every subtotal.

    ``by`` is a column of the event log, ``attributes`` are those of ``users`` (NULL
    without a row). For each month and each way to keep or leave out these columns, there
    is a row per combination that has users. Columns left out are NULL, and their flag
    (all_platforms, all_countries, all_plans for the defaults) tells them from a NULL group.

    A user belongs to one combination of attributes, but may have several values of
    ``by``. One of these counts as the user's first. So subtotals without ``by`` are sums
    of firsts, the others are sums of all, and no user is counted for each subtotal anew.
    """
    attributes = list(attributes)
    cond = F.col("user_id").isNotNull() & is_target("event_name", targets)
    if start is not None:
        cond = cond & (F.col("event_date") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= date_lit(end))
    # a struct, as a set leaves out plain NULLs
    seen = events.where(cond).groupBy("user_id", period_start("event_date", "month").alias("month")).agg(F.collect_set(F.struct(by)).alias("seen"))
    joined = seen.join(users.select("user_id", *attributes), "user_id", "left")
    values = joined.select("month", *attributes, F.posexplode("seen").alias("place", "value"))
    keys = [by, *attributes]
    counts = values.select("month", F.col(f"value.{by}").alias(by), *attributes, "place").groupBy("month", *keys).agg(
        F.count("*").alias("everyone"), F.count(F.when(F.col("place") == 0, 1)).alias("firsts")
    )
    sets = [[F.col(c) for c in ("month", *kept)] for n in range(len(keys) + 1) for kept in combinations(keys, n)]
    flags = {c: F.grouping(c).cast("boolean") for c in keys}
    total = F.when(F.grouping(by) == 1, F.sum("firsts")).otherwise(F.sum("everyone"))
    plural = lambda c: f"all_{c[:-1]}ies" if c.endswith("y") else f"all_{c}s"
    return counts.groupingSets(sets, "month", *keys).agg(*[f.alias(plural(c)) for c, f in flags.items()], total.alias("users"))


def distinct_user_days(activity: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) pairs of known users."""
    return activity.where(F.col("user_id").isNotNull()).select("user_id", "event_date").distinct()


def rolling_distinct_users(
    activity: DataFrame,
    days: int = 30,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    dense: bool = False,
    value_name: str = "rolling_mau_30_days",
    by: Iterable[str] = (),
    daily_name: str | None = None,
) -> DataFrame:
    """Exact distinct users active in ``[d - days + 1, d]`` for each date ``d``.

    ``activity`` holds (user_id, event_date) rows, already filtered to the
    events that count. Spark has no distinct count over a sliding window and
    a self-join on the date range is quadratic, so the count is built from
    coverage intervals instead: each distinct user-day covers the dates up
    to ``days`` later or up to the user's next active day, whichever comes
    first. One user's intervals never overlap, so a running sum of +1 at
    each interval start and -1 at each end is the exact distinct count.

    The per-user window sees at most one row per calendar day, and the
    running sum runs over one row per date, so neither grows with volume.
    Without ``dense`` the result has the active dates only; with it, every
    date from ``start`` to ``end``. ``start`` trims the output, never the
    lookback.

    ``by`` names columns of ``activity`` that split the count (a NULL value
    is its own group; not with ``dense``). ``daily_name`` adds the number of
    distinct users active on the date itself, which is the number of
    intervals starting there, so daily and rolling counts come from one
    pass.
    """
    by = list(by)
    if dense and by:
        raise ValueError("dense output is not available with by")
    ud = activity.where(F.col("user_id").isNotNull()).select(*by, "user_id", "event_date").distinct()
    per_user = Window.partitionBy(*by, "user_id").orderBy("event_date")
    horizon = F.date_add("event_date", days)
    stops = ud.select(
        *by,
        "event_date",
        F.least(horizon, F.coalesce(F.lead("event_date").over(per_user), horizon)).alias("stop"),
    )
    # Both ends of an interval come from its one row, so the log is read once.
    begin = F.struct(F.col("event_date").alias("date"), F.lit(1).alias("delta"), F.lit(1).alias("active"))
    finish = F.struct(F.col("stop").alias("date"), F.lit(-1).alias("delta"), F.lit(0).alias("active"))
    deltas = stops.select(*by, F.explode(F.array(begin, finish)).alias("end")).select(*by, "end.*")
    if dense:
        if start is None or end is None:
            raise ValueError("dense output needs both start and end")
        spine = calendar(activity.sparkSession, start, end, "day", "date")
        deltas = deltas.unionByName(spine.select("date", F.lit(0).alias("delta"), F.lit(0).alias("active")))
    daily = deltas.groupBy(*by, "date").agg(F.sum("delta").alias("delta"), F.sum("active").alias("active"))
    running = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.withColumn(value_name, F.sum("delta").over(running).cast("bigint"))
    if not dense:
        out = out.where(F.col("active") > 0)
    if start is not None:
        out = out.where(F.col("date") >= date_lit(start))
    if end is not None:
        out = out.where(F.col("date") <= date_lit(end))
    extra = [F.col("active").cast("bigint").alias(daily_name)] if daily_name else []
    return out.select(*by, "date", *extra, value_name)


def rolling_active_users(
    events: DataFrame,
    days: int = 30,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    targets: Iterable[str] | None = None,
    dense: bool = False,
    value_name: str = "rolling_mau_30_days",
) -> DataFrame:
    """Rolling distinct active users per active date (or every date if dense).

    Events from ``days - 1`` days before ``start`` feed the first windows;
    nothing older is read.
    """
    lookback = None if start is None else as_date(start) - dt.timedelta(days=days - 1)
    activity = target_activity(events, targets, lookback, end)
    return rolling_distinct_users(activity, days, start, end, dense, value_name)


def rolling_growth(
    events: DataFrame,
    days: int = 30,
    periods: int = 30,
    targets: Iterable[str] | None = None,
) -> DataFrame:
    """Rolling active users against the value ``periods`` rows (active dates) earlier."""
    rolling = rolling_active_users(events, days, None, None, targets)
    return growth_by_lag(
        rolling,
        "date",
        "rolling_mau_30_days",
        periods,
        "rolling_mau_previous_month",
        "mom_rolling_mau_growth",
    )


def stickiness(
    events: DataFrame,
    days: int = 30,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    targets: Iterable[str] | None = None,
    by: Iterable[str] = (),
) -> DataFrame:
    """Daily active users over rolling active users, per active date.

    Both counts come from one reduction of the log to user-days: the daily
    count is the number of coverage intervals starting on the date. ``by``
    splits every count (for example by ``platform``; NULL is its own group),
    each user counting in every group they were active in.
    """
    by = list(by)
    lookback = None if start is None else as_date(start) - dt.timedelta(days=days - 1)
    cond = F.col("user_id").isNotNull() & is_target("event_name", targets)
    if lookback is not None:
        cond = cond & (F.col("event_date") >= date_lit(lookback))
    if end is not None:
        cond = cond & (F.col("event_date") <= date_lit(end))
    activity = events.where(cond).select(*by, "user_id", "event_date")
    counts = rolling_distinct_users(activity, days, start, end, by=by, daily_name="dau")
    return counts.withColumn("dau_over_mau", ratio("dau", "rolling_mau_30_days")).select(
        "date", *by, "dau", "rolling_mau_30_days", "dau_over_mau"
    )


def users_from_events(events: DataFrame, signup_event: str = "signup") -> DataFrame:
    """Sign-up date per user: the earliest date of an event named exactly ``signup_event``."""
    return (
        events.where(F.col("user_id").isNotNull() & (F.col("event_name") == signup_event))
        .groupBy("user_id")
        .agg(F.min("event_date").alias("created_date"))
    )


def user_first_last_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: sign-up date, first and last active day, and active-day count.

    Any event of the user counts, including events before sign-up. Users
    without events keep NULL dates and 0 days.
    """
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_date").alias("first_active_date"),
            F.max("event_date").alias("last_active_date"),
            F.count_distinct("event_date").alias("active_days"),
        )
    )
    return (
        users.select("user_id", "created_date")
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            "created_date",
            "first_active_date",
            "last_active_date",
            F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        )
    )
