"""Growth accounting: new, resurrected and churned users, quick ratio.

Activity is reduced once to distinct (user, week) pairs. A per-user ``lag``
and ``lead`` over those pairs finds each user's gaps, so absence is detected
without anti-joins against the whole log; the per-user window holds at most
one row per calendar week, however active the user is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import as_date, date_lit, ratio, ratio_or_zero, week_start
from tidemark.operators.activity import rolling_active_users
from tidemark.operators.series import _align


def members(users: DataFrame, start: str | dt.date | None = None) -> DataFrame:
    """Users with a known sign-up date on or after ``start``."""
    cond = F.col("created_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("created_date") >= date_lit(start))
    return users.where(cond)


def new_users(users: DataFrame, start: str | dt.date | None = None, period_name: str = "week",
              value_name: str = "new_users") -> DataFrame:
    """Distinct users created per Monday week, active or not.

    The user table has one row per user, so a count of ids is the distinct
    count and combines map-side without shuffling every user.
    """
    return (
        members(users, start)
        .groupBy(week_start("created_date").alias(period_name))
        .agg(F.count("user_id").alias(value_name))
    )


def user_weeks(events: DataFrame) -> DataFrame:
    """Distinct (user_id, week) pairs with any event of a known user."""
    return (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", week_start("event_date").alias("week"))
        .distinct()
    )


def _flagged_user_weeks(events: DataFrame, users: DataFrame) -> DataFrame:
    """User-weeks with the user's sign-up week and the neighbouring active weeks."""
    w = Window.partitionBy("user_id").orderBy("week")
    uw = user_weeks(events).select(
        "user_id",
        "week",
        F.lag("week").over(w).alias("prev_week"),
        F.lead("week").over(w).alias("next_week"),
    )
    signups = users.where(F.col("created_date").isNotNull()).select(
        "user_id", week_start("created_date").alias("created_week")
    )
    return uw.join(signups, "user_id", "left")


def _weekly_counts(events: DataFrame, users: DataFrame, start) -> DataFrame:
    """Per week: active, retained, resurrected and churned user counts.

    A row (u, W) is a resurrection when u was not active in W-1 and was
    created in W-2 or earlier; it causes a churn in W+1 when u is not active
    in W+1 and was created in W or earlier. Each user-week emits its own
    counts and, when it causes a churn, one more row for the next week, so
    a single aggregate over one pass of the per-user window gives every
    count. Weeks are bounded below by the week of ``start`` and above by
    the last week with any activity; a week may be present with all counts
    0.
    """
    f = _flagged_user_weeks(events, users)
    prev_gap = F.col("prev_week").isNull() | (F.col("prev_week") < F.date_sub("week", 7))
    next_gap = F.col("next_week").isNull() | (F.col("next_week") > F.date_add("week", 7))
    known = F.col("created_week").isNotNull()
    resurrected = prev_gap & known & (F.col("created_week") <= F.date_sub("week", 14))
    churn_next = next_gap & known & (F.col("created_week") <= F.col("week"))
    retained = F.col("prev_week") == F.date_sub("week", 7)

    def part(week, active, kept, back, churned):
        return F.struct(
            week.alias("week"), F.lit(active).alias("a"), kept.alias("r"), back.alias("s"), F.lit(churned).alias("c")
        )

    own = part(F.col("week"), 1, retained.cast("int"), resurrected.cast("int"), 0)
    churn = part(F.date_add("week", 7), 0, F.lit(0), F.lit(0), 1)
    parts = f.select(
        F.explode(F.when(churn_next, F.array(own, churn)).otherwise(F.array(own))).alias("p")
    ).select("p.*")
    weekly = parts.groupBy("week").agg(
        F.sum("a").alias("active_users"),
        F.sum("r").alias("retained_users"),
        F.sum("s").alias("resurrected_users"),
        F.sum("c").alias("churned_users"),
    )
    # One row per week from here on, so the global window is calendar-bounded.
    last_active = F.max(F.when(F.col("active_users") > 0, F.col("week"))).over(Window.partitionBy())
    weekly = weekly.withColumn("last_active_week", last_active).where(
        F.col("week") <= F.col("last_active_week")
    )
    if start is not None:
        weekly = weekly.where(F.col("week") >= F.lit(_align(as_date(start), "week")))
    return weekly.drop("last_active_week")


def resurrected_users(events: DataFrame, users: DataFrame, start=None) -> DataFrame:
    """Weekly count of users back after a week of absence, excluding recent sign-ups."""
    return (
        _weekly_counts(events, users, start)
        .where(F.col("resurrected_users") > 0)
        .select("week", F.col("resurrected_users").cast("bigint"))
    )


def churned_users(events: DataFrame, users: DataFrame, start=None) -> DataFrame:
    """Weekly count of users active the week before and absent this week."""
    return (
        _weekly_counts(events, users, start)
        .where(F.col("churned_users") > 0)
        .select("week", F.col("churned_users").cast("bigint"))
    )


def growth_accounting(events: DataFrame, users: DataFrame, start=None) -> DataFrame:
    """Weekly active, retained, new, resurrected and churned users and quick ratio.

    Every week from the week of ``start`` through the last week with any
    activity or sign-up is present; missing counts are 0. The quick ratio
    is (new + resurrected) / churned, and 0 when nobody churned.

    The weekly counts and sign-ups meet in one small table with a row per
    week that has either; weeks between two such rows (and from the week
    of ``start`` to the first) are filled by a ``lead`` over that table, so
    the event-side work runs once.
    """
    counts = ["active_users", "retained_users", "new_users", "resurrected_users", "churned_users"]
    weekly = _weekly_counts(events, users, start).join(new_users(users, start), "week", "full")
    if start is not None:
        lo = weekly.sparkSession.range(1).select(F.lit(_align(as_date(start), "week")).alias("week"))
        weekly = weekly.unionByName(lo, allowMissingColumns=True).groupBy("week").agg(
            *[F.sum(c).alias(c) for c in counts]
        )
    following = F.lead("week").over(Window.orderBy("week"))
    upto = F.coalesce(F.date_sub(following, 7), F.col("week"))
    filled = weekly.withColumn("upto", upto).select(
        "*", F.explode(F.sequence(F.col("week"), F.col("upto"), F.expr("INTERVAL 7 DAYS"))).alias("filled_week")
    )
    own = F.col("filled_week") == F.col("week")
    out = filled.select(
        F.col("filled_week").alias("week"),
        *[F.when(own, F.coalesce(c, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumn(
        "quick_ratio", ratio_or_zero(F.col("new_users") + F.col("resurrected_users"), "churned_users")
    )


def quick_ratio(events: DataFrame, users: DataFrame, start=None) -> DataFrame:
    """Weekly new, resurrected and churned users with their quick ratio."""
    return growth_accounting(events, users, start).select(
        "week", "new_users", "resurrected_users", "churned_users", "quick_ratio"
    )


def signups_per_day(users: DataFrame) -> DataFrame:
    """Distinct users created per day (NULL sign-up dates ignored; one row per user)."""
    return (
        users.where(F.col("created_date").isNotNull())
        .groupBy(F.col("created_date").alias("date"))
        .agg(F.count("user_id").alias("signups"))
    )


def rolling_signups(daily: DataFrame, days: int, value_name: str) -> DataFrame:
    """Sum of ``signups`` over calendar days ``[d - days + 1, d]`` for each row."""
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn(value_name, F.sum("signups").over(w).cast("bigint"))


def rolling_new_users(users: DataFrame, days: int = 30, start=None) -> DataFrame:
    """Users created in the ``days`` days ending on each sign-up date.

    The daily series has one row per sign-up date, so the range window runs
    over a calendar-bounded table. ``start`` trims the output only.
    """
    out = rolling_signups(signups_per_day(users), days, "rolling_new_users_30_days")
    if start is not None:
        out = out.where(F.col("date") >= date_lit(start))
    return out.select("date", "rolling_new_users_30_days")


def new_user_share(events: DataFrame, users: DataFrame, days: int = 30, start=None, targets=None) -> DataFrame:
    """Rolling new users over rolling active users, on each active date.

    The two daily series meet in one calendar-sized table, whose window sums
    the sign-ups; dates without activity feed the sums and are then dropped.
    """
    rolling = rolling_active_users(events, days, start, None, targets)
    both = rolling.join(signups_per_day(users), "date", "full")
    return (
        rolling_signups(both, days, "rolling_new_users_30_days")
        .where(F.col("rolling_mau_30_days").isNotNull())
        .select(
            "date",
            F.coalesce("rolling_new_users_30_days", F.lit(0)).cast("bigint").alias("rolling_new_users_30_days"),
            "rolling_mau_30_days",
        )
        .withColumn("new_users_to_mau_rate", ratio("rolling_new_users_30_days", "rolling_mau_30_days"))
    )
