"""Revenue retention over annual recurring revenue (ARR).

Three inputs: a company-wide daily ARR snapshot, per-subscriber expansion
and contraction history, and the ledger of ARR movements. Each is reduced
to one row per month (or per subscriber and month) before anything is
joined, so the joins run on calendar-sized tables. Amounts are summed as
decimals; rounding happens once, at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import as_date, canonical_name, date_lit, month_start
from tidemark.operators.series import _align, calendar, fill_calendar

# Movement types of the ARR ledger and the sign each movement must carry.
MOVEMENT_SIGNS = {
    "new": 1,
    "expansion": 1,
    "reactivation": 1,
    "contraction": -1,
    "churn": -1,
}


def month_end_arr(revenue: DataFrame, start=None) -> DataFrame:
    """ARR of the latest snapshot date in each calendar month."""
    r = revenue if start is None else revenue.where(F.col("date") >= date_lit(start))
    return r.groupBy(month_start("date").alias("month_start_date")).agg(
        F.max_by("arr", "date").alias("arr")
    )


def subscriber_net_movement(history: DataFrame, start=None) -> DataFrame:
    """Expansion, contraction and their net per subscriber and month.

    A sum is NULL when all its inputs are NULL, and the net is NULL when
    either sum is.
    """
    h = history if start is None else history.where(F.col("activity_date") >= date_lit(start))
    return (
        h.groupBy(month_start("activity_date").alias("activity_month"), "subscriber_id")
        .agg(
            F.sum("expansion_arr").cast("decimal(28,2)").alias("total_expansion_arr"),
            F.sum("contraction_arr").cast("decimal(28,2)").alias("total_contraction_arr"),
        )
        .withColumn(
            "net_expansion_contraction_arr",
            (F.col("total_expansion_arr") + F.col("total_contraction_arr")).cast("decimal(28,2)"),
        )
    )


def expansion_contraction(history: DataFrame, start=None) -> DataFrame:
    """Monthly expansion and contraction after netting within each subscriber-month.

    Positive nets are expansion and the rest contraction: +100 and -30 in
    one month is expansion 70, contraction 0. A NULL net adds nothing.
    """
    net = F.col("net_expansion_contraction_arr")
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        subscriber_net_movement(history, start)
        .groupBy("activity_month")
        .agg(
            F.sum(F.when(net > 0, net).otherwise(zero)).cast("decimal(38,2)").alias("expansion_arr"),
            F.sum(F.when(net <= 0, net).otherwise(zero)).cast("decimal(38,2)").alias("contraction_arr"),
        )
    )


def churned_arr(activities: DataFrame, start=None, churn_type: str = "churn") -> DataFrame:
    """Monthly sum of movements whose type is exactly ``churn_type``."""
    cond = F.col("activity_type") == churn_type
    if start is not None:
        cond = cond & (F.col("activity_date") >= date_lit(start))
    return (
        activities.where(cond)
        .groupBy(month_start("activity_date").alias("activity_month"))
        .agg(F.sum("activity_arr_movement").cast("decimal(28,2)").alias("activity_arr_movement"))
    )


def arr_movements(revenue: DataFrame, history: DataFrame, activities: DataFrame, start, as_of) -> DataFrame:
    """Month-end ARR, expansion, contraction and churn on a full month calendar.

    The calendar runs from the month of ``start`` through the month before
    ``as_of``. Missing ARR stays NULL (never carried forward); missing flows
    are 0.
    """
    arr = month_end_arr(revenue, start).withColumnRenamed("month_start_date", "month")
    ec = expansion_contraction(history, start).select(
        F.col("activity_month").alias("month"),
        F.col("expansion_arr").alias("expansion"),
        F.col("contraction_arr").alias("contraction"),
    )
    churn = churned_arr(activities, start).select(
        F.col("activity_month").alias("month"), F.col("activity_arr_movement").alias("churn")
    )
    joined = arr.join(ec, "month", "full").join(churn, "month", "full")
    filled = fill_calendar(joined, "month", _align(as_date(start), "month"), as_of, "month",
                           zero_cols=["expansion", "contraction", "churn"])
    return filled.select(
        "month",
        F.col("arr").cast("decimal(18,2)"),
        F.col("expansion").cast("decimal(38,2)"),
        F.col("contraction").cast("decimal(38,2)"),
        F.col("churn").cast("decimal(28,2)"),
    )


def _retention_pct(net: str, starting: str) -> F.Column:
    s = F.col(starting)
    # whole tenths of a percent by integer division, half away from zero: a decimal quotient would round twice
    part, whole = 1000 * (F.col(net) + s), F.abs(s)
    tenths = F.call_function("div", 2 * F.abs(part) + whole, 2 * whole) * F.signum(part * F.signum(s))
    return F.when(s.isNotNull() & (s != 0), tenths.cast("double") / 10)


def net_revenue_retention(revenue: DataFrame, history: DataFrame, activities: DataFrame, start, as_of) -> DataFrame:
    """Monthly NRR: last month's ARR plus expansion, contraction and churn, over last month's ARR.

    Amounts are rounded to whole units (half away from zero); the net is
    rounded after summing the unrounded parts. New business is excluded.
    """
    m = arr_movements(revenue, history, activities, start, as_of)
    w = Window.orderBy("month")
    out = m.select(
        "month",
        F.round(F.lag("arr").over(w), 0).cast("decimal(18,0)").alias("starting_arr"),
        F.round("arr", 0).cast("decimal(18,0)").alias("ending_arr"),
        F.round("expansion", 0).cast("decimal(38,0)").alias("expansion_arr"),
        F.round("contraction", 0).cast("decimal(38,0)").alias("contraction_arr"),
        F.round("churn", 0).cast("decimal(28,0)").alias("churn_arr"),
        F.round(F.col("expansion") + F.col("contraction") + F.col("churn"), 0)
        .cast("decimal(38,0)")
        .alias("net_churn_arr"),
    )
    return out.withColumn("net_revenue_retention", _retention_pct("net_churn_arr", "starting_arr"))


def gross_revenue_retention(revenue: DataFrame, history: DataFrame, activities: DataFrame, start, as_of) -> DataFrame:
    """Monthly GRR: last month's ARR less contraction and churn, over last month's ARR."""
    m = arr_movements(revenue, history, activities, start, as_of)
    w = Window.orderBy("month")
    out = m.select(
        "month",
        F.round(F.lag("arr").over(w), 0).cast("decimal(18,0)").alias("starting_arr"),
        F.round(F.col("contraction") + F.col("churn"), 0).cast("decimal(38,0)").alias("gross_churn_arr"),
    )
    return out.withColumn("gross_revenue_retention", _retention_pct("gross_churn_arr", "starting_arr"))


# --- the movement ledger -------------------------------------------------


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """One row per activity_id (a repeated id repeats its whole row).

    A min over the whole row per id is a mergeable aggregate, so copies are
    dropped map-side before the shuffle and the survivor is deterministic.
    """
    cols = [c for c in ledger.columns if c != "activity_id"]
    return (
        ledger.groupBy("activity_id")
        .agg(F.min(F.struct(*cols)).alias("r"))
        .select("activity_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def classify_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicated ledger with a cleaned type and the reason a row is bad (NULL if good).

    Types are compared after trimming and lower-casing. A row is bad when
    its type is unknown, its sign disagrees with the type, or it moves 0.
    """
    d = dedupe_ledger(ledger).withColumn("activity_type", canonical_name("activity_type"))
    amount = F.col("activity_arr_movement")
    positive = F.col("activity_type").isin([t for t, s in MOVEMENT_SIGNS.items() if s > 0])
    negative = F.col("activity_type").isin([t for t, s in MOVEMENT_SIGNS.items() if s < 0])
    reason = (
        F.when(~(positive | negative), F.lit("unknown_activity_type"))
        .when(amount == 0, F.lit("zero_movement"))
        .when(positive & (amount < 0), F.lit("sign_disagrees_with_type"))
        .when(negative & (amount > 0), F.lit("sign_disagrees_with_type"))
    )
    return d.withColumn("reject_reason", reason)


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """The good rows of the ledger, one per movement, type cleaned."""
    return classify_ledger(ledger).where(F.col("reject_reason").isNull()).select(
        "activity_id",
        "subscriber_id",
        "activity_date",
        "activity_type",
        "activity_arr_movement",
        "recorded_at",
    )


def _typed_ledger(ledger: DataFrame) -> DataFrame:
    return dedupe_ledger(ledger).withColumn("activity_type", canonical_name("activity_type"))


def arr_waterfall(ledger: DataFrame, start, as_of) -> DataFrame:
    """Monthly ARR bridge: starting, new, expansion, contraction, churn, ending.

    Ending ARR is the sum of every movement dated up to the month's last
    day, earlier years included; starting ARR is the previous ending, so
    starting + new + expansion + contraction + churn = ending.
    """
    t = _typed_ledger(ledger)
    amount = F.col("activity_arr_movement")

    def of(*types: str) -> F.Column:
        return F.sum(F.when(F.col("activity_type").isin(list(types)), amount).otherwise(F.lit(0)))

    lo = _align(as_date(start), "month")
    month = F.greatest(month_start("activity_date"), F.date_sub(F.lit(lo), 1))
    monthly = t.groupBy(month.alias("month")).agg(
        of("new", "reactivation").alias("new_arr"),
        of("expansion").alias("expansion_arr"),
        of("contraction").alias("contraction_arr"),
        of("churn").alias("churn_arr"),
        F.sum(amount).alias("total"),
    )
    last = as_date(as_of) - dt.timedelta(days=1)
    spine = calendar(ledger.sparkSession, lo, last, "month", "month")
    # Movements before the first month collapse into one opening row dated
    # the day before it, which sorts first and is dropped after the sum.
    rows = spine.join(monthly, "month", "full")
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("decimal(28,2)")
    flows = ["new_arr", "expansion_arr", "contraction_arr", "churn_arr", "total"]
    rows = rows.select("month", *[F.coalesce(F.col(c).cast("decimal(28,2)"), zero).alias(c) for c in flows])
    rows = rows.withColumn("ending_arr", F.sum("total").over(w).cast("decimal(28,2)"))
    rows = rows.withColumn("starting_arr", (F.col("ending_arr") - F.col("total")).cast("decimal(28,2)"))
    return rows.where((F.col("month") >= F.lit(lo)) & (F.col("month") <= F.lit(_align(last, "month")))).select(
        "month", "starting_arr", "new_arr", "expansion_arr", "contraction_arr", "churn_arr", "ending_arr"
    )


def subscriber_arr_balance(ledger: DataFrame, end) -> DataFrame:
    """Each subscriber's ARR at the end of every month from their first movement to ``end``.

    Monthly nets per subscriber are turned into a running balance by a
    per-subscriber window (at most one row per month), and each balance
    is repeated over the months until the subscriber's next movement.
    """
    t = _typed_ledger(ledger)
    last_month = _align(as_date(end), "month")
    monthly = t.groupBy("subscriber_id", month_start("activity_date").alias("month")).agg(
        F.sum("activity_arr_movement").alias("net")
    )
    w = Window.partitionBy("subscriber_id").orderBy("month")
    bal = monthly.withColumn(
        "arr", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("next_month", F.lead("month").over(w))
    until = F.coalesce(F.add_months("next_month", -1), F.lit(last_month))
    bal = bal.where(F.col("month") <= F.lit(last_month))
    until = F.least(until, F.lit(last_month))
    return bal.select(
        "subscriber_id",
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("arr").cast("decimal(28,2)").alias("arr"),
    )


def arr_from_ledger(ledger: DataFrame, end) -> DataFrame:
    """Daily company ARR as the running total of ledger movements.

    One row per date from the earliest movement through ``end``.
    """
    t = _typed_ledger(ledger)
    daily = t.groupBy(F.col("activity_date").alias("date")).agg(F.sum("activity_arr_movement").alias("net"))
    bounds = daily.agg(F.min("date").alias("lo")).withColumn("hi", F.lit(as_date(end)))
    spine = bounds.where(F.col("lo") <= F.col("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = spine.join(daily, "date", "left").select(
        "date", F.coalesce("net", F.lit(0).cast("decimal(28,2)")).alias("net")
    )
    return rows.select("date", F.sum("net").over(w).cast("decimal(28,2)").alias("arr"))


def arr_cohort_retention(
    ledger: DataFrame, end, segments: DataFrame | None = None, by: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """ARR kept by each subscriber start-month cohort in every later month.

    A subscriber belongs to the cohort of the month of their first
    movement. Per cohort and month: the number of subscribers, the cohort's
    ARR at the end of its first month, its ARR at the end of the month, and
    net retention as a percent of the starting ARR (NULL when that is 0).
    Built on the per-subscriber month-end balances, so each subscriber
    contributes one row per month.

    ``segments`` (subscriber_id plus the ``by`` columns, one row per
    subscriber) splits every cohort further; subscribers without a row
    fall into the NULL segment.
    """
    bal = subscriber_arr_balance(ledger, end)
    first = Window.partitionBy("subscriber_id")
    bal = bal.withColumn("cohort_month", F.min("month").over(first))
    if segments is not None:
        bal = bal.join(segments.select("subscriber_id", *by), "subscriber_id", "left")
    keys = [*by, "cohort_month"]
    per = bal.groupBy(*keys, "month").agg(F.count("*").alias("subscribers"), F.sum("arr").alias("arr"))
    # The cohort's own first month is always present; a window over the
    # small per-cohort table picks its ARR, NULL segments included.
    starting = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("arr"))).over(Window.partitionBy(*keys))
    out = per.withColumn("starting_arr", starting)
    return out.select(
        *by,
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("bigint").alias("months_since_start"),
        F.col("subscribers").cast("bigint"),
        F.col("starting_arr").cast("decimal(28,2)"),
        F.col("arr").cast("decimal(28,2)"),
        F.when(F.col("starting_arr") != 0, (F.lit(100.0) * F.col("arr").cast("double")
                                            / F.col("starting_arr").cast("double"))).alias("net_retention"),
    )


def net_revenue_retention_by_plan(
    history: DataFrame, ledger: DataFrame, plans: DataFrame, start, as_of
) -> DataFrame:
    """Monthly net revenue retention within each subscriber's current plan.

    ``plans`` has one row (subscriber_id, plan) per subscriber; those without
    one fall under the NULL plan. The company's ARR snapshot can't be split,
    so the ARR before and at the end of a month is the running sum of the
    plan's ledger movements. New and reactivated business moves the ARR but
    isn't retention. Every plan has a row for each month.
    """
    lo, hi = _align(as_date(start), "month"), _align(as_date(as_of) - dt.timedelta(days=1), "month")
    zero = F.lit(0).cast("decimal(28,2)")
    amount = F.col("activity_arr_movement")
    # One row per subscriber and month before the plans are joined.
    moved = (
        _typed_ledger(ledger)
        .groupBy("subscriber_id", month_start("activity_date").alias("month"))
        .agg(F.sum(amount).alias("total"), F.sum(F.when(F.col("activity_type") == "churn", amount)).alias("churn"))
    )
    net = F.col("net_expansion_contraction_arr")
    netted = subscriber_net_movement(history).select(
        "subscriber_id",
        F.col("activity_month").alias("month"),
        F.when(net > 0, net).alias("expansion"),
        F.when(net <= 0, net).alias("contraction"),
    )
    flows = ["total", "expansion", "contraction", "churn"]
    monthly = (
        moved.unionByName(netted, allowMissingColumns=True)
        .join(plans.select("subscriber_id", "plan"), "subscriber_id", "left")
        .groupBy("plan", "month")
        .agg(*[F.sum(c).alias(c) for c in flows])
    )
    months = monthly.select("plan").distinct().select(
        "plan", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = (
        monthly.unionByName(months, allowMissingColumns=True)
        .groupBy("plan", "month")
        .agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in flows])
    )
    running = Window.partitionBy("plan").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ending = F.sum("total").over(running)

    def whole(c: F.Column) -> F.Column:
        return F.round(c, 0).cast("decimal(38,0)")

    out = filled.select(
        "month",
        "plan",
        whole(ending - F.col("total")).alias("starting_arr"),
        whole(ending).alias("ending_arr"),
        whole(F.col("expansion")).alias("expansion_arr"),
        whole(F.col("contraction")).alias("contraction_arr"),
        whole(F.col("churn")).alias("churn_arr"),
        whole(F.col("expansion") + F.col("contraction") + F.col("churn")).alias("net_churn_arr"),
    ).where(F.col("month").between(F.lit(lo), F.lit(hi)))
    return out.withColumn("net_revenue_retention", _retention_pct("net_churn_arr", "starting_arr"))


def arr_reconciliation(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Expansion and contraction per subscriber and month in both revenue sources, and by how much they differ.

    A source without rows for a subscriber and month has NULL there, which counts as 0 in
    the difference. ``where("difference != 0").count()`` tells how many disagree.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    kind = canonical_name("activity_type")
    booked = dedupe_ledger(ledger).where(kind.isin("expansion", "contraction")).select(
        "subscriber_id", month_start("activity_date").alias("month"), F.col("activity_arr_movement").alias("ledger")
    )
    moved = history.select(
        "subscriber_id",
        month_start("activity_date").alias("month"),
        (F.coalesce("expansion_arr", zero) + F.coalesce("contraction_arr", zero)).alias("history"),
    )
    both = booked.unionByName(moved, allowMissingColumns=True).groupBy("subscriber_id", "month")
    sums = {f"{c}_arr": F.sum(c).cast("decimal(28,2)") for c in ("ledger", "history")}
    difference = F.coalesce("ledger_arr", zero) - F.coalesce("history_arr", zero)
    return both.agg(*[c.alias(n) for n, c in sums.items()]).withColumn("difference", difference.cast("decimal(28,2)"))
