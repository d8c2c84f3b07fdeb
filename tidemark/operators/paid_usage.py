"""How much subscribers use the product while they pay for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import date_lit, month_start
from tidemark.operators.revenue import dedupe_ledger


def paid_periods(ledger: DataFrame, end: str | dt.date) -> DataFrame:
    """subscriber_id, paid_from and paid_until: the longest runs of days, up to ``end``, with recurring revenue above 0."""
    ledger = dedupe_ledger(ledger.select("activity_id", "subscriber_id", "activity_date", "activity_arr_movement"))
    days = ledger.where(F.col("activity_date") <= date_lit(end)).groupBy("subscriber_id", "activity_date").agg(F.sum("activity_arr_movement").alias("moved"))
    order = Window.partitionBy("subscriber_id").orderBy("activity_date")
    balance = F.sum("moved").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    until = F.coalesce(F.date_sub(F.lead("activity_date").over(order), 1), date_lit(end))
    days = days.select("subscriber_id", F.col("activity_date").alias("since"), until.alias("until"), (balance > 0).alias("pays"))
    # a run begins where a paid stretch follows an unpaid one or none
    begins = F.col("pays") & ~F.coalesce(F.lag("pays").over(Window.partitionBy("subscriber_id").orderBy("since")), F.lit(False))
    run = F.sum(begins.cast("int")).over(Window.partitionBy("subscriber_id").orderBy("since").rowsBetween(Window.unboundedPreceding, 0))
    runs = days.withColumn("begins", begins).select("subscriber_id", "since", "until", "pays", run.alias("run")).where("pays")
    return runs.groupBy("subscriber_id", "run").agg(F.min("since").alias("paid_from"), F.max("until").alias("paid_until")).drop("run")


def paying_user_engagement(sessions: DataFrame, ledger: DataFrame, end: str | dt.date) -> DataFrame:
    """Active days and minutes of every subscriber in each period in which they paid, 0 without use.

    ``sessions``: the sessions table. Periods and use meet by subscriber and month, so a
    long period is compared with the days of one month at a time.
    """
    periods = paid_periods(ledger, end)
    used = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id", "date").agg(F.sum("session_length").alias("minutes"))
    used = used.select(F.col("user_id").alias("subscriber_id"), month_start("date").alias("month"), "date", "minutes")
    months = F.explode(F.sequence(month_start("paid_from"), month_start("paid_until"), F.expr("INTERVAL '1' MONTH")))
    within = periods.select("*", months.alias("month")).join(used, ["subscriber_id", "month"]).where(F.col("date").between(F.col("paid_from"), F.col("paid_until")))
    use = within.groupBy("subscriber_id", "paid_from").agg(F.count("*").alias("active_days"), F.sum("minutes").alias("minutes"))
    return periods.join(use, ["subscriber_id", "paid_from"], "left").select(
        "subscriber_id",
        "paid_from",
        "paid_until",
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce("minutes", F.lit(0)).cast("decimal(28,2)").alias("minutes"),
    )
