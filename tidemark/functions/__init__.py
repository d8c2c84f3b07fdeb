"""Column-level helpers shared by the operators.

Every helper returns a Spark ``Column`` built from built-in expressions, so
it stays inside whole-stage code generation and never calls into Python per
row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | _dt.date | None) -> _dt.date | None:
    """Parse an ISO date string (or pass a date through)."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def ts_ntz_lit(value: str | _dt.date | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; a bare date means its midnight."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value if " " in value or "T" in value else f"{value} 00:00:00"
    return F.to_timestamp_ntz(F.lit(text.replace("T", " ")))


def week_start(c: ColumnOrName) -> Column:
    """Monday on or before a date."""
    return F.trunc(col(c), "week")


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(col(c), "month")


def period_start(c: ColumnOrName, grain: str) -> Column:
    if grain == "day":
        return col(c)
    if grain in ("week", "month"):
        return F.trunc(col(c), grain)
    raise ValueError(f"unknown grain {grain!r}; use day, week or month")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since the epoch of a TIMESTAMP_NTZ, fraction truncated.

    Differences of these values count second boundaries crossed, so
    09:00:00.9 -> 09:30:00.1 is 1800 seconds, not 1799. Built from the
    date, hour, minute and second fields, which no time zone touches, so
    the session time zone never shifts a wall-clock difference.
    """
    t = col(ts)
    day = F.unix_date(F.to_date(t)).cast("bigint")
    return day * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def minutes_2dp(seconds: ColumnOrName) -> Column:
    """Whole seconds as minutes rounded to 2 places, half away from zero.

    Computed in decimal arithmetic so that the rounding is exact.
    """
    return F.round(col(seconds).cast("decimal(20,0)") / F.lit(60), 2).cast("decimal(18,2)")


def weeks_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Monday-based week boundaries crossed from ``earlier`` to ``later``."""
    return (F.datediff(week_start(later), week_start(earlier)) / 7).cast("bigint")


def months_between_starts(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``."""
    e, l_ = col(earlier), col(later)
    return ((F.year(l_) - F.year(e)) * 12 + F.month(l_) - F.month(e)).cast("bigint")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double; NULL when the divisor is NULL or 0."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def ratio_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double; 0 on a zero divisor, NULL on a NULL one."""
    d = col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(col(num).cast("double") / d)


def percent(num: ColumnOrName, den: ColumnOrName) -> Column:
    """100 * num / den as a double, NULL on a zero or NULL divisor."""
    d = col(den).cast("double")
    return F.when(d != 0, F.lit(100.0) * col(num).cast("double") / d)


def growth_percent(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """100 * (current / prior - 1); NULL when the prior is NULL or 0."""
    p = col(prior).cast("double")
    return F.when(p != 0, F.lit(100.0) * (col(current).cast("double") / p - F.lit(1.0)))


def mean(c: ColumnOrName) -> Column:
    """Mean as a double: an exact sum divided once by the count."""
    return F.sum(col(c)).cast("double") / F.count(col(c))


def is_target(name: ColumnOrName, targets: Iterable[str] | None) -> Column:
    """Exact membership in the target event names; ``None`` accepts all."""
    if targets is None:
        return F.lit(True)
    return col(name).isin(list(targets))


def canonical_name(name: ColumnOrName) -> Column:
    """Event or activity name with outer spaces removed, lower-cased."""
    return F.lower(F.trim(col(name)))


__all__ = [
    "as_date",
    "canonical_name",
    "col",
    "date_lit",
    "epoch_seconds",
    "growth_percent",
    "is_target",
    "mean",
    "minutes_2dp",
    "month_start",
    "months_between_starts",
    "percent",
    "period_start",
    "ratio",
    "ratio_or_zero",
    "ts_ntz_lit",
    "week_start",
    "weeks_between",
]
