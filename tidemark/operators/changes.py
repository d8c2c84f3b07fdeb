"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets whose digests are compared first.
BUCKETS = 4096


def _whole_rows(columns: Iterable[str]) -> Column:
    return F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in columns])


def _differing(old: DataFrame, new: DataFrame, by: list[str]) -> DataFrame:
    """The rows of both versions, with ``_new`` telling which, in buckets of ``by`` whose contents differ.

    Each version is reduced to a digest for each bucket before anything is shuffled, so
    a few changes in a large table cost two reads and little more.
    """
    columns = old.columns
    bucket = F.pmod(_whole_rows(by), F.lit(BUCKETS))
    both = old.select(*columns, F.lit(False).alias("_new")).unionByName(new.select(*columns, F.lit(True).alias("_new"))).withColumn("_bucket", bucket)
    sign = F.when(F.col("_new"), 1).otherwise(-1)
    row = _whole_rows(columns)
    # sums of two different hashes, so that repeated rows don't cancel each other
    sums = [F.sum(sign), *(F.sum(sign * F.pmod(h, F.lit((1 << 31) - 1))) for h in (row, F.xxhash64(F.lit(1), row)))]
    digests = both.groupBy("_bucket").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)])
    changed = digests.where("s0 != 0 or s1 != 0 or s2 != 0").select("_bucket")
    return both.join(F.broadcast(changed), "_bucket", "left_semi").drop("_bucket")  # BUCKETS rows at most


def version_changes(old: DataFrame, new: DataFrame, key: Iterable[str]) -> DataFrame:
    """The keys that only one version has, or whose other columns differ.

    Columns: the key; change, which is 'added', 'removed' or 'changed'; and old_ and new_
    before the name of every other column. Nulls equal each other, in the key too. The key
    must be unique within each version.
    """
    key = list(key)
    values = [c for c in old.columns if c not in key]
    row = F.struct(*values)
    sides = {"old": F.max(F.when(~F.col("_new"), row)), "new": F.max(F.when(F.col("_new"), row))}
    pairs = _differing(old, new, key).groupBy(*key).agg(*[c.alias(f"_{side}") for side, c in sides.items()])
    pairs = pairs.where(~F.col("_old").eqNullSafe(F.col("_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return pairs.select(*key, change.alias("change"), *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in values for side in sides])


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """For tables without a key: every distinct row that the versions have unequally often, with old_count and new_count."""
    counts = {"old_count": ~F.col("_new"), "new_count": F.col("_new")}
    rows = _differing(old, new, old.columns).groupBy(*old.columns)
    return rows.agg(*[F.count(F.when(c, 1)).alias(n) for n, c in counts.items()]).where("old_count != new_count")
