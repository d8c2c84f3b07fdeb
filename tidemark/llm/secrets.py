"""Find credentials in documents and tell live-looking ones from copied examples.

Three patterns find what surely looks like a credential. Long tokens that mix letters
and digits are candidates too. For every candidate value, the corpus tells by how many
owners and in how many repositories it is used. Values that one owner has in a few
repositories look live, and such tokens become findings; values that several owners or
many repositories have are copied examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import store

#: Kind, pattern, the group that holds the value, and the value's least length. In this order findings are listed.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("owned", r"[A-Za-z0-9+_=-]{20,}", 0, 20),
)
#: Values that more owners have are examples.
MOST_OWNERS = 1
#: Values in more repositories are examples too, even if all of these have one owner.
MOST_REPOSITORIES = 10


def _mixed(value: Column) -> Column:
    """Whether a token has both letters and three digits or more, as generated ones do."""
    return value.rlike("[A-Za-z]") & value.rlike("[0-9].*[0-9].*[0-9]")


def candidates(documents: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """Columns ``keep``, a row number, and for each kind the matches with the text lengths between them."""
    found = {f"found_{k}": F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)) for k, p, _, _ in KINDS}
    rows = documents.select(*[c.alias(n) for n, c in keep.items()], F.col(text).alias("text"), *[c.alias(n) for n, c in found.items()])

    def gaps(kind: str, pattern: str) -> Column:
        # splitting finds the same matches again, so it is left out where there are none
        lengths = F.transform(F.split("text", pattern, -1), lambda g: F.char_length(g))
        parts = F.arrays_zip(F.col(f"found_{kind}").alias("match"), lengths.alias("gap"))
        return F.when(F.size(f"found_{kind}") > 0, parts).alias(kind)

    return rows.select(*keep, F.monotonically_increasing_id().alias("row"), *[gaps(k, p) for k, p, _, _ in KINDS])


def find_secrets(
    documents: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", key: str = "doc_id"
) -> DataFrame:
    """Column ``key`` and findings of every row of ``documents``.

    findings: array of (start, rank, kind, end, live) in order; start and end count code
    points, end exclusive, and rank is the kind's place in KINDS. A null text has none.
    A value without a known owner counts as one owner's. Without a column for
    repositories, each document is one.
    """
    kept = {"key": F.col(key), "owner": F.col(owner).cast("string"), "repository": F.col(repository).cast("string")}
    rows = store(candidates(documents, text, kept), "secret-candidates")
    each = [
        rows.where(F.col(kind).isNotNull())
        .select("row", "owner", "repository", F.lit(rank).alias("rank"), F.posexplode(kind).alias("i", "m"))
        .select("row", "owner", "repository", "rank", "i", "m.*")
        for rank, (kind, *_) in enumerate(KINDS)
    ]
    matches = reduce(DataFrame.unionAll, each)
    before = W.partitionBy("row", "rank").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.char_length("match"), F.lit(0))).over(before)
    matches = matches.withColumn("end", end.cast("long")).where("match is not null")
    value, least = F.col("match"), F.lit(0)
    for rank, (_, pattern, group, length) in enumerate(KINDS):
        if group:
            value = F.when(F.col("rank") == rank, F.regexp_extract("match", pattern, group)).otherwise(value)
        least = F.when(F.col("rank") == rank, length).otherwise(least)
    matches = matches.select("row", "owner", "repository", "rank", (F.col("end") - F.char_length("match")).alias("start"), "end", value.alias("value"))
    matches = matches.where((F.char_length("value") >= least) & ((F.col("rank") < len(KINDS) - 1) | _mixed(F.col("value"))))

    hashed = matches.withColumn("digest", F.sha2(F.col("value").cast("binary"), 256)).drop("value")
    # distinct pairs first, so that a value in a third of all rows is one row for each task
    users = hashed.groupBy("digest", "owner").agg(F.count_distinct("repository").alias("repositories"))
    users = users.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = hashed.join(users, "digest").withColumn("live", (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES))

    finding = F.struct("start", "rank", F.element_at(F.array(*[F.lit(k) for k, *_ in KINDS]), F.col("rank") + 1).alias("kind"), "end", "live")
    found = judged.groupBy("row").agg(F.array_sort(F.collect_list(finding)).alias("all"))
    last = len(KINDS) - 1
    sure = F.filter("all", lambda f: f["rank"] < last)
    # a token is a finding of its own if it looks live and no pattern has found a part of it
    new = F.filter("all", lambda f: (f["rank"] < last) | (f["live"] & ~F.exists("sure", lambda s: (s["start"] < f["end"]) & (f["start"] < s["end"]))))
    found = found.withColumn("sure", sure).select("row", new.alias("findings"))
    empty = F.expr("filter(array(struct(0L as start, 0 as rank, '' as kind, 0L as end, false as live)), f -> false)")
    return rows.select("row", F.col("key").alias(key)).join(found, "row", "left").select(key, F.coalesce("findings", empty).alias("findings"))


def secret_report(documents: DataFrame) -> DataFrame:
    """Findings of every document: counts, spans as kind:start:end, and how many look live or copied."""
    found = find_secrets(documents)
    spans = lambda of: F.array_join(F.transform(of, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda test: F.expr(f"cast(size(filter(findings, f -> {test})) as long)")
    base = F.filter("findings", lambda f: f["kind"] != "owned")
    return found.select(
        "doc_id",
        *[count(f"f.kind = '{k}'").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
        count("f.live").alias("n_live"),
        count("not f.live").alias("n_copied"),
    )
