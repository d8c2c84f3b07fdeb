"""Delete runs of lines that an earlier document already has.

Documents are compared by winnowing. A window is the lines from one line on until they
reach 50 words, or back from one line until they do. Of each window, the least line hash
is its fingerprint. Whoever repeats the window has the same fingerprint in it, so every
repeated run of 50 words or more is guaranteed to share one.

A fingerprint alone may stand in any number of documents that share no more than that
line. So it is looked up together with its windows: each finds the earliest place that
has the whole window, and joins the positions of the fingerprint there and here. From
these the match extends both ways, as far as windows around the fingerprint agree. No two
documents are laid side by side, so the work grows with the lines and not with the square
of the copies, and no repeated run is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import join_small, store

#: Shorter repeated runs stay.
LEAST_WORDS = 50
#: A word: characters between white space, or one character of a script that sets no spaces.
_UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def _identity(key: str, text: str):
    """Repeated keys with different texts are different documents."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))


def _words(line: Column) -> Column:
    """Words of a line, at least one. Most lines are told by their single spaces, without a pattern."""
    plain = (F.octet_length(line) == F.char_length(line)) & ~line.contains("  ") & ~line.contains("\t")
    spaces = F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(plain, spaces + 1).otherwise(F.greatest(F.regexp_count(line, F.lit(WORD)), F.lit(1))).cast("long")


def split_lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """doc, place (of all its lines), hash and words of every line that isn't blank."""
    lines = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        _identity(key, text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("place", "line")
    )
    line = F.trim("line")
    return lines.where(line != "").select("doc", "place", F.xxhash64(line).alias("hash"), _words(line).alias("words")).distinct()


def windows(lines: DataFrame, least_words: int) -> DataFrame:
    """The windows of ``least_words`` words of every document.

    Columns: doc, first and last place, window (hash of its lines) and at, the place of its
    fingerprint.
    """
    lines = lines.withColumn("until", F.sum("words").over(W.partitionBy("doc").orderBy("place")))
    lines = lines.withColumns({"before": F.col("until") - F.col("words"), "total": F.sum("words").over(W.partitionBy("doc"))})
    # a line begins or ends within so many words of another one, counted from that one's own beginning or end
    ahead = W.partitionBy("doc").orderBy("before").rangeBetween(0, least_words - 1)
    order = W.partitionBy("doc").orderBy("until")
    behind = order.rangeBetween(1 - least_words, 0)
    line = F.struct("hash", "place")
    lines = lines.withColumns({"line": line, "ahead": F.collect_list(line).over(ahead)})
    # a line that is long enough by itself is taken together with the one before it
    alone = F.when(F.col("words") >= least_words, F.array(F.lag("line").over(order), "line"))
    lines = lines.withColumns({"back": F.collect_list(line).over(behind), "alone": alone, "start": F.lag("before").over(order)})
    lines = lines.withColumn("start", F.when(F.col("alone").isNull(), F.min("before").over(behind)).otherwise(F.col("start")))

    def window(of: Column) -> Column:
        hashes = F.transform(of, lambda x: x["hash"])
        return F.struct(of[0]["place"].alias("first"), F.element_at(of, -1)["place"].alias("last"), F.xxhash64(hashes).alias("window"), F.array_min(of)["place"].alias("at"))

    onward = F.when(F.col("total") - F.col("before") >= least_words, window(F.col("ahead")))
    # if the lines before the last one are too few words, the window onward from the first is the same
    back = F.when(F.col("before") - F.col("start") >= least_words, window(F.coalesce("alone", "back")))
    return lines.select("doc", F.explode(F.array(onward, back)).alias("w")).where("w is not null").select("doc", "w.*")


def repeated_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """doc and runs, an array of (first, last) places, of all documents with runs that came before.

    Documents are ordered by key. Within a document, a later repeat counts as well.
    """
    found = store(windows(split_lines(documents, key, text), least_words), "windows")
    place = F.struct("doc", "first", "at")
    earliest = found.groupBy("window").agg(F.min(place).alias("earlier"), F.count("*").alias("count")).where("count > 1")
    joined = found.join(earliest, "window").where(place != F.col("earlier"))
    # all windows around one pair of positions are one match
    matches = joined.groupBy("doc", "at", F.col("earlier.doc").alias("other"), F.col("earlier.at").alias("other_at")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    # matches that share a line are one run
    order = W.partitionBy("doc").orderBy("first", "last")
    begins = F.col("first") > F.max("last").over(order.rowsBetween(W.unboundedPreceding, -1))
    matches = matches.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("run", F.sum("begins").over(order))
    runs = matches.groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def delete_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """``documents`` without the runs of ``least_words`` words or more that an earlier one has; adds lines_deleted.

    Lines are compared without outer spaces, and blank ones are passed over. A text of any
    length is compared as a whole. Nothing else changes: a copy of an earlier document stays as a row with an empty
    text. Rows with a null key or text are as they were, and repeated rows are one
    document. A column named lines_deleted is replaced.
    """
    runs = store(repeated_runs(documents, key, text, least_words).select(F.col("doc").alias("_doc"), F.col("runs").alias("_runs")), "runs")
    joined = join_small(documents, runs, _identity(key, text) == F.col("_doc"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda r: i.between(r["first"], r["last"])))
    joined = joined.withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
    deleted = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long")
    joined = joined.withColumn("lines_deleted", F.when(F.col("_runs").isNotNull(), deleted).otherwise(0))
    return joined.withColumn(text, F.coalesce(F.array_join("_kept", "\n"), F.col(text))).drop("_doc", "_runs", "_kept")


def deduplicated_lines(documents: DataFrame) -> DataFrame:
    """Key, remaining text and number of deleted lines of every document."""
    return delete_repeated_lines(documents.select("doc_id", "text"))
