"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints at a distance of three bits or fewer are linked, and documents that links
connect form one group. The fingerprints of a task lie in a binary trie, which is joined
with itself: pairs of nodes descend together, add up the bits in which they differ, and
are dropped when these exceed the limit.

To deal the join out, the 64 bits are cut into five blocks. Two fingerprints within three
bits agree in at least two whole blocks, so each of the ten pairs of blocks deals all
distinct fingerprints into groups that agree there, and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_small, map_batches, store, tokens

#: Hash seed of the shingles.
SEED = 42
#: First bit and end of the five blocks.
BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
#: A larger group is split into parts, each pair of which is joined by itself.
GROUP_ROWS = 50_000
#: Node pairs that a task follows at a time.
PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words."""
    found = tokens(text)
    if not found:
        return 0
    parts = map(b" ".join, zip(*(found[i:] for i in range(min(shingle, len(found))))))
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add the fingerprint of every whole text, as a signed 64-bit number."""

    def start():
        def compute(batch):
            made = [fingerprint(t, shingle) for t in batch.column(text).to_pylist()]
            return [np.array(made, np.uint64).view(np.int64).tolist()]

        return compute

    return map_batches(documents, {"fingerprint": "long"}, start)


def trie_pairs(values: np.ndarray, group: np.ndarray, bits: int):
    """Positions of all pairs of ``values`` (sorted unsigned numbers within each group) within ``bits`` bits.

    A trie node at depth d is a range of values that share their first d bits. Yields
    two arrays at a time; of a pair of nodes, only one order is followed.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(values)]
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    # columns: start and end of both nodes, bits that differ so far
    stack = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    ones = {}
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        if depth == 64:
            a, b = pairs[0], pairs[2]
            if (a != b).any():
                yield a[a != b], b[a != b]
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit, dtype=np.int64)]
        count = ones[depth]
        a0, a1, b0, b1, off = pairs
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        other = a0 != b0
        children = np.concatenate(
            [
                np.stack([a0, am, b0, bm, off]),
                np.stack([am, a1, bm, b1, off]),
                np.stack([a0, am, bm, b1, off + 1]),
                np.stack([am, a1, b0, bm, off + 1])[:, other],
            ],
            axis=1,
        )
        a0, a1, b0, b1, off = children
        alone = (a0 == b0) & (a1 - a0 == 1)
        children = children[:, (a1 > a0) & (b1 > b0) & (off <= bits) & ~alone]
        if children.shape[1]:
            stack.append((depth + 1, children))


def forest(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> None:
    """Merge linked positions: ``root`` names the least position of each one's group."""
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root[:] = root[root]
        if (root == before).all():
            return


def links(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``bits`` bits do.

    ``fingerprints``: one column of distinct numbers. Within a group only the links of a
    spanning forest are returned, so that near copies don't make a row for each pair.
    """
    value = F.col(fingerprints.columns[0])
    keys = []
    for n, chosen in enumerate(combinations(BLOCKS, 2)):
        mask = sum((1 << b) - (1 << a) for a, b in chosen)
        keys.append(F.xxhash64(F.lit(n), value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    dealt = fingerprints.select(F.explode(F.array(*keys)).alias("group"), value.alias("value"))
    sizes = dealt.groupBy("group").count().where("count > 1")
    parts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    dealt = dealt.join(sizes.withColumn("parts", parts), "group").withColumn("part", part)
    # each fingerprint of a large group meets those of every part once
    meets = F.expr("transform(sequence(0, parts - 1), p -> array(least(p, part), greatest(p, part)))")
    dealt = dealt.withColumn("pair", F.explode(F.when(F.col("parts") > 1, meets).otherwise(F.array(F.array(F.lit(0), F.lit(0))))))
    dealt = dealt.select(F.xxhash64("group", "pair").alias("group"), F.col("value"))
    top = F.lit(-(1 << 63))
    dealt = dealt.repartition("group").sortWithinPartitions("group", F.col("value").bitwiseXOR(top))

    def join(values: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(values))
        for a, b in trie_pairs(values.view(np.uint64), group, bits):
            forest(a, b, root)
        linked = root != np.arange(len(values))
        return pa.RecordBatch.from_arrays([pa.array(values[root[linked]]), pa.array(values[linked])], names=["a", "b"])

    def run(batches):
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            group, values = (batch.column(i).to_numpy() for i in range(2))
            kept.append((values, group))
            rows += len(values)
            if rows >= 4 * GROUP_ROWS and group[0] != group[-1]:
                cut = int(np.argmax(group == group[-1]))
                kept[-1] = (values[:cut], group[:cut])
                yield join(*(np.concatenate(x) for x in zip(*kept)))
                kept, rows = [(values[cut:], group[cut:])], len(values) - cut
        if rows:
            yield join(*(np.concatenate(x) for x in zip(*kept)))

    return dealt.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root (the least node that links reach), for every node of ``edges`` (a, b).

    In turns, every node links its larger neighbours and then its smaller ones to the
    least node that it knows, until all links point at a root. Each turn ends in a
    stored table, which cuts the lineage.
    """

    def turn(pairs: DataFrame) -> DataFrame:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).withColumn("m", F.least("n", "m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.where("a > b").distinct()
        least = down.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = down.join(least, F.col("a") == F.col("n"))
        return smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(
            least.select("n", "m")
        ).distinct()

    def mark(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    pairs = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = mark(pairs)
    while before[0]:
        pairs = store(turn(pairs).toDF("a", "b"), "links")
        now = mark(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """Key, fingerprint and component_id (the least key of the group) of every document.

    Texts without words have fingerprint 0 and are linked like any other. Repeated rows
    stay, each with its group; a null key is left out of the least key.
    """
    marked = store(add_fingerprints(documents.select(key, text), text, shingle).select(key, "fingerprint"), "fingerprints")
    # copies share a fingerprint, so from here on each counts once
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = components(links(distinct.select("fingerprint"), bits))
    known = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = known.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = known.select("fingerprint", "root").join(groups, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates: that with the least key, and of several with this key the first.

    Repeated rows are near duplicates as well, and rows that only share their key are not.
    Rows with a null key are kept, as nothing tells which of them to drop.
    """
    # stored, so that the numbers stay the same whenever the rows are read
    rows = store(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    known = rows.where(F.col(key).isNotNull()).select(F.struct(F.col(key).alias("key"), F.col("_row").alias("row")).alias("_id"), text)
    found = near_duplicates(known, "_id", text, shingle, bits)
    copies = store(found.where(F.col("_id") != F.col("component_id")).select(F.col("_id.row").alias("_copy")), "near-duplicates")
    return join_small(rows, copies, F.col("_row") == F.col("_copy")).where("_copy is null").drop("_copy", "_row")


def group_report(documents: DataFrame) -> DataFrame:
    """Group and hexadecimal fingerprint of every document."""
    found = near_duplicates(documents)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
