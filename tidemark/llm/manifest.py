"""Prove which rows a dataset holds, and find those that have changed.

Every row has a digest, its leaf. The rows of one source form a hash tree in which up to
three neighbours become their common digest, level by level; the sources' roots form
another such tree. A row's proof are the digests beside its path: with them, its leaf leads
to the root again, unless the row has changed.

Each tree is cut into partitions of equally many leaves, which hash their own part. For
what lies above, they don't pass digests up to one place and proofs down again. In each
round, groups of three aligned partitions swap the digests that they have reached, and
each hashes their common parent for itself. So every partition arrives at the root with
its whole proof, and a round is one shuffle of a digest for each partition.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, store

#: Neighbours that share a parent.
FANOUT = 3
#: Levels that a partition hashes by itself; it has three to this power leaves.
LEVELS = 7


def digest(text: str) -> str:
    """SHA-256 in lower-case hexadecimal."""
    return sha256(text.encode()).hexdigest()


def leaf(columns: list[Column]) -> Column:
    """Digest of a row: every value with its length in bytes, so that no two rows read alike; null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def levels(leaves: list[str], height: int) -> list[list[str]]:
    """The leaves and the ``height`` levels above them."""
    found = [leaves]
    for _ in range(height):
        below = found[-1]
        found.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def height(size: int) -> int:
    """Levels above ``size`` leaves."""
    n = 0
    while size > 1:
        size, n = -(-size // FANOUT), n + 1
    return n


def number_rows(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add place, from 0 by ``order`` within each ``tree``, and size, the rows of the tree.

    Rows are dealt by ranges of tree and order, so a large tree takes many tasks; only
    the number of its rows in each range is added up.
    """
    inner = F.shiftleft(F.lit(1).cast("long"), 33)
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    sorted_rows = store(sorted_rows.withColumn("_id", F.monotonically_increasing_id()), "sorted")
    sorted_rows = sorted_rows.withColumn("_range", F.floor(F.col("_id") / inner))
    ranges = sorted_rows.groupBy(F.col(tree).alias("_tree"), F.col("_range").alias("_of")).agg(F.count("*").alias("n"), F.min("_id").alias("_first"))
    before = F.sum("n").over(W.partitionBy("_tree").orderBy("_of")) - F.col("n")
    ranges = ranges.select("_tree", "_of", "_first", before.alias("_before"), F.sum("n").over(W.partitionBy("_tree")).alias("size"))
    placed = sorted_rows.join(ranges, (F.col(tree) == F.col("_tree")) & (F.col("_range") == F.col("_of")))
    return placed.withColumn("place", F.col("_before") + F.col("_id") - F.col("_first")).drop("_id", "_range", "_tree", "_of", "_first", "_before")


def exchange(parts: DataFrame) -> DataFrame:
    """Turn the node of every part into its tree's root, and add proof: what stands before and after it on each level.

    ``parts``: tree, place (from 0), size (parts of the tree) and node. In round r, the
    parts whose places differ only in digit r to the base of three swap their nodes.
    The last subtree of a tree may have fewer parts than its neighbours. Its parts take
    turns to answer for those that it lacks.
    """
    most = parts.agg(F.max("size")).first()[0] or 0
    kind = "array<struct<before: string, after: string>>"
    parts = parts.withColumn("proof", F.array().cast(kind))
    for r in range(height(most)):
        step = FANOUT**r
        inner = F.col("place") % step
        held = F.least(F.lit(step).cast("long"), F.col("size") - F.col("place") + inner)
        member = F.floor(F.col("place") / step) % FANOUT
        answers = F.when(member > 0, F.sequence(inner, F.lit(step - 1).cast("long"), held)).otherwise(F.array(inner))
        dealt = parts.withColumns({"_member": member, "_run": F.floor(F.col("place") / (FANOUT * step)), "_inner": inner})
        dealt = dealt.withColumn("_to", F.explode(answers))
        group = W.partitionBy("tree", "_run", "_to")
        dealt = dealt.withColumn("_nodes", F.array_sort(F.collect_list(F.struct("_member", "node")).over(group))).where("_to = _inner")
        nodes = lambda test: F.array_join(F.transform(F.filter("_nodes", test), lambda n: n["node"]), "")
        beside = F.struct(
            nodes(lambda n: n["_member"] < F.col("_member")).alias("before"), nodes(lambda n: n["_member"] > F.col("_member")).alias("after")
        )
        growing = F.col("size") > step
        parts = dealt.select(
            "tree",
            "place",
            "size",
            F.when(growing, F.sha2(nodes(lambda n: F.lit(True)).cast("binary"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(growing, F.concat("proof", F.array(beside))).otherwise(F.col("proof")).alias("proof"),
        )
    return parts


def _fold(node: str, proof: list[dict]) -> str:
    for beside in proof:
        node = digest(beside["before"] + node + beside["after"])
    return node


def _prove(batch: pa.RecordBatch, depth: int):
    """For every row of each part: digest of its proof, and the root that its received leaf leads to."""
    for leaves, received, size, proof in zip(*(batch.column(n).to_pylist() for n in ("leaves", "received", "size", "proof"))):
        tree = levels(leaves, min(depth, height(size)))
        above = "".join(p["before"] + p["after"] for p in proof)
        roots: dict[str, str] = {}  # unchanged rows all lead to the same node
        for i, node in enumerate(received):
            beside = []
            for level in tree[:-1]:
                first = i - i % FANOUT
                before, after = "".join(level[first:i]), "".join(level[i + 1 : first + FANOUT])
                node = digest(before + node + after)
                beside.append(before + after)
                i //= FANOUT
            if node not in roots:
                roots[node] = _fold(node, proof)
            yield digest("".join(beside) + above), roots[node]


def verify(
    documents: DataFrame, columns: list[str], received: dict[str, str], key: str = "doc_id", source: str = "source", depth: int = LEVELS
) -> DataFrame:
    """Build the manifest of ``documents`` and check the rows as received against it.

    ``columns`` are what a leaf covers. ``received`` names, for columns that may have
    changed, the column with the value to check. ``depth``: levels hashed within a
    partition, which don't alter the result. Columns: key, source, leaf, subroot (of
    the source), root, proof_sha256 (of the digests beside the row's path, upwards and
    from left to right), folded_root (where the received row leads to) and verified.

    Nulls are values: rows without a source form a tree of their own, which comes first.
    Repeated rows are leaves of their own, next to each other; of rows that share a key,
    the lesser digest comes first. An empty table gives an empty result.
    """
    span = FANOUT**depth
    original = leaf([F.col(f"`{c}`") for c in columns])
    same = F.lit(True)
    for c, other in received.items():
        same = same & F.col(f"`{c}`").eqNullSafe(F.col(f"`{other}`"))
    changed = F.when(~same, leaf([F.col(f"`{received.get(c, c)}`") for c in columns]))
    # an empty byte string for null, so that it equals itself and comes first
    tree = F.coalesce(F.concat(F.lit(b"\x01"), F.col(f"`{source}`").cast("string").cast("binary")), F.lit(b""))
    rows = documents.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), original.alias("leaf"), changed.alias("changed"))
    rows = number_rows(rows, "tree", ["key", "leaf", "changed"])
    row = F.struct("place", "key", "source", "leaf", F.coalesce("changed", "leaf").alias("received"))
    parts = rows.groupBy("tree", F.floor(F.col("place") / span).alias("part")).agg(F.array_sort(F.collect_list(row)).alias("rows"), F.first("size").alias("size"))
    parts = parts.select("tree", "part", "size", "rows", F.col("rows.leaf").alias("leaves"), F.col("rows.received").alias("received"))

    def start():
        return lambda batch: [[levels(x, min(depth, height(n)))[-1][0] for x, n in zip(batch.column("leaves").to_pylist(), batch.column("size").to_pylist())]]

    parts = store(map_batches(parts, {"node": "string"}, start), "parts")
    of_parts = exchange(parts.select("tree", F.col("part").alias("place"), F.ceil(F.col("size") / span).alias("size"), "node"))
    of_parts = store(of_parts, "proofs")
    trees = number_rows(of_parts.where("place = 0").select(F.lit(0).alias("all"), F.col("tree").alias("of"), F.col("node").alias("subroot")), "all", ["of"])
    tops = exchange(trees.select(F.col("all").alias("tree"), "place", "size", F.col("subroot").alias("node")))
    tops = trees.join(tops.select("place", F.col("node").alias("root"), F.col("proof").alias("top")), "place").select("of", "subroot", "root", "top")
    proofs = of_parts.join(tops, F.col("tree") == F.col("of")).select(
        F.col("tree").alias("_tree"), F.col("place").alias("_part"), "subroot", "root", F.concat("proof", "top").alias("proof")
    )
    proven = parts.join(proofs, (F.col("tree") == F.col("_tree")) & (F.col("part") == F.col("_part")))

    def prove():
        def compute(batch):
            made = iter(_prove(batch, depth))
            return [[[dict(zip(("proof_sha256", "folded_root"), next(made))) for _ in x] for x in batch.column("leaves").to_pylist()]]

        return compute

    kind = "array<struct<proof_sha256: string, folded_root: string>>"
    proven = map_batches(proven.select("rows", "leaves", "received", "size", "proof", "subroot", "root"), {"made": kind}, prove, ["leaves", "received", "size", "proof"])
    proven = proven.select("subroot", "root", F.explode(F.arrays_zip("rows", "made")).alias("r"))
    return proven.select(
        F.col("r.rows.key").alias(key),
        F.col("r.rows.source").alias(source),
        F.col("r.rows.leaf").alias("leaf"),
        "subroot",
        "root",
        F.col("r.made.proof_sha256").alias("proof_sha256"),
        F.col("r.made.folded_root").alias("folded_root"),
        (F.col("r.made.folded_root") == F.col("root")).alias("verified"),
    )
