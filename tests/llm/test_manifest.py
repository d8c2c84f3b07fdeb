"""The dataset manifest against a tree that plain Python builds."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tidemark.llm import manifest

COLUMNS = ["id", "site", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    sites = {}
    for i, site, text, now in rows:
        sites.setdefault(site, []).append((i is not None, i or 0, leaf(i, site, text), leaf(i, site, now)))
    order = sorted(sites, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([r[2] for r in sorted(sites[s])]) for s in order}
    top = climb([trees[s][-1][0] for s in order])
    for n, site in enumerate(order):
        for place, (known, i, original, node) in enumerate(sorted(sites[site])):
            proof = ""
            for tree, at in ((trees[site], place), (top, n)):
                for level in tree[:-1]:
                    first = at - at % 3
                    before, after = "".join(level[first:at]), "".join(level[at + 1 : first + 3])
                    proof, node, at = proof + before + after, digest(before + node + after), at // 3
            yield i if known else None, site, original, trees[site][-1][0], top[-1][0], digest(proof), node, node == top[-1][0]


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_manifest_matches_plain_trees(spark, depth):
    sizes = {None: 2, "": 1, "a": 28, "é": 9, "b": 10, "hot": 95}
    rows = [(i, s, f"text {i} é", f"text {i} é" if i % 5 else "changed") for s, n in sizes.items() for i in range(n)]
    rows += [rows[40], (None, "a", None, None), (7, "a", None, ""), (200, "b", "x" * 100_000, None)]
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], "id long, site string, text string, now string, leaf string, tree string, PLACE int")
    got = [tuple(r) for r in manifest.verify(table, COLUMNS, {"text": "now"}, "id", "site", depth).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "id long, site string, text string")
    assert manifest.verify(table, COLUMNS, {}, "id", "site").count() == 0
