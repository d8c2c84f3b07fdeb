"""Whitening against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, _X int"


def check(spark, vectors, components=16):
    vectors = [None if v is None else [None if c is None else float(c) for c in v] for v in vectors]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    white, model = whitening.whiten(table.drop("_X"), components=components)
    got = {r.vec_id: r for r in white.collect()}
    return got, model


def test_components_match_the_covariance(spark):
    random = np.random.default_rng(3)
    mixed = random.standard_normal((400, 12)) @ random.standard_normal((12, 20))  # of rank 12 before rounding
    good = [*mixed, *mixed[:50]]
    odd = [None, [None] * 20, [1.0] * 19 + [float("nan")], [float("inf")] * 20, [], [1.0]]
    got, model = check(spark, [*good, *odd], 5)
    assert sorted(got) == list(range(450))
    x = np.floor(64 * np.array(good, np.float32).astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    white = np.array([got[i].whitened for i in range(450)])
    assert model.count == n and model.identity_error < 1e-9
    assert np.abs(white * np.sign((white * expected).sum(0)) - expected).max() < 1e-9
    assert model.explained == pytest.approx(values[:-6:-1] / values.sum(), rel=1e-9)
    assert [got[i].deviation for i in range(450)] == ((n * x - sums) ** 2).sum(1).tolist()


def test_equal_deviations_and_missing_directions(spark):
    corners = [[a, b, c, 5, 5] for a in (0, 1) for b in (0, 1) for c in (0, 1)]  # three equal ones, and two of none
    got, model = check(spark, corners)
    white = np.array([got[i].whitened for i in range(8)])
    assert white.shape == (8, 3) and np.abs(white.T @ white / 8 - np.eye(3)).max() < 1e-9
    assert model.explained == pytest.approx([1 / 3] * 3)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_too_few_vectors_have_no_components(spark, vectors):
    got, _ = check(spark, vectors)
    assert all(r.whitened == [] and r.deviation == 0 for r in got.values()) and len(got) == sum(v is not None for v in vectors)
    table = spark.createDataFrame([(1, v) for v in vectors], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(table).count() == 0
