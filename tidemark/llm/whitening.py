"""Whiten embeddings: turn them onto their principal components, each with deviation one.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X.
Each step multiplies X with a direction v and what comes out, u, with X transposed. A u
has an entry for each vector, so it is never gathered: every task computes its own rows
of it and sends back only their product. As each u is X times a short vector, which the
driver keeps, both sides are held orthogonal to all earlier steps. The singular values of
the small bidiagonal matrix are the deviations, and its singular vectors mix the
directions into the components.

Vectors are put on a grid of whole numbers first, so that counts and sums are exact and
don't depend on the order of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, store

#: Steps of the grid for each unit.
GRID = 64
#: Added to every entry.
SHIFT = 1_000_000
#: Components with a smaller share of the largest deviation are rounding errors.
LEAST_DEVIATION = 1e-9
#: The first components have converged once this share of the largest deviation is left over.
CONVERGED = 1e-15


@dataclass
class Whitening:
    """What whitening needs to know of the fitted vectors."""

    count: int
    sums: list[int]
    components: np.ndarray  # one in each column
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(embeddings: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` has only finite entries, with column _x: the entries as whole numbers."""
    usable = f"`{vector}` is not null and forall(`{vector}`, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    return embeddings.where(usable).withColumn("_x", F.expr(f"transform(`{vector}`, c -> floor({GRID} * double(c)) + {SHIFT})"))


def pack_blocks(vectors: DataFrame) -> DataFrame:
    """Distinct vectors of column _x as matrices in few bytes: columns kind (of the numbers) and block."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False) - SHIFT
                kind = np.result_type(*map(np.min_scalar_type, (values.min(), values.max(), -1))) if len(values) else np.dtype("i1")
                yield pa.RecordBatch.from_arrays([pa.array([kind.str]), pa.array([values.astype(kind).tobytes()], "binary")], names=["kind", "block"])

    return vectors.select("_x").distinct().mapInArrow(run, "kind string, block binary")


def add_up(blocks: DataFrame, size: int, compute, kind: str = "double") -> np.ndarray:
    """Sum over all blocks of the array that ``compute`` makes of each matrix with ``size`` columns."""

    def run(batches):
        total = 0
        for batch in batches:
            for number, block in zip(*(c.to_pylist() for c in batch.columns)):
                total = total + compute(np.frombuffer(block, number).reshape(-1, size)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = blocks.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(parts, key=lambda r: r["place"])])


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` that no vector of ``basis`` has; taken out twice for full precision."""
    if basis:
        known = np.array(basis)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
    return vector


def bidiagonalise(product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and values of a matrix X, largest first; at least the first ``wanted`` are exact.

    ``product(w)`` returns the squared length of u = Xw, and u times X.
    """
    random = np.random.default_rng(11)
    right: list[np.ndarray] = []  # the directions v
    left: list[np.ndarray] = []  # short vectors w, with u = Xw
    back: list[np.ndarray] = []  # u times X
    diagonal, above = [], []
    scale, follows = 0.0, None
    while len(right) < size:
        if follows is None:  # at the beginning, and where the directions so far are closed in themselves
            follows = _orthogonal(random.standard_normal(size), right)
            follows = _orthogonal(follows / np.linalg.norm(follows), right)
        v = follows / np.linalg.norm(follows)
        right.append(v)
        # X v without its parts along all earlier u: those are known before X is read
        w = v - sum((z @ v) * u for z, u in zip(back, left))
        squared, z = product(w)
        for earlier, u in zip(back, left):  # what rounding has left of them
            part = u @ z
            w, z, squared = w - part * u, z - part * earlier, squared - part**2
        length = float(np.sqrt(max(squared, 0.0)))
        scale = max(scale, length)
        if length <= LEAST_DEVIATION * scale or not length:
            w, z, length = np.zeros(size), np.zeros(size), 0.0
        else:
            w, z = w / length, z / length
        left.append(w)
        back.append(z)
        diagonal.append(length)
        rest = _orthogonal(z, right)
        beta = float(np.linalg.norm(rest))
        follows = rest if beta > CONVERGED * scale else None
        above.append(beta if follows is not None else 0.0)
        if len(right) > wanted and follows is not None:
            far, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
            if (np.abs(far[-1, :wanted]) * beta <= CONVERGED * values[0]).all():
                break
    if not right:
        return np.zeros((size, 0)), np.zeros(0)
    _, values, mix = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return np.array(right).T @ mix.T, values


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn the whitening from the distinct vectors of column _x, all of the same length."""
    blocks = store(pack_blocks(vectors), "vectors")
    first = vectors.select(F.size("_x")).first()
    size = first[0] if first else 0
    if not size:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.int64)
        return np.concatenate([[len(rows)], rows.sum(0), (rows * rows).sum(0)])

    n, *sums = map(int, add_up(blocks, size, moments, "long"))
    sums, squares = sums[:size], sums[size:]
    mean = np.array([s / n for s in sums])
    total = sum(n * q - s * s for s, q in zip(sums, squares)) / n**2

    def product(w: np.ndarray):
        def compute(rows: np.ndarray) -> np.ndarray:
            rows = rows - mean
            u = rows @ w
            return np.r_[u @ u, u @ rows]

        squared, *z = add_up(blocks, size, compute)
        return squared, np.array(z)

    if not total:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0), 0.0)
    found, values = bidiagonalise(product, size, min(components, size))
    kept = (values > LEAST_DEVIATION * values[0])[:components].sum()
    found, deviations = found[:, :kept], values[:kept] / np.sqrt(n)

    def spread(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ found / deviations
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    made = add_up(blocks, size, spread) / n
    covariance = made[kept:].reshape(kept, kept) - np.outer(made[:kept], made[:kept])
    return Whitening(n, sums, found, deviations, deviations**2 / total, float(np.abs(covariance - np.eye(kept)).max()))


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 16) -> tuple[DataFrame, Whitening]:
    """The usable rows of ``embeddings`` with whitened, an array of up to ``components`` numbers, and deviation; and the fit.

    deviation is the exact sum of squares of count * x - sums over a vector's whole
    numbers x, or null if that is beyond 64 bits. Left out are vectors that are null or
    have entries that are null or not finite, and those of another length than most
    (of equally frequent lengths, the largest counts). Equal vectors count once in the
    fit. Components without any deviation are left out, so equal vectors, a single one
    or an empty table have none. Columns of these names are replaced.
    """
    usable = on_grid(embeddings, vector)
    lengths = usable.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("_x") == (lengths["length"] if lengths else 0))
    model = fit(usable, components)
    n, sums = model.count, model.sums

    def start():
        mean, limit = np.array([s / n for s in sums]), 2**63

        def compute(batch):
            column = batch.column("_x")
            rows = (column.flatten().to_numpy(zero_copy_only=False) - SHIFT).reshape(len(column), -1)
            white = (rows - mean) @ model.components / model.deviations
            most = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums), default=0)
            rows = rows.astype(np.int64 if len(sums) * most**2 < limit else object)
            exact = ((n * rows - np.array(sums, rows.dtype)) ** 2).sum(1).tolist()
            return white.tolist(), [d if d < limit else None for d in exact]

        return compute

    return map_batches(usable, {"whitened": "array<double>", "deviation": "long"}, start, ["_x"]), model


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """One row for every usable vector and component."""
    white, model = whiten(embeddings.select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
