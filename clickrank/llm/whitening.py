"""Whiten embeddings: principal components with unit variance, by Golub-Kahan-Lanczos bidiagonalisation.

The vectors are the rows of a matrix X, which stays on the executors.  A step
multiplies it by one small vector and the result by its transpose, both in one
pass over the rows.  The left vectors of the bidiagonal form are products of X
with small vectors, which stand for them here, so their inner products come
from small vectors too, and both sides are kept orthogonal to all steps before.
The singular vectors of the small bidiagonal matrix then give the components.

Vectors are put on a grid of whole numbers first.  Equal ones count once, and
sums over them are exact, whatever the order in which Spark adds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.session import work_path


@dataclass
class Whitening:
    """``components`` has one unit column per component; ``variances`` are theirs, by falling size."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """Every entry as a whole number of ``steps`` to one, plus ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + shift)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector holds finite numbers only and is as long as most are (of equally common lengths, the longest)."""
    number = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c.cast("double"))
    whole = vectors.filter(F.forall(column, number) & (F.size(column) > 0))
    length = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size(column) == (length["length"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum_over(rows: DataFrame, of_some: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``of_some`` over all blocks of rows; every task sends one small array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of_some(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["part"])

    parts = rows.mapInArrow(run, f"part array<{kind}>").toArrow()["part"]
    return _matrix(parts.combine_chunks()).sum(axis=0) if len(parts) else None


def _bidiagonal(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, tolerance: float = 1e-15) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors as columns; ``multiply(p)`` gives XᵀXp."""
    draw = np.random.default_rng(0)
    right, left, left_back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    b = np.zeros((size, size))
    start, beta = draw.standard_normal(size), 0.0
    v = start / np.linalg.norm(start)
    while True:
        j = right.shape[1]
        right = np.column_stack([right, v])
        p = v - beta * left[:, -1] if j else v
        z = multiply(p)
        for _ in range(2):  # twice is enough to make the new left vector orthogonal to all before
            along = left.T @ z
            p, z = p - left @ along, z - left_back @ along
        alpha = np.sqrt(max(0.0, p @ z))
        largest = max(alpha, np.abs(b).max())
        alpha = alpha if alpha > 1e-12 * largest else 0.0
        b[j, j] = alpha
        left = np.column_stack([left, p / alpha if alpha else 0 * p])
        left_back = np.column_stack([left_back, z / alpha if alpha else 0 * z])
        rest = left_back[:, -1] - alpha * v
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        beta = float(np.linalg.norm(rest))
        u, values, vt = np.linalg.svd(b[: j + 1, : j + 1])
        if j + 1 == size or (j + 1 > wanted and 0 < beta * np.abs(u[-1, :wanted]).max() <= tolerance * values[0]):
            return values[:wanted], right @ vt[:wanted].T
        if beta <= 1e-12 * largest:  # all that the start leads to is found: go on elsewhere
            rest, beta = draw.standard_normal(size), 0.0
            for _ in range(2):
                rest = rest - right @ (right.T @ rest)
        v = rest / np.linalg.norm(rest)
        b[j, j + 1] = beta


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the distinct whole-number vectors in the only column of ``vectors``; None if there are none.

    Directions in which the vectors do not vary give no component.
    """
    path = work_path(spark, "distinct-vectors")
    vectors.distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    found = _sum_over(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if found is None:
        return None
    sums, n = found[:-1], int(found[-1])
    centred = lambda x: (n * x - sums) / n

    def product(p: np.ndarray) -> np.ndarray:
        def of_some(x: np.ndarray) -> np.ndarray:
            y = centred(x)
            return y.T @ (y @ p)

        return _sum_over(rows, of_some, "double")

    total = _sum_over(rows, lambda x: np.array([np.square(centred(x)).sum()]), "double")[0] / n
    values, directions = _bidiagonal(product, len(sums), min(components, len(sums)))
    varies = values > 1e-9 * max(values[0], 1e-300)
    variances, directions = np.square(values[varies]) / n, directions[:, varies]
    scaled = directions / np.sqrt(variances)

    def squares(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled
        return (y.T @ y).ravel()

    k = len(variances)
    covariance = _sum_over(rows, squares, "double").reshape(k, k) / n if k else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(k)).max(initial=0))
    return Whitening(n, sums, directions, variances, float(total), error)


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "x") -> DataFrame:
    """One row per vector and component: ``key``, ``component`` from 1, ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``.

    ``deviation`` is the exact sum of (n * x - sum of x) squared over all dimensions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            if not len(batch) or not k:
                continue
            apart = model.n * _matrix(batch.column(1)) - model.sums
            white = apart / model.n @ (model.components / np.sqrt(model.variances))
            row = np.repeat(np.arange(len(batch)), k)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(row), model.n)),
                    pa.array(np.square(apart).sum(axis=1)[row]),
                    pa.array(white.ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, len(batch))),
                    pa.array(np.full(len(row), model.identity_error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, {_WHITE}"
    return vectors.select(key, column).mapInArrow(run, schema)


_WHITE = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(
    spark: SparkSession, embeddings: DataFrame, components: int = 16, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """All usable ``embeddings`` on up to ``components`` whitened components; see :func:`whiten`.

    Rows with a null vector, or with a null or non-finite entry, are left out,
    and so are vectors of an unusual length.  Repeated rows come back as often
    as they came in, but equal vectors weigh once in the fit.  Without two
    different vectors there is nothing to whiten, and no row comes back.
    """
    placed = usable(embeddings, column).select(key, on_grid(F.col(column)).alias("x"))
    model = fit_whitening(spark, placed.select("x"), components)
    if model is None:
        return placed.select(key).limit(0).selectExpr(f"`{key}`", *(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in _WHITE.split(", ")))
    return whiten(placed, model, key)
