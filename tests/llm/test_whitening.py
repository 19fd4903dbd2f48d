"""Whitened embeddings agree with an eigendecomposition of the whole covariance matrix."""

from __future__ import annotations

import numpy as np

from clickrank.llm import whitening

COLUMNS = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def by_hand(x, components):
    """Deviation, whitened values and shares of variance from the covariance matrix of the distinct rows."""
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    apart = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    order = np.argsort(-values)[:components]
    white = (n * x - sums) / n @ vectors[:, order] / np.sqrt(values[order])
    return n, [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x], white, values[order] / values.sum()


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    mix = rng.standard_normal((24, 24)) * np.exp(-np.arange(24) / 8)
    data = rng.standard_normal((700, 24)) @ mix.T
    data[600:] = data[5]  # one vector many times
    odd = [(-1, None), (-2, [None] * 24), (-3, [float("nan")] * 24), (-4, [float("inf")] + [0.0] * 23), (-5, [1.0]), (-6, [])]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(data)] + odd + [(3, [float(c) for c in data[3]])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n int").repartition(4)
    got = whitening.whitened_embeddings(spark, frame, 10).toPandas()
    assert list(got.columns) == ["vec_id", *COLUMNS] and len(got) == 701 * 10 and got.vec_id.min() == 0
    n, deviation, white, explained = by_hand(np.floor(data * 64).astype(np.int64) + 1_000_000, 10)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    got = got.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert got.deviation.tolist() == np.repeat(deviation, 10).tolist()
    found = got.whitened.to_numpy().reshape(700, 10)
    assert np.allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-8)
    assert np.allclose(got.explained.to_numpy().reshape(700, 10), explained, rtol=1e-10)


def test_equal_variances_and_missing_directions(spark):
    # Every corner of a cube, and a fourth entry that never varies.
    corners = [[float(a), float(b), float(c), 7.0] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    frame = spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<float>")
    got = whitening.whitened_embeddings(spark, frame).toPandas()
    assert set(got.component) == {1, 2, 3} and np.allclose(got.explained, 1 / 3) and got.identity_error.max() < 1e-12
    assert np.allclose(got.groupby("vec_id").whitened.apply(lambda w: (w**2).sum()), 3)


def test_nothing_to_whiten(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id int, embedding array<double>")
    for some in (frame, frame.filter("vec_id = 3"), frame.limit(0)):
        got = whitening.whitened_embeddings(spark, some)
        assert got.columns == ["vec_id", *COLUMNS] and got.collect() == []
