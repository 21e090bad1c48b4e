"""Whitened vectors against a plain covariance of small made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from hardfit.llm.whitening import covariance, pair_squares, whiten


def spread(points):
    """The covariance matrix in exact fractions, from products of centred values."""
    n, means = len(points), [Fraction(sum(c), len(points)) for c in zip(*points)]
    return np.array([[float(sum((p[i] - means[i]) * (p[j] - means[j]) for p in points) / n) for j in range(len(means))]
                     for i in range(len(means))])


@pytest.mark.parametrize("size", [10, 10**9, 10**12])
def test_covariance_from_squares_is_exact(size):
    points = np.random.default_rng(size).integers(-size, size, (40, 5))
    points[:, 3] = points[:, 1]
    got = covariance([int(x) for x in pair_squares(points)], [int(x) for x in points.sum(0)], 40)
    assert np.allclose(got, spread(points.tolist()), rtol=1e-15, atol=0)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 200).astype(int) + 100_000
    points[1] = points[0]
    rows = [(k % 299, p.tolist(), 1) for k, p in enumerate(points)]
    odd = [(400, None, 1), (401, [], 1), (402, [1, None, 2, 3, 4, 5], 1), (403, [1, 2], 1)]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id long, vector array<int>, n int").repartition(5), 4).toPandas()
    assert len(found) == 1200 and set(found.n) == {300} and found.identity_error.max() < 1e-9
    values, axes = np.linalg.eigh(spread(points.tolist()))
    for k in range(4):
        part = found[(found.component == k + 1) & (found.vec_id > 0)].sort_values("vec_id").whitened
        want = (points - points.mean(0))[1:299] @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(part - want).max(), np.abs(part + want).max()) < 1e-9
        assert np.allclose(found[found.component == k + 1].explained, values[-1 - k] / values.sum())
    total = points.sum(0)
    far = {k % 299: sum((300 * int(x) - int(s)) ** 2 for x, s in zip(p, total)) for k, p in enumerate(points) if k % 299}
    assert {i: int(d) for i, d in zip(found.vec_id, found.deviation) if i} == far


def test_vectors_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    one = whiten(spark.createDataFrame([(None, [3, 4])], schema)).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened, r.explained) for r in one] == [(None, 1, 0, None, 0.0)] * 2
    line = whiten(spark.createDataFrame([(k, [k, 2 * k, 7]) for k in range(5)], schema)).filter("whitened is not null")
    assert {r.component for r in line.collect()} == {1}
