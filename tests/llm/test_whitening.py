"""Whitened components equal those of a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from chartwise.llm.bidiagonal import leading_directions
from chartwise.llm.whitening import whiten

RANDOM = np.random.default_rng(5)
TURNED = np.linalg.qr(RANDOM.normal(size=(24, 24)))[0]


@pytest.mark.parametrize("matrix", [
    RANDOM.normal(size=(40, 40)),
    RANDOM.normal(size=(30, 30)) * np.logspace(0, -7, 30),
    np.diag([3.0, 3, 3, 2, 2, 1]),
    np.eye(12),
    TURNED @ np.diag([5.0] * 10 + [1.0] * 14) @ TURNED.T,
    TURNED @ np.diag(5 + 1e-9 * np.arange(24)) @ TURNED.T,
    np.vstack([RANDOM.normal(size=(9, 20)), np.zeros((11, 20))]),
    np.array([[-2.0]]),
])
def test_singular_directions(matrix):
    count = min(9, len(matrix))
    squares, directions = leading_directions(matrix, count)
    expected = np.linalg.svd(matrix, compute_uv=False)[:count] ** 2
    assert np.allclose(squares, expected, rtol=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(count), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ directions.T), directions.T * squares, atol=1e-12 * expected[0])


def _expected(vectors, count, scale, offset):
    grid = np.floor(np.array(vectors, float) * scale).astype(np.int64) + offset
    n, sums = len(grid), grid.sum(axis=0)
    centred = (n * grid - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(values)[::-1][:count]
    white = centred @ directions[:, order] / np.sqrt(values[order])
    deviation = [sum(int(x) ** 2 for x in row) for row in n * grid - sums]
    return n, deviation, white, values[order] / values.sum()


def test_matches_eigenvectors(spark):
    vectors = (RANDOM.normal(size=(300, 12)) * np.linspace(3, 0.5, 12) + 7).round(3).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(5)
    found = sorted(whiten(rows, 4, 1024, 100_000).collect(), key=lambda r: (r["component"], r["vec_id"]))
    n, deviation, white, explained = _expected(vectors, 4, 1024, 100_000)
    assert len(found) == 4 * n
    for k in range(4):
        part = found[k * n : (k + 1) * n]
        assert {r["component"] for r in part} == {k + 1} and {r["n"] for r in part} == {n}
        assert [r["deviation"] for r in part] == deviation
        mine = np.array([r["whitened"] for r in part])
        assert np.allclose(mine * np.sign(mine @ white[:, k]), white[:, k], atol=1e-9)
        assert part[0]["explained"] == pytest.approx(explained[k], rel=1e-10)
        assert part[0]["identity_error"] < 1e-10


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0, 0.0], [1.0, 2.0, 0.0], [3.0, 1.0, 1.0], [0.0, 5.0, 1.0], [0.0, 0.0, 0.0]]
    bad = [None, [], [1.0, None, 2.0], [nan, 1.0, 1.0], [1.0, -inf, 1.0], [1e30, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(good + bad)] + [(0, good[0], "x"), (None, good[2], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, grid string")
    found = whiten(table).collect()
    assert {r["vec_id"] for r in found} == {0, 1, 2, 3, 4, None} and len(found) == 7 * 3
    assert {r["n"] for r in found} == {7} and found[0]["identity_error"] < 1e-10
    assert whiten(table.limit(0)).count() == 0 and whiten(table.filter("embedding is null")).count() == 0
    # Equal vectors have no spread, so no component.
    assert whiten(table.filter("vec_id < 2")).count() == 0


def test_fewer_vectors_than_dimensions_and_large_deviations(spark):
    rows = [(i, [float(i * j % 7) * 3e6 for j in range(9)]) for i in range(4)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["component"] for r in found} == {1, 2, 3} and found[0]["identity_error"] < 1e-9
    assert any(r["deviation"] is None for r in found)
