"""Polynomials, roots and whitened values against plain computations, and odd vectors."""

import math
from fractions import Fraction

import numpy as np
import pytest

from outletlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _determinant(matrix):
    """By elimination with exact fractions."""
    rows, out = [[Fraction(int(v)) for v in row] for row in matrix], Fraction(1)
    for i in range(len(rows)):
        at = next((k for k in range(i, len(rows)) if rows[k][i]), None)
        if at is None:
            return 0
        if at != i:
            rows[i], rows[at], out = rows[at], rows[i], -out
        out *= rows[i][i]
        for k in range(i + 1, len(rows)):
            factor = rows[k][i] / rows[i][i]
            rows[k] = [a - factor * b for a, b in zip(rows[k], rows[i], strict=True)]
    return out


@pytest.mark.parametrize("size", [1, 2, 3, 9])
def test_characteristic_polynomial(spark, size):
    points = np.random.default_rng(size).integers(-9**8, 9**8, (size, size)).astype(object)
    points[:, size // 2] = 0 if size > 2 else points[:, size // 2]  # a direction without variance
    matrix = points.T @ points
    found = whitening.characteristic_polynomial(spark, matrix)
    for x in range(size + 1):
        assert sum(c * x**i for i, c in enumerate(found)) == _determinant(x * np.eye(size, dtype=int).astype(object) - matrix)


def test_roots():
    polynomial = [1]
    for root in (0, 3, 3, 3, 10**20, 10**20 + 1, 7):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    assert whitening.greatest_roots(polynomial, 6, 10**21) == [10**20 + 1, 10**20, 7, 3, 3, 3]


def test_whitened_values(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist(), "clash") for i in range(300)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 700 * 16 and set(found.n) == {400} and found.identity_error.max() < 1e-12
    deviation = ((400 * x - x.sum(0)) ** 2).sum(1)
    for k in range(1, 17):
        own = found[found.component == k].set_index("vec_id")
        want = (x - x.mean(0)) @ axes[:, -k] / math.sqrt(values[-k])
        got = own.whitened[range(400)].to_numpy()
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-9
        assert own.explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)
        assert (own.deviation[range(400)].to_numpy() == deviation).all()
        assert np.abs(own.whitened[range(1000, 1300)] - got[7]).max() < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 0.0]), (6, [1.0]), (None, [0.0, 1e6]), (8, [0.0, 0.0]), (8, [0.0, 0.0])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = whitening.whiten(docs).collect()
    assert [(r.vec_id, r.component, r.n, round(abs(r.whitened), 9), r.explained) for r in found] == [(None, 1, 2, 1, 1), (8, 1, 2, 1, 1), (8, 1, 2, 1, 1)]
    assert {r.deviation for r in found} == {64_000_000**2}
    assert whitening.whiten(docs.filter("vec_id = 8")).count() == 0
    assert whitening.whiten(docs.limit(0)).count() == 0
