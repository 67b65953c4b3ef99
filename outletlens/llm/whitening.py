"""Whitened embeddings: projections on the principal components, scaled to variance one.

Numbers are first put on a grid, ``floor(64 * c) + 1_000_000``, so that the scatter matrix is one of integers and
exact however the rows are split. Its eigenvalues come from its characteristic polynomial:

1. The polynomial is computed modulo as many 31-bit primes as its coefficients need, by reduction to Hessenberg
   form. Primes are independent, so tasks share them. Chinese remaindering gives the exact integers.
2. All roots are real, so the sign changes of the polynomial shifted by ``t`` count the roots above ``t`` exactly.
   Halving intervals separates the roots and narrows them to about 80 bits.
3. Inverse iteration at each root gives its component, kept at right angles to the ones before.

The components are fitted to distinct vectors, so copies of a vector weigh as one. Vectors take no part that are null,
hold null or non-finite numbers or numbers from 2**40 on, or aren't of the most frequent length (the greater one of two).
Repeated rows and ids stay, null ids too. Directions without variance have no component: one distinct vector, or none,
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice
from math import log2, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

GRID, OFFSET = 64, 1_000_000
COMPONENTS = 16
ROOT_BITS = 80
_LIMB = 19  # products of numbers below 2**19 add up exactly in a double for the 10,000 rows of a batch
_COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def _matrix(column: pa.Array) -> np.ndarray:
    """Grid numbers without their offset, a row for each vector."""
    return column.flatten().to_numpy().reshape(len(column), -1) - OFFSET


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of products of each two columns, the first column being ones."""
    total = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 10_000):
            x = _matrix(batch.column(0).slice(start, 10_000))
            rest, parts = np.column_stack([np.ones(len(x), np.int64), x]), []
            while rest.any():
                low = (rest + (1 << _LIMB - 1) & (1 << _LIMB) - 1) - (1 << _LIMB - 1)
                parts.append(low.astype(np.float64))
                rest = rest - low >> _LIMB
            for i, a in enumerate(parts):
                for j, b in enumerate(parts):
                    total = total + ((a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j))
    if not isinstance(total, int):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], names=["i", "j", "value"])


def _summed(products: DataFrame, kind: str) -> np.ndarray:
    """The symmetric matrix of the summed values; its size depends on the vectors' length alone."""
    sums = products.groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    size = 1 + max(r.i for r in sums)
    out = np.zeros((size, size), object)
    for r in sums:
        out[r.i, r.j] = out[r.j, r.i] = int(r.value) if kind != "double" else r.value
    return out


def _primes() -> Iterator[int]:
    """Primes below 2**31, from the greatest down (the Miller-Rabin test with these bases makes no mistake there)."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all(pow(b, odd, n) == 1 or any(pow(b, odd << i, n) == n - 1 for i in range(twos)) for b in (2, 3, 5, 7))

    return (n for n in count((1 << 31) - 1, -2) if is_prime(n))


def residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, the constant one first."""
    size, each, p = len(matrix), np.arange(len(primes)), np.array(primes)[:, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    for j in range(size - 2):
        pivot = j + 1 + (h[:, j + 1 :, j] != 0).argmax(1)
        h[each, j + 1], h[each, pivot] = h[each, pivot], h[each, j + 1]
        h[each, :, j + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, j + 1]
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, j + 1, j], primes, strict=True)])
        factor = h[:, j + 2 :, j] * inverse[:, None] % p
        h[:, j + 2 :] = (h[:, j + 2 :] - factor[:, :, None] * h[:, j + 1, None] % p[:, :, None]) % p[:, :, None]
        h[:, :, j + 1] = (h[:, :, j + 1] + (h[:, :, j + 2 :] * factor[:, None] % p[:, :, None]).sum(2)) % p
    polynomials = np.zeros((len(primes), size + 1, size + 1), np.int64)  # of the leading blocks
    polynomials[:, 0, 0] = 1
    for k in range(size):
        weights, below = np.empty((len(primes), k + 1), np.int64), np.ones(len(primes), np.int64)
        for i in range(k, -1, -1):
            weights[:, i] = h[:, i, k] * below % p[:, 0]
            below = below * h[:, i, i - 1] % p[:, 0]
        taken = (weights[:, :, None] * polynomials[:, : k + 1] % p[:, :, None]).sum(1)
        polynomials[:, k + 1, 1:] = polynomials[:, k, :-1]
        polynomials[:, k + 1] = (polynomials[:, k + 1] - taken) % p
    return polynomials[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a matrix of integers without negative eigenvalues, the constant one first."""
    size = len(matrix)
    bits = 2 + size * log2(1 + int(matrix.trace()) / size)  # no coefficient is greater than (1 + mean eigenvalue) ** size
    primes = list(islice(_primes(), 1 + int(bits / 30.9)))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [primes[i] for i in batch.column(0).to_pylist()]
            for start in range(0, len(own), 16):
                some = own[start : start + 16]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(residues(matrix, some)), pa.list_(pa.int64()))], names=["prime", "rest"])

    found = spark.range(0, len(primes), 1, -(-len(primes) // 16)).mapInArrow(reduce, "prime long, rest array<long>").collect()
    modulus = prod(primes)
    shares = [(modulus // q) * pow(modulus // q, -1, q) for q, _ in found]
    sums = [sum(share * rest for share, rest in zip(shares, column, strict=True)) % modulus for column in zip(*(r.rest for r in found), strict=True)]
    return [s - modulus if 2 * s > modulus else s for s in sums]


def greatest_roots(polynomial: list[int], most: int, top: int) -> list[int]:
    """The ``most`` greatest roots, repeated ones repeated, rounded up; all are real and between 0 and ``top``."""
    def above(t: int) -> int:
        shifted = list(polynomial)
        for i in range(len(shifted) - 1):
            for j in range(len(shifted) - 2, i - 1, -1):
                shifted[j] += t * shifted[j + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    def value(t: int) -> int:
        out = 0
        for c in reversed(polynomial):
            out = out * t + c
        return out

    roots, open_parts = [], [(-1, top, len(polynomial) - 1, 0)]
    while open_parts and len(roots) < most:
        low, high, above_low, above_high = open_parts.pop()
        while high - low > 1 and above_low - above_high == 1:
            middle = (low + high) // 2
            sign = value(middle) * (-1) ** above_high  # positive between this root and the next greater one
            low, high = (low, middle) if sign >= 0 else (middle, high)
        if high - low == 1:
            roots += [high] * (above_low - above_high)
        elif above_low > above_high:
            middle = (low + high) // 2
            parts = above(middle)
            open_parts += [(low, middle, above_low, parts), (middle, high, parts, above_high)]
    return roots[:most]


def components(covariance: np.ndarray, eigenvalues: list[float]) -> np.ndarray:
    """A unit vector for each eigenvalue, as columns."""
    draw, found = np.random.default_rng(0), np.empty((len(covariance), 0))
    for eigenvalue in eigenvalues:
        shifted = covariance - np.eye(len(covariance)) * (eigenvalue + 2e-15 * eigenvalues[0])
        vector = draw.normal(size=len(covariance))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= found @ (found.T @ vector)
        found = np.column_stack([found, vector / np.linalg.norm(vector)])
    return found


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Rows of vec_id and component for ``vectors`` (vec_id, embedding), with

    ``n`` distinct vectors fitted, ``deviation`` (squared distance from their mean, times ``n`` squared, on the grid; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened fitted vectors is from the identity).
    """
    spark = vectors.sparkSession
    real = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float(1 << 40)))  # NaN is greater than all numbers
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter("size(vector) > 0").filter(real)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    nothing = spark.createDataFrame([], f"{_COLUMNS}, identity_error double")
    if length is None:
        return nothing
    rows = rows.filter(F.size("vector") == length[0]).select(F.col("vec_id").cast("long"), F.transform("vector", lambda c: F.floor(GRID * c) + OFFSET).alias("x"))
    fitted = scratch_table(rows.select("x").distinct(), "whitening_fitted")
    products = _summed(fitted.mapInArrow(_products, "i long, j long, value string"), "decimal(38,0)")
    n, sums = int(products[0, 0]), products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)  # n squared times the covariance
    spread = int(scatter.trace())
    if not spread:
        return nothing
    scale = max(0, ROOT_BITS - spread.bit_length())
    polynomial = [c << scale * (len(scatter) - i) for i, c in enumerate(characteristic_polynomial(spark, scatter))]
    roots = [root for root in greatest_roots(polynomial, most, spread << scale) if root > 1]
    eigenvalues = [root / (n * n << scale) for root in roots]
    covariance = np.array([[v / (n * n) for v in row] for row in scatter])
    mean = np.array([s / n for s in sums])
    directions = components(covariance, eigenvalues) / [sqrt(e) for e in eigenvalues]
    shares, wrapped = [root / (spread << scale) for root in roots], np.array([s % (1 << 64) for s in sums], np.uint64)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = np.triu_indices(len(roots))
        for batch in batches:
            white = (_matrix(batch.column(0)) - mean) @ directions
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array((white.T @ white)[i, j])], names=["i", "j", "value"])

    white = _summed(fitted.mapInArrow(errors, "i long, j long, value double"), "double").astype(np.float64) / n
    error = float(np.abs(white - np.eye(len(roots))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column(1)), len(roots)
            white = (x - mean) @ directions
            far = (n * (x - mean)) ** 2 @ np.ones(x.shape[1]) > 9.2e18
            away = (x.astype(np.uint64) * np.uint64(n) - wrapped).astype(np.int64)  # wraps around, like the sums
            deviation = pa.array((away * away).sum(1), mask=far)
            at = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(at), n)),
                 deviation.take(pa.array(at)), pa.array(white.ravel()), pa.array(np.tile(shares, len(x)))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(project, _COLUMNS).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
