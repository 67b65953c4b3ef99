"""Approximate search for the largest inner products with an inverted multi-index.

Each vector is cut in two halves and each half is given to the nearest of ``k`` centroids, so that ``k`` squared
cells hold all vectors. A query visits cells in the order of its summed distance to both centroids, found with a
heap, until they hold enough different vectors, and ranks these by their exact inner product. One more coordinate,
which makes all indexed vectors equally long, turns the largest inner product into the smallest distance.

How many vectors are enough depends on the table: few where vectors form clusters, up to half of them where they
don't. Some of the queries, searched in full over a sample, tell how far to go to find ``FOUND`` of the nearest.

Centroids come from at most ``SAMPLE`` vectors; every vector is indexed. Cells are searched in blocks, of vectors
and of queries: small cells share a block and full cells have several, so no task depends on how many vectors fall
into one cell. Vectors that are null, zero, or hold null or non-finite numbers take no part. Of rows with equal ids
the smallest vector counts. Equal scores go to the smaller id. Without vectors there are no results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

SAMPLE = 20_000
CELL_ROWS = 40  # vectors that a cell holds on average
MOST_CENTROIDS = 256
FOUND = 0.95  # share of the nearest vectors that the visited cells should hold
TRIALS = 400  # queries that tell how many vectors to search
_BLOCK = 4000
_LEAST_BLOCKS = 16  # small tables are cut finer, for several tasks


def _matrix(column: pa.Array) -> np.ndarray:
    rows = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def _centroids(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """K-means from distinct points; a centroid left without points stays."""
    distinct = np.unique(points, axis=0)
    draw = np.random.default_rng(0)
    centers = distinct[draw.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = _distances(points, centers).argmin(1)
        counts, sums = np.bincount(nearest, minlength=len(centers)), np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


class MultiIndex:
    """Two codebooks, the number of different vectors in each cell, and the blocks that hold its rows."""

    def __init__(self, sample: np.ndarray, longest: float, rows: int):
        self.longest, self.half = longest, max(1, sample.shape[1] // 2)
        k = int(np.clip(round((rows / CELL_ROWS) ** 0.5), 1, MOST_CENTROIDS))
        self.books = [_centroids(part, k) for part in self.halves(sample)]
        self.counts = np.zeros((len(self.books[0]), len(self.books[1])), np.int64)
        self.first = self.last = np.zeros(self.counts.size, np.int64)

    def fill(self, cells: np.ndarray, different: np.ndarray, rows: np.ndarray) -> None:
        """Take the numbers of different vectors and of rows by cell, and deal the rows out to blocks."""
        self.counts.flat[cells] = different
        held = np.zeros(self.counts.size, np.int64)
        held[cells] = rows
        size, ends = min(_BLOCK, -(-int(held.sum()) // _LEAST_BLOCKS)), np.cumsum(held)
        self.first, self.last = (ends - held) // size, np.maximum(ends - 1, 0) // size

    def enough(self, queries: np.ndarray, sample: np.ndarray, k: int) -> int:
        """How many different vectors to visit for ``FOUND`` of the ``k`` nearest.

        The best of the sample stand for the best of all vectors, as many as fall to its share (one at least, which
        errs towards more). ``sample`` has no vector twice; a query's own vector doesn't count.
        """
        share = int(np.clip(round(k * len(sample) / self.counts.sum()), 1, len(sample)))
        place = {vector.tobytes(): i for i, vector in enumerate(sample)}
        scores = queries @ sample.T
        for query, own in zip(queries, scores, strict=True):
            if (at := place.get(query.tobytes())) is not None:
                own[at] = -np.inf
        best = self.cells(sample)[np.argpartition(-scores, share - 1, axis=1)[:, :share]]
        reached = np.zeros(self.counts.size, np.int64)
        needed = []
        for cells, nearest_cells in zip(self.visit(queries, int(self.counts.sum())), best, strict=True):
            reached[cells] = np.cumsum(self.counts.flat[cells])
            needed.append(reached[nearest_cells])
        return int(np.quantile(np.concatenate(needed), FOUND, method="higher"))

    def halves(self, vectors: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return vectors[:, : self.half], np.column_stack([vectors[:, self.half :], rest])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = (_distances(part, book).argmin(1) for part, book in zip(self.halves(vectors), self.books, strict=True))
        return a * len(self.books[1]) + b

    def visit(self, vectors: np.ndarray, candidates: int) -> Iterator[list[int]]:
        """For each query the cells to search, nearest first."""
        for a, b in zip(*(_distances(part, book) for part, book in zip(self.halves(vectors, True), self.books, strict=True)), strict=True):
            order_a, order_b = a.argsort(), b.argsort()
            heap, found, cells = [(a[order_a[0]] + b[order_b[0]], 0, 0)], 0, []
            while heap and found < candidates:
                _, i, j = heapq.heappop(heap)
                if count := self.counts[order_a[i], order_b[j]]:
                    cells.append(int(order_a[i]) * len(b) + int(order_b[j]))
                    found += count
                if j + 1 < len(b):
                    heapq.heappush(heap, (a[order_a[i]] + b[order_b[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heapq.heappush(heap, (a[order_a[i + 1]] + b[order_b[0]], i + 1, 0))
            yield cells

    def blocks(self, vectors: np.ndarray, candidates: int) -> Iterator[list[int]]:
        """For each query the blocks that hold the cells to search."""
        for cells in self.visit(vectors, candidates):
            edges = np.zeros(self.last[-1] + 2, np.int64)
            np.add.at(edges, self.first[cells], 1)
            np.add.at(edges, self.last[cells] + 1, -1)
            yield np.flatnonzero(np.cumsum(edges)).tolist()


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        """The ``k`` best of one block of vectors for each of a block of queries."""
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not vectors.num_rows or not queries.num_rows:
            return pa.table(empty)
        vectors = vectors.sort_by("vec_id")
        x, ids = _matrix(vectors["vector"].combine_chunks()), vectors["vec_id"].to_numpy()
        parts = []
        for start in range(0, queries.num_rows, 50):
            some = queries.slice(start, 50)
            q, of = _matrix(some["vector"].combine_chunks()), some["query_id"].to_numpy()
            scores = np.zeros((len(q), len(x)))
            for d in range(x.shape[1]):  # in one order for all, so that equal vectors score equally
                scores += q[:, d, None] * x[:, d]
            scores[of[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            own = np.take_along_axis(scores, best, 1)
            keep = own > -np.inf
            parts.append(pa.table({"query_id": np.repeat(of, keep.sum(1)), "vec_id": ids[best][keep], "score": own[keep]}))
        return pa.concat_tables(parts)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, candidates: int | None = None) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best found for each query row of ``vectors`` (vec_id, embedding).

    ``candidates`` is the least number of different vectors that a query is compared with; by default the table tells it.
    """
    spark = vectors.sparkSession
    real = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).filter("vec_id is not null").filter(real)
    rows = scratch_table(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "ann_vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    draw = lambda some, most: _matrix(some.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(most).toArrow()["vector"].combine_chunks())
    sample = draw(rows, SAMPLE)
    index = MultiIndex(sample, longest, total)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(index.cells(_matrix(batch.column(1))))], schema=pa.schema([batch.schema.field(0), batch.schema.field(1), ("cell", pa.int64())]))

    indexed = scratch_table(rows.mapInArrow(assign, "vec_id long, vector array<double>, cell long"), "ann_cells")
    copies = indexed.groupBy("cell", F.xxhash64("vector").alias("vector")).count()
    held = copies.groupBy("cell").agg(F.count("*").alias("different"), F.sum("count").alias("rows")).toArrow()  # at most the square of the centroids
    index.fill(*(held[name].to_numpy() for name in ("cell", "different", "rows")))
    if candidates is None:
        trials = draw(rows.filter(is_query), TRIALS)
        candidates = index.enough(trials, sample, k) if len(trials) else 0
    full = spark.sparkContext.broadcast(index)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                blocks = list(full.value.blocks(_matrix(batch.column(1)), candidates))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(blocks, pa.list_(pa.int64()))], schema=pa.schema([("query_id", pa.int64()), batch.schema.field(1), ("blocks", pa.list_(pa.int64()))]))

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, draw = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            first, last = full.value.first[cell], full.value.last[cell]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(first + draw % (last - first + 1))], schema=pa.schema([batch.schema.field(0), batch.schema.field(1), ("block", pa.int64())]))

    queries = scratch_table(rows.filter(is_query).mapInArrow(visit, "query_id long, vector array<double>, blocks array<long>"), "ann_queries")
    asked = queries.select(F.explode("blocks").alias("block")).groupBy("block").agg(F.ceil(F.count("*") / _BLOCK).alias("query_blocks"))
    asked = F.broadcast(scratch_table(asked, "ann_blocks"))  # one row for each block of vectors
    shelved = indexed.select("vec_id", "vector", "cell", F.xxhash64("vec_id").alias("draw")).mapInArrow(shelve, "vec_id long, vector array<double>, block long")
    left = shelved.join(asked, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"), "vec_id", "vector")
    right = queries.select("query_id", "vector", F.explode("blocks").alias("block")).join(asked, "block").select(
        "block", F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_block"), "query_id", "vector")
    keys = ["block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
