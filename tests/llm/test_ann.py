"""Recall and scores against a search of all vectors, with copies and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from outletlens.llm import ann


def _rows():
    draw = np.random.default_rng(2)
    centers = draw.normal(0, 1, (12, 16))
    vectors = (centers[draw.integers(0, 12, 1500)] + draw.normal(0, 0.4, (1500, 16))).astype(np.float32)
    vectors[100:500] = vectors[100]  # copies: ties go to the smaller id
    return {i: v.tolist() for i, v in enumerate(vectors)}


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(ann, "_BLOCK", 90)
    rows = _rows()
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None, *[1.0] * 15]), (2080, [float("inf"), *[1.0] * 15]), (0, rows[0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<float>, rank int")
    out = ann.nearest(table, F.col("vec_id") % 20 == 0, candidates=600).collect()
    x = np.array(list(rows.values()))
    hits = 0
    for query in range(0, 1500, 20):
        scores = x @ x[query]
        scores[query] = -np.inf
        own = sorted((r for r in out if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id)) and len({r.vec_id for r in own}) == 20
        np.testing.assert_allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += sum(r.score >= np.sort(scores)[-20] - 1e-9 for r in own)
    assert hits >= 0.9 * 75 * 20
    assert len(out) == 75 * 20


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (20, [3.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<float>")
    out = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in ann.nearest(table, F.col("vec_id") % 20 == 0).collect())
    assert out == [(0, 1, 20, 5.0), (0, 2, 3, 3.0), (20, 1, 0, 5.0), (20, 2, 3, 4.0)]
    assert ann.nearest(table.limit(0), F.lit(True)).count() == 0


def test_recall_without_clusters_and_next_to_many_copies(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(0, 1, (13_000, 64))
    x[10_000:] = x[1]  # fill a cell with copies
    x[:2000:100] = x[1] + draw.normal(0, 0.7, (20, 64))  # queries that come to this cell first
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = ann.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    scores = x[::100] @ x.T
    scores[np.arange(130), np.arange(0, 13_000, 100)] = -np.inf
    least = np.sort(scores, axis=1)[:, -20]
    assert len(out) == 130 * 20
    assert (out.score >= least[out.query_id // 100] - 1e-9).mean() >= 0.9
