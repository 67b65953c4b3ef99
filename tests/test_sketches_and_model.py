"""Approximate aggregates against exact answers, and the activity model's ranking quality."""

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from outletlens.functions import clean, code_key, num
from outletlens.plans import activity_model, sketches
from outletlens.sources.tables import current_rows, read_table


def test_distinct_outlets_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {(r.branch, r.model): r.approx_outlets for r in sketches.approx_distinct_outlets_per_model(spark, root).collect()}
    ms = current_rows(read_table(spark, root, "model_sales_sheet"))
    exact = (
        ms.select("branch", clean("model").alias("model"), code_key("outlet_code").alias("k"))
        .filter((F.col("model") != "") & F.col("k").isNotNull())
        .groupBy("branch", "model")
        .agg(F.countDistinct("k").alias("n"))
        .collect()
    )
    assert set(est) == {(r.branch, r.model) for r in exact}
    for r in exact:
        assert abs(est[(r.branch, r.model)] - r.n) <= 0.05 * r.n


def test_quantiles_within_allowed_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.branch: r for r in sketches.approx_postpaid_quantiles_by_branch(spark, root).collect()}
    ov = current_rows(read_table(spark, root, "overview_sheet"))
    values: dict = {}
    for r in ov.select("branch", num("postpaid").alias("v")).filter(F.col("v").isNotNull()).collect():
        values.setdefault(r.branch, []).append(r.v)

    def exact(vs, q):
        vs = sorted(vs)
        need = math.ceil(q * len(vs) - 1e-9)
        return vs[max(need, 1) - 1]

    assert set(got) == set(values)
    for branch, vs in values.items():
        assert got[branch].n == len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = getattr(got[branch], name)
            lo, hi = exact(vs, max(q - 0.01, 0)), exact(vs, min(q + 0.01, 1))
            assert lo <= est <= hi or abs(est - exact(vs, q)) <= 0.05 * abs(exact(vs, q))


def test_heavy_hitters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.model: r.est_share for r in sketches.approx_model_heavy_hitters(spark, root).collect()}
    ms = read_table(spark, root, "model_sales_sheet")
    total = ms.count()
    shares = {r.m: r.c / total for r in ms.select(clean("model").alias("m")).filter(F.col("m") != "").groupBy("m").agg(F.count("*").alias("c")).collect()}
    for m, s in shares.items():
        if s >= 0.05:
            assert m in got and abs(got[m] - s) <= 0.1 * s
        if s < 0.04:
            assert m not in got


def test_activity_model_ranks_outlets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = activity_model.predict_activity(read_table(spark, root, "cohort_sheet"), read_table(spark, root, "overview_sheet"))
    rows = scored.withColumn("y", F.col("label").cast("double")).cache()
    assert rows.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert rows.select("code_key").distinct().count() == rows.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(rows)
    assert auc >= 0.65
