"""Approximate aggregates: distinct outlets per model, postpaid quantiles, frequent models.

Sketches are merged map-side like any other aggregate: HyperLogLog++ for distinct counts and
Greenwald-Khanna summaries for quantiles, each a small fixed-size buffer per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions import clean, code_key, num
from outletlens.sources.tables import current_rows, read_table

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_outlets_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct outlets per (branch, model) in the current model sheet (about 1% error)."""
    ms = current_rows(read_table(spark, root, "model_sales_sheet"))
    rows = ms.select("branch", clean("model").alias("model"), code_key("outlet_code").alias("code_key")).filter(
        F.col("model").isNotNull() & (F.col("model") != F.lit("")) & F.col("code_key").isNotNull()
    )
    return rows.groupBy("branch", "model").agg(
        F.approx_count_distinct("code_key", rsd=DISTINCT_RSD).cast("double").alias("approx_outlets")
    )


def approx_postpaid_quantiles_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of postpaid per branch; exact value counts."""
    ov = current_rows(read_table(spark, root, "overview_sheet"))
    vals = ov.select("branch", num("postpaid").alias("v")).filter(F.col("v").isNotNull())
    agg = vals.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("branch", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_model_heavy_hitters(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Models in more than ``threshold`` of all stored model-sheet rows, with their shares.

    Per-model row counts combine map-side into one partial count per model and task, so the
    shuffle carries (model, count) pairs rather than rows and the shares come out exact; blank
    models count in the denominator only. The share cut is applied on the aggregated counts.
    """
    ms = read_table(spark, root, "model_sales_sheet")
    m = clean("model")
    counts = ms.groupBy(F.when(m != F.lit(""), m).alias("model")).agg(F.count(F.lit(1)).alias("rows"))
    # The row total is a scalar subquery over the same partial counts.
    total = counts.agg(F.sum("rows")).scalar()
    shares = counts.filter(F.col("model").isNotNull()).select("model", (F.col("rows") / total).alias("est_share"))
    return shares.filter(F.col("est_share") >= threshold)
