"""Which outlets stay active: a classifier learned from sales history.

Labels come from the wireless-active cohort sheet: an outlet key is active in a cohort upload
when any of its rows carries the active flag. Features are the outlet's overview measures from
the overview upload made at the same time as the cohort upload (summed per outlet key, with an
indicator for outlets missing from the overview). The model is trained on the cohort's previous
upload only and scores its newest upload; the fitted pipeline is saved with the run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions import code_key, num
from outletlens.plans.analytics import OVERVIEW_NON_MEASURES, active_flag
from outletlens.sources.tables import read_table, rows_of_rank
from outletlens.sources.warehouse import run_dir

COHORT = "전월가동(무선)"


def _labels(cohort_rows: DataFrame) -> DataFrame:
    return (
        cohort_rows.select(code_key("outlet_code").alias("code_key"), active_flag().alias("_a"), "uploaded_at")
        .filter(F.col("code_key").isNotNull())
        .groupBy("code_key")
        .agg(F.max("_a").alias("label"), F.max("uploaded_at").alias("uploaded_at"))
    )


def _features(overview: DataFrame, measures: list[str]) -> DataFrame:
    return (
        overview.select("uploaded_at", code_key("outlet_code").alias("code_key"), *[num(m).alias(m) for m in measures])
        .filter(F.col("code_key").isNotNull())
        .groupBy("uploaded_at", "code_key")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures], F.count(F.lit(1)).cast("double").alias("overview_rows"))
    )


def _examples(labels: DataFrame, features: DataFrame, columns: list[str]) -> DataFrame:
    j = labels.join(features, ["uploaded_at", "code_key"], "left")
    return j.select(
        "code_key",
        F.col("label"),
        F.col("label").cast("double").alias("_y"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns],
    )


def predict_activity(cohorts: DataFrame, overview: DataFrame, model_path: str | None = None, cohort: str = COHORT) -> DataFrame:
    """Scores of the cohort's newest upload: code_key, label, probability of being active."""
    rows = cohorts.filter(F.col("cohort") == F.lit(cohort))
    measures = [c for c in overview.columns if c not in OVERVIEW_NON_MEASURES]
    features = _features(overview, measures)
    columns = measures + ["overview_rows"]
    train = _examples(_labels(rows_of_rank(rows, 2)), features, columns)
    score = _examples(_labels(rows_of_rank(rows, 1)), features, columns)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="_x"),
            GBTClassifier(featuresCol="_x", labelCol="_y", maxIter=40, maxDepth=3, stepSize=0.1, seed=7),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(score)
    return scored.select("code_key", "label", vector_to_array("probability")[1].alias("probability"))


def predict_outlet_activity(spark: SparkSession, root: str) -> DataFrame:
    """Train on the previous wireless-active cohort upload, score the newest; the model is saved."""
    return predict_activity(
        read_table(spark, root, "cohort_sheet"),
        read_table(spark, root, "overview_sheet"),
        model_path=f"{run_dir(spark, 'predict_outlet_activity')}/model",
    )
