"""What each outlet will sell next: a regression learned from earlier uploads.

An outlet's sales of one upload are explained by what the upload before it says: its sales then and its three months of
history. The model learns from all pairs of successive uploads below the newest one and is applied to the last pair, so
nothing that was sold in the newest upload takes part. A few outlets sell far more than others, hence Huber's loss.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.functions import num
from outletlens.functions.cells import EXACT
from outletlens.plans.outlet_history import rows_once
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import run_dir, scratch_table

HISTORY = [f"m{month}_{what}_{kind}" for month in (1, 2, 3) for what in ("wireless", "wired_new") for kind in "md"]


def _examples(overview: DataFrame) -> DataFrame:
    """One row per outlet and upload: upload (1 for the oldest), actual, and as features the figures of the upload before."""
    figures = ["postpaid", *HISTORY]
    sums = [F.sum(num(c).cast(EXACT)).cast("double").alias(c) for c in figures]
    by_outlet = rows_once(overview, *figures).filter("code_key is not null").groupBy("version", "code_key").agg(*sums)
    uploads = overview.select("version").distinct().withColumn("upload", F.row_number().over(Window.orderBy("version")))  # one row per upload
    by_outlet = by_outlet.join(uploads, "version")
    before = by_outlet.select("code_key", (F.col("upload") + 1).alias("upload"), F.lit(0.0).alias("is_new"), *[F.coalesce(c, F.lit(0.0)).alias(f"last_{c}") for c in figures])
    pairs = by_outlet.select("code_key", "upload", F.col("postpaid").alias("actual")).join(before, ["code_key", "upload"], "left")
    return pairs.fillna(1.0, ["is_new"]).fillna(0.0, [f"last_{c}" for c in figures])


def forecast_sales(overview: DataFrame, model_path: str | None = None) -> DataFrame:
    """code_key, actual and forecast postpaid sales of every outlet in the newest upload.

    With fewer than two earlier uploads there is nothing to learn from: the forecast is then what the outlet sold last, or 0.
    """
    examples = scratch_table(_examples(overview), "forecast_examples")
    newest = F.col("upload") == examples.agg(F.max("upload")).scalar()
    learned = examples.filter(~newest & (F.col("upload") > 1) & F.col("actual").isNotNull())
    asked = examples.filter(newest)
    if learned.isEmpty():
        return asked.select("code_key", "actual", F.greatest("last_postpaid", F.lit(0.0)).alias("forecast"))
    features = VectorAssembler(inputCols=["is_new", "last_postpaid", *[f"last_{c}" for c in HISTORY]], outputCol="features")
    model = Pipeline(stages=[features, LinearRegression(labelCol="actual", loss="huber", epsilon=1.1, regParam=0.01)]).fit(learned)
    if model_path:
        model.save(model_path)
    return model.transform(asked).select("code_key", "actual", F.greatest("prediction", F.lit(0.0)).alias("forecast"))


def forecast_outlet_sales(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual sales of the newest overview upload (see :func:`forecast_sales`); the model is saved."""
    return forecast_sales(read_table(spark, root, "overview_sheet"), f"{run_dir(spark, 'forecast_outlet_sales')}/model")
