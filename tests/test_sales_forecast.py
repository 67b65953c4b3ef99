"""Forecasts: better than last month's sales, and blind to what was sold in the forecast upload."""

import os

from pyspark.sql import functions as F

from outletlens.plans.sales_forecast import forecast_sales
from outletlens.sources.tables import read_table


def test_forecast_beats_last_sales_without_seeing_the_newest(spark, data_dir):
    overview = read_table(spark, os.path.join(data_dir, "sf0.01"), "overview_sheet")
    newest, before = (r.version for r in overview.select("version").distinct().orderBy(F.desc("version")).limit(2).collect())
    got = {r.code_key: r for r in forecast_sales(overview).collect()}
    assert all(r.forecast >= 0 for r in got.values())
    # With one earlier upload only, the forecast is what was sold last.
    last = {r.code_key: r.forecast for r in forecast_sales(overview.filter(F.col("version") >= before)).collect()}
    assert last.keys() == got.keys()
    known = [r for r in got.values() if r.actual is not None]
    error = lambda forecast: sum(abs(forecast(r) - r.actual) for r in known) / len(known)
    assert error(lambda r: r.forecast) <= 0.9 * error(lambda r: last[r.code_key])
    measures = [c for c in overview.columns if c not in ("version", "uploaded_at", "row_seq", "outlet_code")]
    blind = overview.select("version", "uploaded_at", "row_seq", "outlet_code", *[F.when(F.col("version") < newest, F.col(c)).alias(c) for c in measures])
    for r in forecast_sales(blind).collect():
        assert r.actual is None and abs(r.forecast - got[r.code_key].forecast) < 1e-3


def test_first_upload_and_no_upload(spark, data_dir):
    overview = read_table(spark, os.path.join(data_dir, "sf0.001"), "overview_sheet")
    first = overview.filter(F.col("version") == overview.agg(F.min("version")).scalar())
    assert {r.forecast for r in forecast_sales(first).collect()} == {0.0}
    assert forecast_sales(overview.limit(0)).count() == 0
