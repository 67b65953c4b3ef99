"""Sales by owner, monthly series and the outlet table, against reference SQL and rows worked out by hand."""

import datetime as dt
import os

import pytest

from outletlens.plans import outlet_history
from tests.compare import duckdb_over, normal


@pytest.mark.parametrize("name", ["owner_sales_credit", "outlet_sales_series", "outlet_month_mart"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    got = getattr(outlet_history, name)(spark, root)
    want = duckdb_over(root).execute(getattr(outlet_history, name.upper()))
    assert got.columns == [d[0] for d in want.description]
    assert normal(got.collect()) == normal(want.fetchall())


def _at(month):
    return dt.datetime(2026, month, 2)


def test_credit_follows_a_change_of_owner(spark):
    overview = spark.createDataFrame(
        [(1, _at(3), 1, "a1", "5"), (1, _at(3), 1, "a1", "5"), (1, _at(3), 2, "B2", "2"), (1, _at(3), 3, None, "1"), (2, _at(5), 1, " A1", "7"), (2, _at(5), 2, "B2", "n/a"), (0, _at(1), 1, "A1", "3")],
        "version long, uploaded_at timestamp, row_seq long, outlet_code string, postpaid string")
    directory = spark.createDataFrame(
        [(10, _at(2), 1, "A1", " "), (10, _at(2), 2, "A1", "ann"), (10, _at(2), 3, "B2", "ann"), (11, _at(4), 1, "A1", "bob "), (11, _at(4), 2, "A1", "ann"), (11, _at(4), 3, "B2", "ann")],
        "version long, uploaded_at timestamp, row_seq long, outlet_code string, emp_id string")
    got = {(r.version, r.emp_id): tuple(r)[2:] for r in outlet_history.sales_credit(overview, directory).collect()}
    assert got == {
        (0, None): (1, 0, 3, 0), (0, "bob"): (0, 1, 0, 3),
        (1, "ann"): (2, 1, 7, 2), (1, "bob"): (0, 1, 0, 5), (1, None): (0, 0, 1, 1),
        (2, "bob"): (1, 1, 7, 7), (2, "ann"): (1, 1, 0, 0)}


def test_sums_add_up_and_joins_by_outlet_move_no_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    mart = outlet_history.outlet_month_mart(spark, root, buckets=4)
    other = outlet_history.outlet_month_mart(spark, root, buckets=4)
    total = duckdb_over(root).execute(f"SELECT sum({outlet_history.n0('postpaid')}) FROM {outlet_history._OVERVIEW_ONCE} WHERE code_key IS NOT NULL").fetchone()[0]
    assert mart.agg({"postpaid": "sum"}).first()[0] == total
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = mart.join(other, "code_key")
        assert joined.count() >= mart.count()
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
