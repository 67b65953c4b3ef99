"""Reading the current copies of stored sheets."""

from outletlens.sources.tables import current_rows


def test_rows_of_a_sheet_stay_spread_over_tasks(spark):
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only"), (None, 2, "no sheet")], "sheet string, version long, cell string").repartition(4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = current_rows(rows, "sheet")
        assert "SortMergeJoin" not in current._jdf.queryExecution().executedPlan().toString()  # it would bring each sheet to one task
        assert sorted(map(tuple, current.select("sheet", "version", "cell").collect())) == [("a", 2, "new"), ("b", 1, "only")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
