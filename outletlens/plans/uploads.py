"""Reports over several uploads whose sheets differ: other columns, or dates for headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions import EXACT, exact_sum, num, ratio_percent
from outletlens.sources.uploads import read_mixed
from outletlens.sources.warehouse import scratch_table
from outletlens.sources.workbooks import read_rows

OVERVIEW_SUMS = ["postpaid", "port_in", "g5", "bundle", "bundle_base"]


def overview_by_branch(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """Sums of each overview upload by branch, also where a sheet lacks some of the columns.

    ``paths`` has the folder of each version. The sum of a column that a version lacks is NULL, and its name is in
    ``absent``. Without a ``bundle`` column the bundle rate is 0, without a ``bundle_base`` it is NULL.
    """
    rows = read_mixed(spark, paths, ["branch", *OVERVIEW_SUMS])
    sums = [F.when(~F.array_contains("absent", c), exact_sum(num(c))).alias(c) for c in OVERVIEW_SUMS]
    found = rows.groupBy("version", "branch", "absent").agg(F.count("*").alias("rows"), *sums)
    rate = ratio_percent(F.coalesce("bundle", F.lit(0.0)), F.col("bundle_base")).alias("bundle_rate")
    return found.select("version", "branch", "rows", *OVERVIEW_SUMS, rate, "absent")


def daily_units_by_date(spark: SparkSession, workbooks: DataFrame) -> DataFrame:
    """Units per calendar day, sheet and branch from daily workbooks whose day columns have dates for headers.

    ``workbooks`` has the path and ``uploaded_at`` of each file; a sheet may go on in several files. ``day_header`` is
    the date as month/day. Cells that are no numbers count 0, and each branch has a row for every day of its sheet.
    """
    paths = [r[0] for r in workbooks.select("path").collect()]  # a reader needs them by name
    branch = F.when(F.col("row_number") > 0, F.get(F.filter("cells", lambda cell: cell["header"] == "branch"), F.lit(0))["value"])
    # A row without cells still shows its branch, as NULL.
    cells = read_rows(spark, paths).select("file", "sheet", (F.col("row_number") == 0).alias("is_header"), branch.alias("branch"), F.inline_outer("cells"))
    # The workbooks are read once: a sum for each file, branch and column is all that the rest needs.
    sums = cells.groupBy("file", "sheet", "is_header", "branch", "header").agg(F.sum(num("value").cast(EXACT)).alias("units"))
    place = lambda column: F.regexp_replace(column, "^file:/+", "/")
    sums = scratch_table(sums, "daily_units").withColumn("sale_date", F.try_to_date("header", "yyyy-MM-dd"))
    sums = sums.join(workbooks.select(place("path").alias("at"), "uploaded_at"), F.col("at") == place("file"))
    days = sums.filter("is_header and sale_date is not null").select("uploaded_at", "sheet", "sale_date").distinct()
    branches = sums.filter("not is_header").select("uploaded_at", "sheet", "branch").distinct()
    none = branches.join(days, ["uploaded_at", "sheet"]).select("uploaded_at", "sheet", "branch", "sale_date", F.lit(None).cast(EXACT).alias("units"))
    sold = sums.filter("not is_header and sale_date is not null").select(*none.columns)
    units = F.coalesce(F.sum("units"), F.lit(0).cast(EXACT)).cast("double").alias("units")
    return none.unionByName(sold).groupBy("uploaded_at", "sheet", "branch", "sale_date").agg(units).select(
        "uploaded_at", "sheet", "branch", "sale_date", F.date_format("sale_date", "M/d").alias("day_header"), "units")
