"""Outlets over time: whose sales they were, what they sold each month, and all their figures in one table.

Uploads number a few each month, so what there is one row of for each upload is small. Everything else is aggregated
by outlet before it is joined: rows without an outlet code become one row for each upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.functions import blank_to_null, clean, code_key, exact_sum, num
from outletlens.plans.oracle_sql import k, n, n0, t, xs
from outletlens.sources.tables import COHORTS, DAY_COLUMNS, DIRECTORY, WIRELESS_DAILY_SHEET, read_table
from outletlens.sources.warehouse import run_dir


def rows_once(df: DataFrame, *columns: str) -> DataFrame:
    """The columns of every source row; rows that were loaded twice count once."""
    return df.select("version", "uploaded_at", "row_seq", "outlet_code", *columns).dropDuplicates(["version", "row_seq"]).withColumn("code_key", blank_to_null(F.upper("outlet_code")))


def version_as_of(events: DataFrame, versions: DataFrame) -> DataFrame:
    """For each of ``events`` the highest of ``versions`` (both: version, uploaded_at) that was there by then, as ``as_of``.

    One row for each upload on both sides, so one window over both is small.
    """
    both = versions.select(F.col("version").alias("as_of"), "uploaded_at", F.lit(None).cast("bigint").alias("version")).unionByName(
        events.select("version", "uploaded_at", F.lit(None).cast("bigint").alias("as_of")))
    before = Window.orderBy("uploaded_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("as_of", F.max("as_of").over(before)).filter("version is not null").select("version", "as_of")


def owners_by_version(directory: DataFrame) -> DataFrame:
    """The owner of each outlet in each directory version: of its rows with an owner, the first one's."""
    rows = directory.select("version", code_key("outlet_code").alias("code_key"), "row_seq", blank_to_null("emp_id").alias("emp_id"))
    first = F.min(F.struct("row_seq", "emp_id"))["emp_id"].alias("emp_id")
    return rows.filter("code_key != '' and emp_id is not null").groupBy("version", "code_key").agg(first)


def sales_credit(overview: DataFrame, directory: DataFrame) -> DataFrame:
    """Postpaid sales and outlets of each upload by the owner of that time (``then``) and by the owner of today (``now``)."""
    sold = rows_once(overview, "postpaid").groupBy("version", "code_key").agg(exact_sum(num("postpaid")).alias("postpaid"))
    uploads = lambda df: df.select("version", "uploaded_at").distinct()
    owners, newest = owners_by_version(directory), directory.agg(F.max("version")).scalar()
    then = owners.select(F.col("version").alias("as_of"), "code_key", F.col("emp_id").alias("then"))
    now = owners.filter(F.col("version") == newest).select("code_key", F.col("emp_id").alias("now"))
    owned = sold.join(version_as_of(uploads(overview), uploads(directory)), "version").join(then, ["as_of", "code_key"], "left").join(now, "code_key", "left")
    outlets = F.col("code_key").isNotNull().cast("bigint")
    nothing = [F.lit(0).cast("bigint"), F.lit(0.0)]
    sides = F.array(
        F.struct(F.col("then").alias("emp_id"), outlets.alias("outlets_then"), nothing[0].alias("outlets_now"), F.col("postpaid").alias("postpaid_then"), nothing[1].alias("postpaid_now")),
        F.struct(F.col("now").alias("emp_id"), nothing[0].alias("outlets_then"), outlets.alias("outlets_now"), nothing[1].alias("postpaid_then"), F.col("postpaid").alias("postpaid_now")))
    return owned.select("version", F.inline(sides)).groupBy("version", "emp_id").agg(
        F.sum("outlets_then").alias("outlets_then"), F.sum("outlets_now").alias("outlets_now"),
        exact_sum("postpaid_then").alias("postpaid_then"), exact_sum("postpaid_now").alias("postpaid_now"))


def owner_sales_credit(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every overview upload by owner, then and now (see :func:`sales_credit`)."""
    return sales_credit(read_table(spark, root, "overview_sheet"), read_table(spark, root, DIRECTORY))


_OVERVIEW_ONCE = f"(SELECT DISTINCT ON (version, row_seq) *, nullif({k('outlet_code')}, '') AS code_key FROM overview_sheet)"

OWNER_SALES_CREDIT = f"""WITH owners AS (
  SELECT version, {k('outlet_code')} AS code_key, arg_min({t('emp_id')}, row_seq) AS emp_id FROM outlet_directory
  WHERE {k('outlet_code')} <> '' AND {t('emp_id')} <> '' GROUP BY ALL),
sold AS (SELECT o.version, o.code_key, {n0('o.postpaid')} AS postpaid,
    (SELECT max(d.version) FROM outlet_directory d WHERE d.uploaded_at <= o.uploaded_at) AS as_of FROM {_OVERVIEW_ONCE} o),
owned AS (SELECT s.*, a.emp_id AS owner_then, b.emp_id AS owner_now FROM sold s
  LEFT JOIN owners a ON a.version = s.as_of AND a.code_key = s.code_key
  LEFT JOIN owners b ON b.version = (SELECT max(version) FROM outlet_directory) AND b.code_key = s.code_key),
sides AS (SELECT version, owner_then AS emp_id, code_key AS key_then, NULL AS key_now, postpaid AS postpaid_then, 0 AS postpaid_now FROM owned
  UNION ALL SELECT version, owner_now, NULL, code_key, 0, postpaid FROM owned)
SELECT version, emp_id, count(DISTINCT key_then) AS outlets_then, count(DISTINCT key_now) AS outlets_now,
  {xs('postpaid_then')} AS postpaid_then, {xs('postpaid_now')} AS postpaid_now FROM sides GROUP BY ALL"""


def sales_series(overview: DataFrame) -> DataFrame:
    """Wireless sales of each outlet and month, from all uploads that state them.

    An upload states the month before it and the three months before that. ``units`` is what the newest upload says of a
    month, ``first_units`` what the oldest says, ``reports`` how many say something. Zeros count, cells without a number don't.
    """
    own = F.trunc(F.add_months(F.to_date(F.to_utc_timestamp("uploaded_at", F.current_timezone())), -1), "month")
    columns = ["postpaid", "m1_wireless_m", "m2_wireless_m", "m3_wireless_m"]
    rows = rows_once(overview, *columns).filter("code_key is not null")
    sums = rows.groupBy("code_key", "version", own.alias("own")).agg(*[F.sum(num(c).cast("decimal(38,10)")).cast("double").alias(c) for c in columns])
    months = F.array(*[F.struct(F.add_months("own", -i).alias("month"), F.col(c).alias("units")) for i, c in enumerate(columns)])
    stated = sums.select("code_key", "version", F.inline(months)).filter("units is not null")
    return stated.groupBy("code_key", "month").agg(
        F.max_by("units", "version").alias("units"), F.min_by("units", "version").alias("first_units"), F.count("*").alias("reports"))


def outlet_sales_series(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the monthly series of all outlets (see :func:`sales_series`) as a table, and read it back."""
    series = sales_series(read_table(spark, root, "overview_sheet"))
    path = target or run_dir(spark, "outlet_sales_series")
    series.write.parquet(path)
    return spark.read.schema(series.schema).parquet(path)


OUTLET_SALES_SERIES = f"""WITH stated AS (""" + " UNION ALL ".join(
    f"""SELECT code_key, version, CAST(date_trunc('month', timezone('UTC', uploaded_at)) - INTERVAL {i + 1} MONTH AS DATE) AS month,
    {xs(n(c))} AS units FROM {_OVERVIEW_ONCE} WHERE code_key IS NOT NULL GROUP BY ALL"""
    for i, c in enumerate(["postpaid", "m1_wireless_m", "m2_wireless_m", "m3_wireless_m"])) + """)
SELECT code_key, month, arg_max(units, version) AS units, arg_min(units, version) AS first_units, count(*) AS reports
FROM stated WHERE units IS NOT NULL GROUP BY ALL"""


def month_mart(overview: DataFrame, models: DataFrame, partner: DataFrame, daily: DataFrame, cohorts: DataFrame) -> DataFrame:
    """A row for each upload time and outlet with the figures of all sheets; NULL where a sheet lacks the outlet."""
    keys = ["uploaded_at", "code_key"]
    figures: dict[str, str] = {
        "postpaid": "double", "port_in": "double", "model_units": "double", "models": "bigint", "target": "double", "daily_units": "double", "active": "boolean"}

    def by_outlet(rows: DataFrame, **aggregates: Column) -> DataFrame:
        found = rows.groupBy(*keys).agg(*[value.alias(name) for name, value in aggregates.items()])
        return found.select(*keys, *[F.col(c) if c in aggregates else F.lit(None).cast(kind).alias(c) for c, kind in figures.items()])

    known = lambda df, *columns: rows_once(df, *columns).filter("code_key is not null")
    sold = known(models, "total", "model").groupBy(*keys, clean("model").alias("model")).agg(exact_sum(num("total")).alias("units"))
    days = sum((F.coalesce(num(day).cast("decimal(28,10)"), F.lit(0)) for day in DAY_COLUMNS), F.lit(0))
    parts = [
        by_outlet(known(overview, "postpaid", "port_in"), postpaid=exact_sum(num("postpaid")), port_in=exact_sum(num("port_in"))),
        by_outlet(sold, model_units=exact_sum("units"), models=F.count_if(F.col("model") != "")),
        by_outlet(known(partner, "target"), target=exact_sum(num("target"))),
        by_outlet(known(daily.filter(F.col("sheet") == WIRELESS_DAILY_SHEET), *DAY_COLUMNS), daily_units=exact_sum(days)),
        by_outlet(known(cohorts.filter(F.col("cohort") == COHORTS[0]), "active_flag"), active=F.coalesce(F.bool_or(F.upper("active_flag") == "O"), F.lit(False))),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy(*keys).agg(*[F.max(c).alias(c) for c in figures])


def write_by_outlet(df: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store ``df`` as a table bucketed by outlet: joining or grouping such tables by ``code_key`` moves no rows."""
    df.repartition(buckets, "code_key").write.bucketBy(buckets, "code_key").sortBy("code_key").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def outlet_month_mart(spark: SparkSession, root: str, table: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write the figures of every outlet and upload (see :func:`month_mart`) as a table bucketed by outlet.

    ``buckets`` should give files of some hundred MB; the session's number of shuffle partitions by default.
    """
    path = run_dir(spark, "outlet_month_mart")
    sheets = [read_table(spark, root, name) for name in ("overview_sheet", "model_sales_sheet", "partner_sheet", "daily_sheet", "cohort_sheet")]
    return write_by_outlet(month_mart(*sheets), table or f"outlet_month_mart_{path.rsplit('/', 1)[-1]}", path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def _mart_part(table: str, where: str, figures: str) -> str:
    rows = f"(SELECT DISTINCT ON (version, row_seq) *, {k('outlet_code')} AS code_key FROM {table} WHERE {where})"
    return f"(SELECT uploaded_at, code_key, {figures} FROM {rows} WHERE code_key <> '' GROUP BY ALL)"


OUTLET_MONTH_MART = f"""SELECT * FROM {_mart_part('overview_sheet', 'true', f"{xs(n0('postpaid'))} AS postpaid, {xs(n0('port_in'))} AS port_in")}
FULL JOIN {_mart_part('model_sales_sheet', 'true', f"{xs(n0('total'))} AS model_units, count(DISTINCT nullif({t('model')}, '')) AS models")} USING (uploaded_at, code_key)
FULL JOIN {_mart_part('partner_sheet', 'true', f"{xs(n0('target'))} AS target")} USING (uploaded_at, code_key)
FULL JOIN {_mart_part('daily_sheet', f"sheet = '{WIRELESS_DAILY_SHEET}'", xs(' + '.join(n0(day) for day in DAY_COLUMNS)) + ' AS daily_units')} USING (uploaded_at, code_key)
FULL JOIN {_mart_part('cohort_sheet', f"cohort = '{COHORTS[0]}'", "coalesce(bool_or(upper(active_flag) = 'O'), false) AS active")} USING (uploaded_at, code_key)"""
