"""Analytical jobs over the current sheets, the directory, the roster and the notice board.

All of them are single-plan DataFrame jobs: aggregates combine map-side before their shuffle,
joins are left to AQE (small sides are broadcast at run time), and wide per-column statistics
are computed in one pass and reshaped afterwards instead of exploding rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.functions import EXACT, clean, code_key, exact_sum, is_blank, num, ratio_percent
from outletlens.operators.accounts import pending_requests
from outletlens.operators.ordering import assign_positions, first_per_key
from outletlens.operators.owners import fill_owner, owner_lookup
from outletlens.sources.tables import (
    DAY_COLUMNS,
    IDENTITY,
    SALES_TABLES,
    current_directory,
    current_rows,
    current_sales_sheets,
    read_table,
    rows_of_rank,
    sheet_label,
)


def _sum0(c: Column) -> Column:
    """Exact sum as DOUBLE, 0 when there is nothing to add."""
    return exact_sum(c)


def _nonblank_key(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


# ---------------------------------------------------------------------------------------------
# Owners


def owner_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The outlet-to-owner lookup of the current directory."""
    return owner_lookup(current_directory(spark, root))


def owner_fill_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet and branch: rows, rows already owned, rows the directory fills, rows still ownerless.

    All current sheets are unioned and counted per outlet code first, so the lookup is joined once and
    to counts, not to rows.
    """
    sheets = current_sales_sheets(spark, root)
    keys = owner_lookup(current_directory(spark, root)).select("code_key", F.lit(True).alias("_known"))
    per_code = sheets.groupBy("dataset", "sheet", "branch", code_key("outlet_code").alias("code_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~is_blank("emp_id")).alias("owned")
    )
    fills = F.when(F.col("_known"), F.col("rows") - F.col("owned")).otherwise(0)
    out = per_code.join(keys, "code_key", "left").groupBy("dataset", "sheet", "branch").agg(
        F.sum("rows").alias("rows"), F.sum("owned").alias("owned"), F.sum(fills).alias("filled")
    )
    return out.withColumn("ownerless", F.col("rows") - F.col("owned") - F.col("filled"))


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per owner after the directory fill: outlets, rows, postpaid, port-in and bundle rate."""
    overview = current_rows(read_table(spark, root, "overview_sheet"))
    filled = fill_owner(overview, owner_lookup(current_directory(spark, root)))
    owner = clean("emp_id")
    rows = filled.select(
        F.when(owner != F.lit(""), owner).alias("emp_id"),
        code_key("outlet_code").alias("code_key"),
        num("postpaid").alias("postpaid"),
        num("port_in").alias("port_in"),
        num("bundle").alias("bundle"),
        num("bundle_base").alias("bundle_base"),
    )
    agg = rows.groupBy("emp_id").agg(
        F.countDistinct("code_key").alias("outlets"),
        F.count(F.lit(1)).alias("rows"),
        _sum0(F.col("postpaid")).alias("postpaid"),
        _sum0(F.col("port_in")).alias("port_in"),
        _sum0(F.col("bundle")).alias("_b"),
        _sum0(F.col("bundle_base")).alias("_bb"),
    )
    return agg.select("emp_id", "outlets", "rows", "postpaid", "port_in", ratio_percent(F.col("_b"), F.col("_bb")).alias("bundle_rate"))


def orphan_sales_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Codes used in current sales sheets that no row of the current directory knows."""
    known = current_directory(spark, root).select(code_key("outlet_code").alias("code_key")).filter(
        _nonblank_key(F.col("code_key"))
    ).distinct()
    sheets = current_sales_sheets(spark, root).withColumn("code_key", code_key("outlet_code")).filter(
        _nonblank_key(F.col("code_key"))
    )
    per_code = sheets.groupBy("dataset", "sheet", "code_key").agg(F.count(F.lit(1)).alias("rows"))
    return per_code.join(known, "code_key", "left_anti").select("dataset", "sheet", "code_key", "rows")


def staff_outlet_load(spark: SparkSession, root: str) -> DataFrame:
    """Outlets owned per staff account, with accounts owning none and owners not on the roster."""
    owned = owner_lookup(current_directory(spark, root)).groupBy("emp_id").agg(F.count(F.lit(1)).alias("outlets"))
    roster = read_table(spark, root, "staff_roster").select("emp_id", "team1", "team2", F.lit(True).alias("on_roster"))
    j = roster.join(owned, "emp_id", "full_outer")
    return j.select(
        "emp_id",
        F.coalesce(F.col("outlets"), F.lit(0).cast("bigint")).alias("outlets"),
        F.coalesce(F.col("on_roster"), F.lit(False)).alias("on_roster"),
        "team1",
        "team2",
    )


# ---------------------------------------------------------------------------------------------
# Directory audits


def directory_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised code: rows, spellings, centers, owners, first owner and owner conflicts."""
    d = current_directory(spark, root)
    owner = clean("emp_id")
    rows = d.select(
        code_key("outlet_code").alias("code_key"),
        "row_seq",
        "outlet_code",
        clean("center").alias("center_t"),
        F.when(owner != F.lit(""), owner).alias("owner"),
    )
    agg = rows.groupBy("code_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("outlet_code").alias("spellings"),
        F.countDistinct("center_t").alias("centers"),
        F.countDistinct("owner").alias("owners"),
        F.min(F.when(F.col("owner").isNotNull(), F.struct("row_seq", "owner"))).alias("_first"),
    )
    return agg.select(
        "code_key", "rows", "spellings", "centers", "owners",
        F.col("_first.owner").alias("first_emp_id"), (F.col("owners") > 1).alias("conflict"),
    )


def _owner_per_key(d: DataFrame) -> DataFrame:
    owner = clean("emp_id")
    return (
        d.filter(F.col("outlet_code").isNotNull())
        .select(code_key("outlet_code").alias("code_key"), "row_seq", F.when(owner != F.lit(""), owner).alias("owner"))
        .groupBy("code_key")
        .agg(F.min(F.when(F.col("owner").isNotNull(), F.struct("row_seq", "owner"))).alias("_w"))
        .select("code_key", F.col("_w.owner").alias("owner"))
    )


def directory_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed, owner-changed and unchanged codes between the oldest and newest directory upload."""
    table = read_table(spark, root, "outlet_directory")
    bounds = table.agg(F.min("version").alias("lo"), F.max("version").alias("hi"))
    old = table.join(bounds, table["version"] == bounds["lo"], "left_semi")
    new = table.join(bounds, table["version"] == bounds["hi"], "left_semi")
    o = _owner_per_key(old).select("code_key", F.col("owner").alias("old_owner"), F.lit(True).alias("_in_old"))
    n = _owner_per_key(new).select("code_key", F.col("owner").alias("new_owner"), F.lit(True).alias("_in_new"))
    j = o.join(n, "code_key", "full_outer")
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_owner").eqNullSafe(F.col("new_owner")), F.lit("owner_changed"))
        .otherwise(F.lit("same"))
    )
    return j.select("code_key", "old_owner", "new_owner", status.alias("status"))


# ---------------------------------------------------------------------------------------------
# Model sales


def model_sums_per_outlet(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet and trimmed model: rows and truncated sums of the four measures."""
    ms = current_rows(read_table(spark, root, "model_sales_sheet"))
    rows = ms.select(
        code_key("outlet_code").alias("code_key"),
        clean("model").alias("model"),
        *[num(m).alias(m) for m in ("total", "new_line", "port_in", "upgrade")],
    ).filter(F.col("code_key").isNotNull() & _nonblank_key(F.col("model")))
    return rows.groupBy("code_key", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        *[_sum0(F.col(m)).try_cast("bigint").alias(m) for m in ("total", "new_line", "port_in", "upgrade")],
    )


def distinct_models(spark: SparkSession, root: str, branch_value: str | None = None) -> DataFrame:
    """Distinct stored model values (padding and case kept) ranked in code-point order."""
    ms = current_rows(read_table(spark, root, "model_sales_sheet"))
    if branch_value:
        ms = ms.filter(F.col("branch") == F.lit(branch_value))
    models = ms.select("model").filter(F.col("model").isNotNull()).distinct()
    return assign_positions(models, [F.col("model").asc()]).select(F.col("position").cast("int"), "model")


def model_share_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Each model's share of its branch's units, ranked within the branch."""
    ms = current_rows(read_table(spark, root, "model_sales_sheet"))
    rows = ms.select(
        "branch", clean("model").alias("model"), F.coalesce(num("total").try_cast("bigint"), F.lit(0).cast("bigint")).alias("u")
    ).filter(_nonblank_key(F.col("model")))
    per = rows.groupBy("branch", "model").agg(F.sum("u").alias("units"))
    # One row per (branch, model): the window partitions hold one branch's model list.
    wb = Window.partitionBy("branch")
    branch_units = F.sum("units").over(wb)
    return per.select(
        "branch",
        "model",
        "units",
        F.when(branch_units != 0, F.col("units") / branch_units).alias("share"),
        F.row_number().over(wb.orderBy(F.col("units").desc(), F.col("model").asc())).cast("int").alias("rank"),
    )


def quarantine_split(ms: DataFrame) -> DataFrame:
    """Each model-sheet row typed, with ``reason`` naming its first unusable cell (NULL if clean)."""
    measures = ["total", "new_line", "port_in", "upgrade"]
    code = clean("outlet_code")
    bad = {m: ~is_blank(m) & num(m).isNull() for m in measures}
    reason = F.when(~_nonblank_key(code), F.lit("outlet_code"))
    for m in measures:
        reason = reason.when(bad[m], F.lit(m))
    return ms.select(
        "row_seq", code.alias("outlet_code"), clean("model").alias("model"), *[num(m).alias(m) for m in measures], reason.alias("reason")
    )


def quarantine_bad_measure_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split the current model sheet into a typed clean table and a quarantine table."""
    from outletlens.sources.warehouse import run_dir

    typed = quarantine_split(current_rows(read_table(spark, root, "model_sales_sheet")))
    out = run_dir(spark, "quarantine_bad_measure_rows")
    kind = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    typed.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(f"{out}/split")
    split = spark.read.schema(typed.schema).parquet(f"{out}/split")
    return split.select("row_seq", "outlet_code", "model", "total", "new_line", "port_in", "upgrade", "reason")


def model_sales_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One clean typed row per source row of every model-sheet version; written partitioned by version."""
    from outletlens.sources.warehouse import run_dir

    ms = read_table(spark, root, "model_sales_sheet")
    measures = ["total", "new_line", "port_in", "upgrade"]
    typed = ms.select(
        "version",
        "row_seq",
        code_key("outlet_code").alias("code_key"),
        "branch",
        "center",
        clean("model").alias("model"),
        *[num(m).try_cast("bigint").alias(m) for m in measures],
    )
    cols = ["code_key", "branch", "center", "model", *measures]
    dedup = typed.groupBy("version", "row_seq").agg(
        F.min(F.struct(*cols)).alias("_r"), F.count(F.lit(1)).cast("int").alias("copies")
    ).select("version", "row_seq", *[F.col(f"_r.{c}").alias(c) for c in cols], "copies")
    path = f"{run_dir(spark, 'model_sales_dedup')}/model_sales_clean"
    dedup.write.mode("errorifexists").partitionBy("version").parquet(path)
    return spark.read.parquet(path).select(F.col("version").cast("bigint"), "row_seq", *cols, "copies")


# ---------------------------------------------------------------------------------------------
# Overview sheet


def first_row_per_outlet(spark: SparkSession, root: str) -> DataFrame:
    """The first row (smallest row_seq) per normalised code and trimmed center."""
    ov = current_rows(read_table(spark, root, "overview_sheet"))
    rows = ov.select(
        code_key("outlet_code").alias("code_key"), clean("center").alias("center"), "row_seq", "outlet_code", "outlet_name", "postpaid"
    ).filter(F.col("code_key").isNotNull())
    return first_per_key(rows, ["code_key", "center"]).select("code_key", "center", "row_seq", "outlet_code", "outlet_name", "postpaid")


OVERVIEW_NON_MEASURES = {"version", "uploaded_at", "row_seq", "address", "bundle_rate", *IDENTITY}


def _cells_long(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """(keys, column_name, value, t, n): one row per cell, trimmed text and lenient number.

    The unpivot is a generator feeding the partial aggregate directly, so the exchange after it
    carries one partial row per (key, column) and task, never the cells themselves.
    """
    long = df.select(*keys, *cols).unpivot(keys, cols, "column_name", "value")
    t = clean("value")
    return long.select(
        *keys,
        "column_name",
        "value",
        t.alias("t"),
    ).withColumn("n", F.when(F.col("t").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.col("t").try_cast("double")))


def measure_cell_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per measure column and branch: cells, NULLs, blanks, unparsable, fractional, and the sum."""
    ov = current_rows(read_table(spark, root, "overview_sheet"))
    measures = [c for c in ov.columns if c not in OVERVIEW_NON_MEASURES]
    cells = _cells_long(ov, ["branch"], measures)
    blank = F.coalesce(F.col("t") == F.lit(""), F.lit(True))
    n = F.col("n")
    return cells.groupBy("column_name", "branch").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").isNotNull() & blank).alias("blanks"),
        F.count_if(~blank & n.isNull()).alias("bad"),
        F.count_if(F.coalesce(n != F.floor(n), F.lit(False))).alias("fractional"),
        _sum0(n).alias("sum_value"),
    )


PROFILE_SKIP = {*IDENTITY, "sheet", "cohort"}


def column_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per current snapshot and text column: cell counts and the type the column normalises to."""
    parts = []
    for name, sheet_col in SALES_TABLES.items():
        df = current_rows(read_table(spark, root, name), sheet_col)
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in PROFILE_SKIP]
        keyed = df.withColumn("_sheet", sheet_label(name, sheet_col))
        parts.append(_cells_long(keyed, ["_sheet"], cols).withColumn("dataset", F.lit(name)))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    t, n = F.col("t"), F.col("n")
    blank = F.coalesce(t == F.lit(""), F.lit(True))
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    md = t.rlike(r"^[0-9]{2}/[0-9]{2}$") & F.try_to_date(F.concat(F.lit("2000/"), t), "yyyy/MM/dd").isNotNull()
    out = cells.groupBy("dataset", "_sheet", "column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & n.isNotNull()).alias("numeric"),
        F.count_if(~blank & F.coalesce(iso | md, F.lit(False))).alias("dates"),
        F.coalesce(F.bool_and(F.when(n.isNotNull(), n == F.floor(n))), F.lit(True)).alias("whole"),
        F.coalesce(F.bool_and(F.when(n.isNotNull(), n.between(0, 1))), F.lit(True)).alias("unit"),
    )
    nonblank = F.col("cells") - F.col("blank")
    chosen = (
        F.when((F.col("numeric") == nonblank) & (nonblank > 0) & F.col("whole"), F.lit("integer"))
        .when((F.col("numeric") == F.col("cells")) & (F.col("cells") > 0) & F.col("unit"), F.lit("percent"))
        .when((F.col("dates") == nonblank) & (nonblank > 0), F.lit("date"))
        .otherwise(F.lit("text"))
    )
    return out.select(
        "dataset", F.col("_sheet").alias("sheet"), "column_name", "cells", "blank", "numeric", "dates", chosen.alias("chosen")
    )


def _key_sums(df: DataFrame, measures: list[str]) -> DataFrame:
    return (
        df.select(code_key("outlet_code").alias("code_key"), *[num(m).alias(m) for m in measures])
        .filter(F.col("code_key").isNotNull())
        .groupBy("code_key")
        .agg(*[_sum0(F.col(m)).alias(m) for m in measures])
    )


def overview_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet: postpaid and port-in in the two newest overview uploads and their change."""
    ov = read_table(spark, root, "overview_sheet")
    cur = _key_sums(rows_of_rank(ov, 1), ["postpaid", "port_in"]).select(
        "code_key", F.col("postpaid").alias("cur_postpaid"), F.col("port_in").alias("cur_port_in")
    )
    prev = _key_sums(rows_of_rank(ov, 2), ["postpaid", "port_in"]).select(
        "code_key", F.col("postpaid").alias("prev_postpaid"), F.col("port_in").alias("prev_port_in")
    )
    j = prev.join(cur, "code_key", "full_outer")
    z = F.lit(0.0)
    return j.select(
        "code_key",
        "prev_postpaid",
        "cur_postpaid",
        (F.coalesce("cur_postpaid", z) - F.coalesce("prev_postpaid", z)).alias("delta_postpaid"),
        "prev_port_in",
        "cur_port_in",
        (F.coalesce("cur_port_in", z) - F.coalesce("prev_port_in", z)).alias("delta_port_in"),
    )


def branch_bundle_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Bundle rate per branch for every stored overview upload."""
    ov = read_table(spark, root, "overview_sheet")
    agg = ov.groupBy("version", "branch").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        _sum0(num("bundle")).alias("bundle"),
        _sum0(num("bundle_base")).alias("bundle_base"),
    )
    return agg.select("version", "branch", "uploaded_at", "bundle", "bundle_base", ratio_percent(F.col("bundle"), F.col("bundle_base")).alias("rate"))


HISTORY_COLUMNS = [
    "m3_wireless_m", "m2_wireless_m", "m1_wireless_m", "postpaid",
    "m3_wired_new_m", "m2_wired_new_m", "m1_wired_new_m", "wired_new_it",
]


def history_trend_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per branch: the three history months and the current month, wireless and wired, with growth."""
    ov = current_rows(read_table(spark, root, "overview_sheet"))
    agg = ov.groupBy("branch").agg(*[_sum0(num(c)).alias(c) for c in HISTORY_COLUMNS])
    m1 = F.col("m1_wireless_m")
    return agg.select("branch", *HISTORY_COLUMNS, F.when(m1 != 0, (F.col("postpaid") - m1) / m1).alias("growth"))


ROLLUP_MEASURES = [
    "postpaid", "new_line", "port_in", "upgrade", "g5", "wired_new_it", "wired_renew_it",
    "mit_m_total", "mit_i_total", "bundle", "bundle_base",
]


def overview_rollup_by_center(spark: SparkSession, root: str) -> DataFrame:
    """Truncated measure sums per (branch, center), per branch and overall, in one rollup."""
    ov = current_rows(read_table(spark, root, "overview_sheet"))
    rows = ov.select("branch", "center", code_key("outlet_code").alias("code_key"), *[num(m).alias(m) for m in ROLLUP_MEASURES])
    agg = rows.rollup("branch", "center").agg(
        F.grouping_id().alias("_g"),
        F.countDistinct("code_key").alias("outlets"),
        *[_sum0(F.col(m)).try_cast("bigint").alias(m) for m in ROLLUP_MEASURES],
    )
    level = F.when(F.col("_g") == 0, F.lit("center")).when(F.col("_g") == 1, F.lit("branch")).otherwise(F.lit("all"))
    return agg.select(level.alias("level"), "branch", "center", "outlets", *ROLLUP_MEASURES)


# ---------------------------------------------------------------------------------------------
# Daily sheets


def _current_daily(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(read_table(spark, root, "daily_sheet"), "sheet")


def daily_long_form(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored daily row and day whose cell is a number (zeros included).

    Each day cell is parsed in one projection, then ``unpivot`` (an Expand feeding the filter in
    the same code-generated stage) turns the 31 typed columns into rows.
    """
    d = _current_daily(spark, root)
    keys = ["sheet", "version", "row_seq", "code_key", "branch", "center"]
    days = [str(i + 1) for i in range(len(DAY_COLUMNS))]
    typed = d.select(
        "sheet", "version", "row_seq", code_key("outlet_code").alias("code_key"), "branch", "center",
        *[num(c).alias(day) for c, day in zip(DAY_COLUMNS, days)],
    )
    long = typed.unpivot(keys, days, "day", "units").filter(F.col("units").isNotNull())
    return long.select(*keys, F.col("day").cast("int").alias("day"), "units")


def daily_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows whose stated total is missing or differs from the sum of their day cells."""
    zero = F.lit(0).cast(EXACT)
    day_sum = sum((F.coalesce(num(c).cast(EXACT), zero) for c in DAY_COLUMNS), zero)
    rows = _current_daily(spark, root).select("sheet", "version", "row_seq", "outlet_code", num("total").alias("stated"), day_sum.alias("_exact"))
    differs = F.col("stated").isNull() | (F.col("stated").cast(EXACT) != F.col("_exact"))
    # Copies of a row go last, when few rows are left.
    return rows.filter(differs).dropDuplicates(["sheet", "version", "row_seq"]).select(
        "sheet", "row_seq", "outlet_code", "stated", F.col("_exact").cast("double").alias("day_sum"),
        F.when(F.col("stated").isNull(), F.lit("total_missing")).otherwise(F.lit("total_differs")).alias("reason"),
    )


def daily_peak_day_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per daily sheet and branch: the day with the most units (ties to the earlier day) and the month total."""
    d = _current_daily(spark, root)
    agg = d.groupBy("sheet", "branch").agg(*[_sum0(num(c)).alias(c) for c in DAY_COLUMNS])
    best = F.array_max(F.array(*[F.struct(F.col(c).alias("u"), F.lit(-(i + 1)).alias("neg_day")) for i, c in enumerate(DAY_COLUMNS)]))
    month = sum((F.col(c).cast(EXACT) for c in DAY_COLUMNS), F.lit(0).cast(EXACT)).cast("double")
    return agg.select(
        "sheet", "branch", (-best["neg_day"]).cast("int").alias("peak_day"), best["u"].alias("peak_units"), month.alias("month_units")
    )


# ---------------------------------------------------------------------------------------------
# Partner and cohort sheets


def partner_contract_expiry(spark: SparkSession, root: str, within_days: int = 90) -> DataFrame:
    """Partner outlets whose contract (full ISO end date) ends within ``within_days`` or has ended."""
    p = current_rows(read_table(spark, root, "partner_sheet"))
    t = clean("contract_end")
    end = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    # The reference day is the upload's calendar day in UTC, whatever the session time zone.
    tz = spark.conf.get("spark.sql.session.timeZone")
    ref = F.to_date(F.to_utc_timestamp("uploaded_at", tz))
    rows = p.select("version", "row_seq", "outlet_code", "branch", end.alias("end_date"), ref.alias("_ref"))
    rows = rows.withColumn("days_to_end", F.datediff("end_date", "_ref").cast("int"))
    due = rows.filter(F.col("end_date").isNotNull() & (F.col("days_to_end") <= within_days))
    return due.dropDuplicates(["version", "row_seq"]).select(
        "row_seq", "outlet_code", "branch", "end_date", "days_to_end",
        F.when(F.col("days_to_end") < 0, F.lit("expired")).otherwise(F.lit("expiring")).alias("status"),
    )


def active_flag(c: str = "active_flag") -> Column:
    """Active outlet: the flag upper-cased but untrimmed is 'O'."""
    return F.coalesce(F.upper(c) == F.lit("O"), F.lit(False))


def _cohort_states(rows: DataFrame) -> DataFrame:
    return (
        rows.select(code_key("outlet_code").alias("code_key"), "row_seq", "branch", active_flag().alias("_a"))
        .filter(F.col("code_key").isNotNull())
        .groupBy("code_key")
        .agg(F.max("_a").alias("active"), F.min(F.struct("row_seq", "branch")).alias("_first"))
        .select("code_key", F.when(F.col("active"), F.lit("active")).otherwise(F.lit("inactive")).alias("state"), F.col("_first.branch").alias("branch"))
    )


def cohort_transition(spark: SparkSession, root: str, cohort: str = "전월가동(무선)") -> DataFrame:
    """Per branch: outlets moving between active, inactive and absent across the cohort's two newest uploads."""
    rows = read_table(spark, root, "cohort_sheet").filter(F.col("cohort") == F.lit(cohort))
    prev = _cohort_states(rows_of_rank(rows, 2)).select("code_key", F.col("state").alias("from_state"), F.col("branch").alias("_pb"))
    cur = _cohort_states(rows_of_rank(rows, 1)).select(
        "code_key", F.col("state").alias("to_state"), F.col("branch").alias("_cb"), F.lit(True).alias("_in_cur")
    )
    j = prev.join(cur, "code_key", "full_outer")
    branch = F.when(F.col("_in_cur").isNotNull(), F.col("_cb")).otherwise(F.col("_pb"))
    return (
        j.select(
            branch.alias("branch"),
            F.coalesce("from_state", F.lit("absent")).alias("from_state"),
            F.coalesce("to_state", F.lit("absent")).alias("to_state"),
        )
        .groupBy("branch", "from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("outlets"))
    )


# ---------------------------------------------------------------------------------------------
# Notice board and accounts


def board_activity_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per display name: posts, replies, attachments, first and last post time."""
    from outletlens.functions import parse_string_list

    posts = read_table(spark, root, "board_messages").groupBy("user").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.size(parse_string_list("image_filenames"))).cast("bigint").alias("attachments"),
        F.min("time").alias("first_post"),
        F.max("time").alias("last_post"),
    )
    replies = read_table(spark, root, "board_replies").groupBy("user").agg(F.count(F.lit(1)).alias("replies"))
    j = posts.join(replies, "user", "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "user",
        F.coalesce("posts", zero).alias("posts"),
        F.coalesce("replies", zero).alias("replies"),
        F.coalesce("attachments", zero).alias("attachments"),
        "first_post",
        "last_post",
    )


def signup_backlog_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests not yet holding an account, per (team1, team2), with the oldest and newest."""
    pending = pending_requests(read_table(spark, root, "signup_requests"))
    staff = read_table(spark, root, "staff_roster").select(F.col("emp_id").alias("username"))
    backlog = pending.join(staff, "username", "left_anti")
    return backlog.groupBy("team1", "team2").agg(
        F.count(F.lit(1)).alias("waiting"), F.min("created_at").alias("oldest"), F.max("created_at").alias("newest")
    )


# ---------------------------------------------------------------------------------------------
# Trends and rankings


def model_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Units per model in every stored model-sheet upload, with the change from the upload before.

    Units are whole-number totals per row (unparsable or blank as 0), copies included; models are
    trimmed and blank models dropped. ``prev_units`` is the model's units in the previous stored
    upload (0 when it sold nothing there, NULL for the first upload); ``change`` is the difference.
    """
    ms = read_table(spark, root, "model_sales_sheet")
    ranks = version_rank_asc(ms)
    rows = ms.select(
        "version",
        clean("model").alias("model"),
        code_key("outlet_code").alias("code_key"),
        F.coalesce(num("total").try_cast("bigint"), F.lit(0).cast("bigint")).alias("u"),
    ).filter(_nonblank_key(F.col("model")))
    per = rows.groupBy("version", "model").agg(F.sum("u").alias("units"), F.countDistinct("code_key").alias("outlets"))
    per = per.join(F.broadcast(ranks), "version")
    prev = per.select("model", (F.col("_rank") + 1).alias("_rank"), F.col("units").alias("_prev"))
    j = per.join(prev, ["model", "_rank"], "left")
    prev_units = F.when(F.col("_rank") > 1, F.coalesce(F.col("_prev"), F.lit(0).cast("bigint")))
    return j.select(
        "version", "uploaded_at", "model", "units", "outlets", prev_units.alias("prev_units"),
        (F.col("units") - F.coalesce(prev_units, F.lit(0).cast("bigint"))).alias("change"),
    )


def version_rank_asc(df: DataFrame) -> DataFrame:
    """(version, uploaded_at, _rank) with rank 1 for the oldest stored version; one row per version."""
    versions = df.groupBy("version").agg(F.max("uploaded_at").alias("uploaded_at"))
    return versions.withColumn("_rank", F.row_number().over(Window.orderBy("version")))


def center_attainment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Partner attainment per center of the current partner sheet, ranked within its branch.

    attainment = 100 * (wireless + credited MIT) / target over the center's sums, one decimal
    half-even, NULL unless the target is positive; rank 1 is the best center of the branch (NULL
    attainment last, ties by center).
    """
    p = current_rows(read_table(spark, root, "partner_sheet"))
    rows = p.select(
        "branch", "center", code_key("outlet_code").alias("code_key"),
        num("target").alias("target"), num("wireless").alias("wireless"), num("mit_credited").alias("mit_credited"),
    )
    agg = rows.groupBy("branch", "center").agg(
        F.countDistinct("code_key").alias("partners"),
        _sum0(F.col("target")).alias("target"),
        (_sum0(F.col("wireless")) + _sum0(F.col("mit_credited"))).alias("achieved"),
    )
    rated = agg.withColumn("attainment", ratio_percent(F.col("achieved"), F.col("target")))
    # One row per center: the window partitions hold one branch's centers.
    w = Window.partitionBy("branch").orderBy(F.col("attainment").desc_nulls_last(), F.col("center").asc_nulls_last())
    return rated.select("branch", "center", "partners", "target", "achieved", "attainment", F.row_number().over(w).cast("int").alias("rank"))


# The two previous-month activity cohorts and the previous-month sales column their flag describes.
FLAGGED_SALES_COLUMNS = {"전월가동(무선)": "prev_wireless", "전월가동(유선)": "prev_wired"}


def flag_conflicts(cohorts: DataFrame) -> DataFrame:
    """Outlets whose activity flag disagrees with their own previous-month sales.

    Per current upload of each previous-month cohort and normalised outlet code (blank codes
    skipped): ``active`` when any of its rows carries the flag, ``prev_units`` the exact sum of the
    cohort's sales column (unparsable cells ignored, 0 when none), ``rows`` its rows, copies
    included, and ``branch`` that of its first row. Only conflicts are returned: flagged active with
    no sales (``active_without_sales``) or not flagged with sales (``inactive_with_sales``).
    One aggregate on (cohort, version, code), which combines map-side for a hot code.
    """
    current = current_rows(cohorts.filter(F.col("cohort").isin(list(FLAGGED_SALES_COLUMNS))), "cohort")
    units = F.lit(None).cast("double")
    for cohort, column in FLAGGED_SALES_COLUMNS.items():
        units = F.when(F.col("cohort") == F.lit(cohort), num(column)).otherwise(units)
    rows = current.select(
        "cohort", "version", code_key("outlet_code").alias("code_key"), "row_seq", "branch",
        active_flag().alias("_a"), units.alias("_u"),
    ).filter(F.col("code_key").isNotNull() & (F.col("code_key") != F.lit("")))
    per = rows.groupBy("cohort", "version", "code_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_a").alias("active"),
        exact_sum("_u").alias("prev_units"),
        F.min(F.struct("row_seq", "branch")).alias("_first"),
    )
    conflict = F.when(F.col("active") & (F.col("prev_units") <= 0), F.lit("active_without_sales")).when(
        ~F.col("active") & (F.col("prev_units") > 0), F.lit("inactive_with_sales")
    )
    return per.select(
        "cohort", "version", "code_key", F.col("_first.branch").alias("branch"), "rows", "active", "prev_units",
        conflict.alias("conflict"),
    ).filter(F.col("conflict").isNotNull())


def cohort_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Activity flags of the current previous-month cohorts that contradict the sales beside them."""
    return flag_conflicts(read_table(spark, root, "cohort_sheet"))


def activity_trend(cohorts: DataFrame) -> DataFrame:
    """Active outlets per branch in every stored upload of every cohort.

    An outlet is a normalised code (blank codes skipped) of one cohort upload; it is active when
    any of its rows carries the flag and belongs to the branch of its first row. Per (cohort,
    version, branch): ``outlets``, ``active``, ``inactive`` and ``rate`` = 100 * active / outlets,
    one decimal half-even. The first aggregate reduces rows to outlets map-side, the second runs
    over one row per outlet and upload.
    """
    outlets = (
        cohorts.select(
            "cohort", "version", "uploaded_at", code_key("outlet_code").alias("code_key"), "row_seq", "branch",
            active_flag().alias("_a"),
        )
        .filter(F.col("code_key").isNotNull() & (F.col("code_key") != F.lit("")))
        .groupBy("cohort", "version", "code_key")
        .agg(F.max("uploaded_at").alias("uploaded_at"), F.max("_a").alias("_a"), F.min(F.struct("row_seq", "branch")).alias("_first"))
    )
    per = outlets.groupBy("cohort", "version", F.col("_first.branch").alias("branch")).agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("outlets"),
        F.count_if(F.col("_a")).alias("active"),
    )
    return per.select(
        "cohort", "version", "uploaded_at", "branch", "outlets", "active",
        (F.col("outlets") - F.col("active")).alias("inactive"),
        ratio_percent(F.col("active"), F.col("outlets")).alias("rate"),
    )


def cohort_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Activity per branch across all stored cohort uploads, to follow the active rate over months."""
    return activity_trend(read_table(spark, root, "cohort_sheet"))
