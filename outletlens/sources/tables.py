"""Stored tables and their current snapshots.

Every sheet table holds all uploaded versions of a sheet; the highest ``version`` of a sheet is
its current copy and older versions are kept but never read by the reports. Tables that hold
several sheets name them in a column (``sheet`` for the daily sheets, ``cohort`` for the outlet
cohorts), and each sheet has its own current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTITY = ["emp_id", "emp_name", "branch", "center", "outlet_code", "outlet_name"]
DIRECTORY_COLUMNS = ["outlet_code", "outlet_name", "branch", "center", "emp_id", "emp_name", "address"]

DIRECTORY = "outlet_directory"

# Sales sheet tables and the column naming the sheet inside each (None: one sheet per table).
SALES_TABLES: dict[str, str | None] = {
    "overview_sheet": None,
    "model_sales_sheet": None,
    "partner_sheet": None,
    "daily_sheet": "sheet",
    "cohort_sheet": "cohort",
}

# Sheet names as uploaded.
WIRELESS_DAILY_SHEET = "일자별무선"
WIRED_DAILY_SHEETS = [
    "신규+약갱개통",
    "신규개통I+T",
    "신규개통I",
    "신규개통T",
    "약갱개통",
    "신규접수I+T",
    "신규접수I",
    "신규접수T",
]
BRANCHES = ["가람지사", "누리지사", "다온지사", "라온지사", "미르지사", "벼리지사", "아라지사", "한솔지사"]
COHORTS = ["전월가동(무선)", "전월가동(유선)", "2개월(무선)", "2개월(유선)", "전월신규점"]
DAY_COLUMNS = [f"day_{d:02d}" for d in range(1, 32)]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def current_rows(df: DataFrame, sheet_col: str | None = None) -> DataFrame:
    """Rows of the highest version, per sheet when ``sheet_col`` is given; copies included.

    The current versions (one per sheet) reach the scan as a scalar subquery on ``version``, which
    prunes the folders of older uploads when the table is partitioned by it. Tables with several
    sheets are then semi-joined on sheet and version; the list of sheets goes to the rows, as a shuffle by sheet would
    bring each sheet to one task.
    """
    if not sheet_col:
        return df.filter(F.col("version") == df.agg(F.max("version")).scalar())
    latest = df.groupBy(sheet_col).agg(F.max("version").alias("version"))
    current = latest.agg(F.collect_set("version")).scalar()
    return df.filter(F.array_contains(current, F.col("version"))).join(F.broadcast(latest), on=[sheet_col, "version"], how="left_semi")


def version_rank(df: DataFrame, sheet_col: str | None = None) -> DataFrame:
    """Distinct versions per sheet with ``rank`` 1 for the newest, 2 for the one before, ...

    One row per stored version, so the window runs over a table whose size is the number of
    uploads, not the number of rows.
    """
    from pyspark.sql import Window

    keys = [sheet_col] if sheet_col else []
    versions = df.select(*keys, "version").distinct()
    w = Window.partitionBy(*keys).orderBy(F.desc("version")) if keys else Window.orderBy(F.desc("version"))
    return versions.withColumn("rank", F.row_number().over(w))


def rows_of_rank(df: DataFrame, rank: int, sheet_col: str | None = None) -> DataFrame:
    """Rows of the ``rank``-th newest version (1 = current) per sheet."""
    keys = [sheet_col] if sheet_col else []
    picked = version_rank(df, sheet_col).filter(F.col("rank") == rank).drop("rank")
    return df.join(picked, on=keys + ["version"], how="left_semi")


def sheet_label(name: str, sheet_col: str | None) -> F.Column:
    """The sheet name of each row: the naming column, or the table name."""
    return F.col(sheet_col) if sheet_col else F.lit(name)


def current_directory(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(read_table(spark, root, DIRECTORY))


def current_sales_sheets(spark: SparkSession, root: str) -> DataFrame | None:
    """All current sales sheets as one long table of (dataset, sheet, identity..., row_seq)."""
    parts = []
    for name, sheet_col in SALES_TABLES.items():
        df = current_rows(read_table(spark, root, name), sheet_col)
        parts.append(
            df.select(
                F.lit(name).alias("dataset"),
                sheet_label(name, sheet_col).alias("sheet"),
                "version",
                "row_seq",
                *IDENTITY,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
