"""Jobs over the stored snapshots themselves: catalogue, newest copy, JSON exchange and reset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.sources.snapshots import catalog_entries, expand_records, pack_records
from outletlens.sources.tables import DIRECTORY, SALES_TABLES, current_rows, read_table
from outletlens.sources.warehouse import run_dir


def list_sheet_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every stored (dataset, sheet, version) with upload time, row count and whether it is current."""
    tables = {DIRECTORY: None, **SALES_TABLES}
    parts = [catalog_entries(read_table(spark, root, name), name, col) for name, col in tables.items()]
    entries = parts[0]
    for p in parts[1:]:
        entries = entries.unionByName(p)
    # One row per stored version: the window runs over the catalogue, not over sheet rows.
    newest = F.max("version").over(Window.partitionBy("dataset", "sheet"))
    return entries.select("dataset", "sheet", "version", "uploaded_at", "rows", (F.col("version") == newest).alias("is_current"))


def latest_model_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored model-sales snapshot, rows and values unchanged."""
    rows = current_rows(read_table(spark, root, "model_sales_sheet"))
    return rows.select("version", "row_seq", "outlet_code", "model", "total", "new_line", "port_in", "upgrade")


def snapshot_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Pack each partner-sheet version into JSON record arrays, store them, and expand them back."""
    table = read_table(spark, root, "partner_sheet")
    packed = pack_records(table)
    path = f"{run_dir(spark, 'snapshot_json_roundtrip')}/partner_sheet_json"
    packed.write.mode("errorifexists").parquet(path)
    record_schema = table.drop("version", "uploaded_at").schema
    rows = expand_records(spark.read.parquet(path), record_schema)
    return rows.select("version", "position", "row_seq", "outlet_code", "attainment", "bundle_rate", "contract_end", "subsidy")


def reset_sales_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every sales sheet table empty with its schema; report rows before and after.

    ``target`` is the folder receiving the emptied tables (a fresh run folder by default); the
    stored input is never modified. The directory is not touched.
    """
    target = target or run_dir(spark, "reset_sales_snapshots")
    out = []
    for name in SALES_TABLES:
        df = read_table(spark, root, name)
        before = df.count()
        path = f"{target}/{name}.parquet"
        df.limit(0).write.mode("errorifexists").parquet(path)
        after = spark.read.schema(df.schema).parquet(path).count()
        out.append((name, before, after))
    return spark.createDataFrame(out, "dataset string, rows_before bigint, rows_after bigint")
