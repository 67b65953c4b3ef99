"""What the edit log did to single directory rows: where they stand, and which edits touched them.

Edits of one kind are reduced to those that still show before they meet the directory, so an outlet with many edits
costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions import clean, code_key
from outletlens.operators.ordering import assign_positions
from outletlens.plans.oracle_sql import cur, k, t
from outletlens.sources.tables import DIRECTORY_COLUMNS, current_directory, read_table


def upsert_positions(directory: DataFrame, edits: DataFrame) -> DataFrame:
    """The directory after ``edits`` (upserts by trimmed code and center), each row with the edits that touched it.

    Matched rows keep their places and a key without a row is appended once, where its first edit comes. An edit without
    a code or center matches nothing, so each one appends a row.
    """
    keys = [clean("outlet_code").alias("code"), clean("center").alias("in_center")]
    changes = edits.select(*keys, "edit_id", clean("emp_id").alias("set_emp_id"))
    alone = F.when(F.col("code").isNull() | F.col("in_center").isNull(), F.col("edit_id"))
    changes = changes.groupBy("code", "in_center", alone.alias("alone")).agg(
        F.min("edit_id").alias("first_edit_id"), F.max("edit_id").alias("last_edit_id"), F.max_by(F.struct("set_emp_id"), "edit_id")["set_emp_id"].alias("set_emp_id")).drop("alone")
    rows = directory.select("row_seq", "outlet_code", "center", "emp_id", *keys)
    matched = rows.join(changes, ["code", "in_center"], "left").select(
        F.lit(False).alias("appended"), F.col("row_seq").alias("place"), "outlet_code", "center",
        F.when(F.col("last_edit_id").isNull(), F.col("emp_id")).otherwise(F.col("set_emp_id")).alias("emp_id"), "first_edit_id", "last_edit_id")
    new = changes.join(rows.select("code", "in_center").distinct(), ["code", "in_center"], "left_anti").select(
        F.lit(True).alias("appended"), F.col("first_edit_id").alias("place"), F.col("code").alias("outlet_code"), F.col("in_center").alias("center"),
        F.col("set_emp_id").alias("emp_id"), "first_edit_id", "last_edit_id")
    placed = assign_positions(matched.unionByName(new), [F.col("appended"), F.col("place"), F.col("outlet_code"), F.col("center"), F.col("emp_id")])
    return placed.select("position", "outlet_code", "center", "emp_id", "appended", "first_edit_id", "last_edit_id")


def directory_upsert_positions(spark: SparkSession, root: str) -> DataFrame:
    """The current directory after all upserts of the edit log (see :func:`upsert_positions`)."""
    return upsert_positions(current_directory(spark, root), read_table(spark, root, "directory_edits").filter("action = 'upsert'"))


def patch_copies(directory: DataFrame, edits: DataFrame) -> DataFrame:
    """The directory after ``edits`` (patches of single cells), with copies of a row numbered and patched rows marked.

    A patch goes to the first row of its outlet, and of several copies of that row to the first. The last patch of a cell
    counts; patches of unknown outlets or columns are left out.
    """
    last = edits.filter(F.col("field").isin(DIRECTORY_COLUMNS)).groupBy(code_key("outlet_code").alias("code_key"), "field").agg(F.max_by(F.struct(clean("value").alias("value")), "edit_id").alias("set"))
    changes = last.groupBy("code_key").agg(F.map_from_entries(F.collect_list(F.struct("field", "set"))).alias("changes"))  # a column each at most
    rows = assign_positions(directory.select("row_seq", *DIRECTORY_COLUMNS), [F.col("row_seq"), *[F.col(c) for c in DIRECTORY_COLUMNS]])
    first = rows.groupBy("row_seq").agg(F.min("position").alias("first"))
    target = rows.groupBy(code_key("outlet_code").alias("code_key")).agg(F.min("position").alias("position")).join(changes, "code_key").select("position", "changes")
    found = rows.join(first, "row_seq").join(target, "position", "left")
    change = lambda c: F.try_element_at("changes", F.lit(c))
    cells = [F.when(change(c).isNotNull(), change(c)["value"]).otherwise(clean(c)).alias(c) for c in DIRECTORY_COLUMNS]
    return found.select("position", "row_seq", (F.col("position") - F.col("first") + 1).cast("int").alias("copy"), *cells, F.col("changes").isNotNull().alias("patched"))


def directory_patch_copies(spark: SparkSession, root: str) -> DataFrame:
    """The current directory after all patches of the edit log (see :func:`patch_copies`)."""
    return patch_copies(current_directory(spark, root), read_table(spark, root, "directory_edits").filter("action = 'patch'"))


DIRECTORY_UPSERT_POSITIONS = f"""WITH e AS (
  SELECT edit_id, {t('outlet_code')} AS code, {t('center')} AS ctr, {t('emp_id')} AS set_emp FROM directory_edits WHERE action = 'upsert'),
c AS (SELECT code, ctr, min(edit_id) AS first_edit_id, max(edit_id) AS last_edit_id, first(set_emp ORDER BY edit_id DESC) AS set_emp
  FROM e GROUP BY code, ctr, CASE WHEN code IS NULL OR ctr IS NULL THEN edit_id END),
rows AS (
  SELECT false AS appended, row_seq AS place, outlet_code, center, CASE WHEN last_edit_id IS NULL THEN emp_id ELSE set_emp END AS emp_id, first_edit_id, last_edit_id
  FROM {cur('outlet_directory')} d LEFT JOIN c ON code = {t('outlet_code')} AND ctr = {t('center')}
  UNION ALL SELECT true, first_edit_id, code, ctr, set_emp, first_edit_id, last_edit_id FROM c
  WHERE NOT EXISTS (SELECT 1 FROM {cur('outlet_directory')} d WHERE code = {t('d.outlet_code')} AND ctr = {t('d.center')}))
SELECT row_number() OVER (ORDER BY appended, place) AS position, outlet_code, center, emp_id, appended, first_edit_id, last_edit_id FROM rows"""

_CELL = lambda c: f"""CASE WHEN list_contains(map_keys(p.changes), '{c}') THEN p.changes['{c}'] ELSE {t('d.' + c)} END AS {c}"""

DIRECTORY_PATCH_COPIES = f"""WITH last AS (SELECT {k('outlet_code')} AS code_key, field, first({t('value')} ORDER BY edit_id DESC) AS value FROM directory_edits
  WHERE action = 'patch' AND field IN ({', '.join(f"'{c}'" for c in DIRECTORY_COLUMNS)}) GROUP BY ALL),
changes AS (SELECT code_key, map(list(field), list(value)) AS changes FROM last GROUP BY ALL),
d AS (SELECT *, row_number() OVER (ORDER BY row_seq) AS position, row_number() OVER (PARTITION BY row_seq) AS copy FROM {cur('outlet_directory')} x),
p AS (SELECT min(position) AS position, any_value(changes) AS changes FROM d JOIN changes ON code_key = {k('outlet_code')} GROUP BY code_key)
SELECT d.position, d.row_seq, CAST(row_number() OVER (PARTITION BY d.row_seq ORDER BY d.position) AS INT) AS copy,
  {', '.join(_CELL(c) for c in DIRECTORY_COLUMNS)}, p.position IS NOT NULL AS patched FROM d LEFT JOIN p USING (position)"""
