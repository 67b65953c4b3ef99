"""The outlet directory over time: who owned an outlet from when to when, and what each day's edits changed.

Both follow the edits outlet by outlet, as the replay of the edit log does, and keep only what an edit changed.
Outlets without edits are never grouped.
"""

from __future__ import annotations

import datetime
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.functions import clean
from outletlens.operators.ordering import assign_positions
from outletlens.plans.edit_log import PLACED, PLACED_TYPES, apply_edit, by_outlet, fold_outlets
from outletlens.plans.outlet_history import owners_by_version
from outletlens.sources.tables import DIRECTORY, DIRECTORY_COLUMNS, current_directory, current_rows, read_table
from outletlens.sources.warehouse import run_dir, write_table

_OWNER_CHANGE = pa.schema([("code_key", pa.string()), ("edit_id", pa.int64()), ("at", pa.int64()), ("emp_id", pa.string())])
_DAY_CHANGE = pa.schema([("edit_date", pa.date32()), *PLACED, ("change", pa.int64())])
_DAY = 86_400_000_000  # microseconds


def _owners(rows: list[dict]) -> dict[str, str]:
    """The owner of each outlet code: of its rows with an owner, the first one's."""
    found = {}
    for row in sorted(rows, key=lambda r: r["place"]):
        code, owner = row["clean"]["outlet_code"], row["clean"]["emp_id"]
        if code and owner:
            found.setdefault(code.upper(), owner)
    return found


def _owner_changes(rows: list[dict], edits: list[dict]) -> list[tuple]:
    before, out = _owners(rows), []
    for edit in edits:
        rows = apply_edit(rows, edit)
        now = _owners(rows)
        out += [(code, edit["edit_id"], edit["at"], now.get(code)) for code in before.keys() | now.keys() if before.get(code) != now.get(code)]
        before = now
    return out


def owner_periods(directory: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per outlet and unbroken time with one owner, over all uploads of ``directory`` and then each of ``edits``.

    Edits apply to the newest upload. A period ends when another owner follows or none; ``to_at`` is null while it lasts.
    """
    uploads = directory.groupBy("version").agg(F.min("uploaded_at").alias("at"))
    uploads = uploads.withColumn("upload", F.row_number().over(Window.orderBy("version")))  # one row per upload
    owned = owners_by_version(directory).join(uploads, "version").select("code_key", "upload", "emp_id")
    # An outlet that the next upload lacks has no owner there.
    states = owned.unionByName(owned.select("code_key", (F.col("upload") + 1).alias("upload"), F.lit(None).cast("string").alias("emp_id")))
    states = states.groupBy("code_key", "upload").agg(F.max("emp_id").alias("emp_id")).join(uploads, "upload")
    _, rows, some = by_outlet(current_rows(directory), edits, F.unix_micros("edited_at").alias("at"))
    changes = fold_outlets(rows, some, _owner_changes, _OWNER_CHANGE, "code_key string, edit_id long, at long, emp_id string")
    changes = changes.withColumn("at", F.timestamp_micros("at")).withColumn("version", F.lit(directory.agg(F.max("version")).scalar()))
    states = states.select("code_key", "version", F.lit(None).cast("long").alias("edit_id"), "at", "emp_id").unionByName(changes)
    in_order = Window.partitionBy("code_key").orderBy("version", F.col("edit_id").asc_nulls_first())
    turns = states.withColumn("before", F.lag("emp_id").over(in_order)).filter(~F.col("before").eqNullSafe(F.col("emp_id")))
    periods = turns.withColumn("to_at", F.lead("at").over(in_order)).filter("emp_id is not null")
    return periods.select("code_key", F.col("version").alias("from_version"), F.col("edit_id").alias("from_edit_id"), "emp_id", F.col("at").alias("from_at"), "to_at")


def outlet_owner_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the owners of all outlets over time to ``target`` (see :func:`owner_periods`)."""
    periods = owner_periods(read_table(spark, root, DIRECTORY), read_table(spark, root, "directory_edits"))
    return write_table(periods, target or f"{run_dir(spark, 'outlet_owner_history')}/owners")


def _day_changes(start: list[dict], edits: list[dict]) -> list[tuple]:
    content = lambda rows: Counter((*r["place"], *[r[c] for c in DIRECTORY_COLUMNS]) for r in rows)
    rows, done, before, out = [dict(r) for r in start], [], content(start), []
    for day in sorted({e["day"] for e in edits}):
        due = [e for e in edits if e["day"] <= day]
        if due[: len(done)] != done:  # an edit came late and belongs between those of earlier days
            rows, done = [dict(r) for r in start], []
        for edit in due[len(done) :]:
            rows = apply_edit(rows, edit)
        done, now = due, content(rows)
        out += [(datetime.date.fromordinal(719_163 + day), *row, now[row] - before[row]) for row in now.keys() | before.keys() if now[row] != before[row]]
        before = now
    return out


def daily_changes(directory: DataFrame, edits: DataFrame) -> DataFrame:
    """For each UTC date with edits, the rows that came (change 1 or more) and went (-1 or less), with their places.

    An edit counts from the date it names, also if it arrived later; edits of all dates so far apply in order of arrival.
    """
    _, rows, some = by_outlet(directory, edits, F.floor(F.unix_micros("edited_at") / _DAY).alias("day"))
    return fold_outlets(rows, some, _day_changes, _DAY_CHANGE, f"edit_date date, {PLACED_TYPES}, change long")


def directory_on(directory: DataFrame, changes: DataFrame, date: datetime.date) -> DataFrame:
    """The directory of ``date`` in row order, from the rows it started with and the stored changes."""
    start = directory.select(F.lit(1).alias("grp"), F.col("row_seq").cast("bigint").alias("ord"), *DIRECTORY_COLUMNS, F.lit(1).cast("long").alias("change"))
    rows = start.unionByName(changes.filter(F.col("edit_date") <= F.lit(date)).select(*PLACED.names, "change"))
    rows = rows.groupBy(*PLACED.names).agg(F.sum("change").alias("copies")).filter("copies > 0")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return assign_positions(rows.select(*PLACED.names), [F.col(c).asc_nulls_first() for c in PLACED.names]).select("position", *DIRECTORY_COLUMNS)


def directory_daily_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store each day's changed directory rows at ``target``, a folder per day; returns how many rows of each content came or went.

    Unchanged rows are not written: :func:`directory_on` reads any day's directory from the start and the changes.
    """
    changes = daily_changes(current_directory(spark, root), read_table(spark, root, "directory_edits"))
    path = target or f"{run_dir(spark, 'directory_daily_changes')}/changes"
    stored = write_table(changes.hint("rebalance", "edit_date"), path, partition_by=["edit_date"])
    cells = [clean(c).alias(c) for c in DIRECTORY_COLUMNS]
    return stored.groupBy("edit_date", *cells).agg(F.sum("change").alias("change")).filter("change != 0")
