"""Replaying the directory edit log in arrival order.

An edit only ever matches rows whose trimmed, upper-cased outlet code is its own, so outlets are
independent: each outlet's rows and edits are folded together, edit by edit, in the order of
``edit_id``. How the log is cut into batches therefore doesn't change the result. Outlets between which
a patch moves a row, by giving it another code, are folded as one.

Each new directory version keeps the edits it added beside it. A restarted replay applies those edits
that no finished version has, whether it was stopped or the log has grown since. An edit that arrives
after later ones were applied still takes its place in the order: the directory is then built again
from the version that the replay started from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions import clean, code_key
from outletlens.operators import directory as ops
from outletlens.operators.ordering import assign_positions
from outletlens.sources.tables import DIRECTORY, DIRECTORY_COLUMNS, current_rows, read_table
from outletlens.sources.warehouse import list_dir, path_exists, read_version, run_dir, scratch_table, write_version

BATCH_EDITS = 100_000
FILLED = ("outlet_name", "emp_id", "emp_name", "branch", "address")  # what an upsert changes in a row it finds
PLACED = pa.schema([("grp", pa.int32()), ("ord", pa.int64()), *[(c, pa.string()) for c in DIRECTORY_COLUMNS]])
PLACED_TYPES = "grp int, ord long, " + ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS)
_ROWS_AT_ONCE = 10_000


def _key(row: dict) -> str:
    return (row["clean"]["outlet_code"] or "").upper()


def apply_edit(rows: list[dict], edit: dict) -> list[dict]:
    """An outlet's rows after one of its edits.

    Rows and edits have each column as stored and, under ``clean``, trimmed. ``place`` orders rows: prepended
    ones come first, the newest before the others, and appended ones last.
    """
    own, trimmed = edit["clean"], {c: edit["clean"][c] or "" for c in DIRECTORY_COLUMNS}
    match edit["action"]:
        case "upsert":
            found = [r for r in rows if r["clean"]["outlet_code"] == own["outlet_code"] and r["clean"]["center"] == own["center"] and None not in (own["outlet_code"], own["center"])]
            for row in found:
                row |= {c: own[c] for c in FILLED} | {"clean": row["clean"] | {c: own[c] for c in FILLED}}
            if not found:
                rows.append(own | {"clean": own, "place": (2, edit["edit_id"])})
        case "replace":
            found = [r for r in rows if r["outlet_code"] == trimmed["outlet_code"]]
            for row in found:
                row |= trimmed | {"clean": trimmed}
            if not found:
                rows.append(trimmed | {"clean": trimmed, "place": (2, edit["edit_id"])})
        case "patch" if edit["field"] in DIRECTORY_COLUMNS and own["outlet_code"] is not None:
            row = min((r for r in rows if _key(r) == _key(edit)), key=lambda r: r["place"], default=None)
            if row is not None:
                row["clean"] = row["clean"] | {edit["field"]: edit["value"]}
                row |= row["clean"]
        case "prepend":
            rows.append({c: edit[c] or "" for c in DIRECTORY_COLUMNS} | {"clean": trimmed, "place": (0, -edit["edit_id"])})
        case "delete" if edit["outlet_code"] is not None:
            rows = [r for r in rows if (r["outlet_code"] or "").lower() != edit["outlet_code"].lower()]
    return rows


def fold_outlets(rows: DataFrame, edits: DataFrame, fold: Callable[[list[dict], list[dict]], Iterable[tuple]], schema: pa.Schema, types: str) -> DataFrame:
    """``fold`` of each outlet's rows and edits, as :func:`by_outlet` gives them; both are in their order and as :func:`apply_edit` takes them.

    It returns tuples of ``schema``, which ``types`` states for Spark. Most outlets have few edits, so a task takes many
    outlets at a time to Python; it holds one of them whole.
    """
    row, edit = (F.struct(*[c for c in df.columns if c != "key"]) for df in (rows, edits))
    both = rows.select("key", row.alias("row")).unionByName(edits.select("key", edit.alias("edit")), allowMissingColumns=True)

    def outlets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        found = (one for batch in batches for one in batch.to_pylist())
        for _, group in groupby(found, key=lambda one: one["key"]):
            own, changes = [], []
            for one in group:
                if one["row"] is not None:
                    own.append(one["row"] | {"place": (one["row"]["grp"], one["row"]["ord"])})
                else:
                    changes.append(one["edit"])
            yield from fold(sorted(own, key=lambda r: r["place"]), sorted(changes, key=lambda e: (e["edit_id"] is None, e["edit_id"])))

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = outlets(batches)
        while some := list(islice(results, _ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)

    return both.repartition("key").sortWithinPartitions("key").mapInArrow(folded, types)


def _fold(rows: list[dict], edits: list[dict]) -> list[tuple]:
    for edit in edits:
        rows = apply_edit(rows, edit)
    return [(*r["place"], *[r[c] for c in DIRECTORY_COLUMNS]) for r in rows]


def _with_clean(df: DataFrame, *more: F.Column) -> DataFrame:
    return df.select(*more, *DIRECTORY_COLUMNS, F.struct(*[clean(c).alias(c) for c in DIRECTORY_COLUMNS]).alias("clean"), F.coalesce(code_key("outlet_code"), F.lit("")).alias("key"))


def _moved_codes(edits: DataFrame) -> DataFrame | None:
    """key and together: one name for all codes between which patches move rows. None if no patch does."""
    moves = edits.filter("action = 'patch' and field = 'outlet_code'").select(code_key("outlet_code").alias("a"), code_key("value").alias("b")).filter("a != '' and b != '' and a != b")
    edges = scratch_table(moves.union(moves.select("b", "a")).distinct(), "moved_codes")
    if edges.isEmpty():
        return None
    names = edges.select(F.col("a").alias("key"), F.col("a").alias("together")).distinct()
    while True:  # as often as the longest chain of moves has links
        near = edges.join(names, F.col("b") == F.col("key")).groupBy("a").agg(F.min("together").alias("near"))
        step = names.join(near, F.col("key") == F.col("a")).select("key", F.least("together", "near").alias("together"), (F.col("near") < F.col("together")).alias("changed"))
        step = scratch_table(step, "moved_codes")
        names = step.drop("changed")
        if step.filter("changed").isEmpty():
            return names


def by_outlet(directory: DataFrame, edits: DataFrame, *more: F.Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows without edits, rows with edits, edits): the latter two with ``key``, the same for all that must be folded together.

    ``more`` are further columns of the edits to keep. Rows without a code match no edit.
    """
    current = directory.select(F.lit(1).alias("grp"), F.col("row_seq").cast("bigint").alias("ord"), *DIRECTORY_COLUMNS)
    edits = edits.dropDuplicates(["edit_id"])
    rows = _with_clean(current, F.col("grp"), F.col("ord"))
    some = _with_clean(edits, F.col("edit_id"), F.col("action"), F.col("field"), clean("value").alias("value"), *more)
    moved = _moved_codes(edits)
    if moved is not None:
        rows, some = (df.join(moved, "key", "left").withColumn("key", F.coalesce("together", "key")).drop("together") for df in (rows, some))
    touched = some.select("key").filter("key != ''").distinct()
    return rows.join(touched, "key", "left_anti").select(*current.columns), rows.join(touched, "key", "left_semi"), some


def apply_edit_batch(directory: DataFrame, edits: DataFrame) -> DataFrame:
    """The directory after the edits in arrival order, with ``row_seq`` = new 1-based row order.

    Only outlets with edits are grouped; all other rows pass through.
    """
    rest, rows, edits = by_outlet(directory, edits)
    current = rest.unionByName(fold_outlets(rows, edits, _fold, PLACED, PLACED_TYPES))
    order = [F.col("grp"), F.col("ord"), *[F.col(c).asc_nulls_first() for c in DIRECTORY_COLUMNS]]
    return assign_positions(current, order, name="row_seq").select("row_seq", *DIRECTORY_COLUMNS)


def _versions(path: str) -> list[int]:
    """Finished versions of the table at ``path``: version folders holding a ``_SUCCESS`` marker."""
    return sorted(int(n.split("=", 1)[1]) for n in list_dir(path) if n.startswith("version=") and path_exists(f"{path}/{n}/_SUCCESS"))


def _applied(spark: SparkSession, target: str) -> DataFrame | None:
    """The edits that the finished versions at ``target`` hold."""
    done = _versions(target)
    return spark.read.parquet(*[f"{target}_edits/version={v}" for v in done]) if done else None


def _pending(edits: DataFrame, applied: DataFrame | None) -> DataFrame:
    return edits if applied is None else edits.join(applied.select("edit_id"), "edit_id", "left_anti").select(*edits.columns)


def apply_edits(spark: SparkSession, edits: DataFrame, base: DataFrame, target: str) -> DataFrame:
    """Apply those of ``edits`` that the directory at ``target`` lacks, as its next version; returns the newest version.

    ``base`` is the directory that the first version at ``target`` starts from; its version is kept beside the
    table, so that a later call with a newer base goes on from the same one.
    """
    start_path = f"{target}_start"
    if not path_exists(f"{start_path}/_SUCCESS"):
        base.agg(F.max("version").alias("version")).coalesce(1).write.mode("overwrite").parquet(start_path)
    start = int(spark.read.parquet(start_path).first()[0])
    done, applied = _versions(target), _applied(spark, target)
    first = base.filter(F.col("version") == start)
    current = read_version(spark, target, done[-1]) if done else first
    version = (done[-1] if done else start) + 1
    edits_path = f"{target}_edits/version={version}"
    _pending(edits, applied).write.mode("overwrite").parquet(edits_path)  # its version isn't finished yet
    fresh = spark.read.schema(edits.schema).parquet(edits_path)
    earliest = fresh.agg(F.min("edit_id")).first()[0]
    if earliest is None:
        return current
    if applied is not None and earliest < applied.agg(F.max("edit_id")).first()[0]:
        current, fresh = first, fresh.unionByName(applied)
    return write_version(apply_edit_batch(current, fresh), target, version, replace=True)


def replay_edit_log(
    spark: SparkSession, root: str, target: str | None = None, batch_edits: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Replay the edit log on the current directory; returns the directory after the last edit applied.

    ``target`` is the directory table written to; rerunning with the same ``target`` applies the edits that
    it lacks. ``batch_edits`` bounds the edits of one version and ``max_batches`` the work of one call. As each version
    holds the whole directory, a version takes as many edits as the directory has rows, or 100,000 if that is more:
    all versions together then grow with the log and the directory, not with their product.
    """
    target = target or f"{run_dir(spark, 'apply_directory_edit_log')}/{DIRECTORY}"
    base = current_rows(read_table(spark, root, DIRECTORY))
    ops.require_rows(base, "directory")
    edits = read_table(spark, root, "directory_edits")
    batch_edits = batch_edits or max(BATCH_EDITS, base.count())
    current = apply_edits(spark, edits.limit(0), base, target)
    pending = _pending(edits, _applied(spark, target)).select("edit_id").distinct()
    numbered = assign_positions(pending, [F.col("edit_id")], name="n", start=0)
    ends = [r[0] for r in numbered.groupBy(F.floor(F.col("n") / batch_edits).alias("batch")).agg(F.max("edit_id").alias("last")).orderBy("batch").select("last").collect()]
    for last in ends[:max_batches]:
        current = apply_edits(spark, edits.filter(F.col("edit_id") <= last), base, target)
    return current.select(F.col("row_seq").alias("position"), *DIRECTORY_COLUMNS)


def apply_directory_edit_log(spark: SparkSession, root: str) -> DataFrame:
    """Replay the edit log into a new directory version (see :func:`replay_edit_log`)."""
    return replay_edit_log(spark, root)
