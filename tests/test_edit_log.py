"""Replaying directory edits: worked examples, any batch size, and edits that arrive after a finished replay."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from outletlens.plans import edit_log
from outletlens.plans.edit_log import PLACED, PLACED_TYPES, apply_edit_batch, apply_edits, by_outlet, fold_outlets, replay_edit_log
from outletlens.sources.tables import DIRECTORY_COLUMNS, current_rows, read_table
from outletlens.sources.warehouse import list_dir

EDITS = "edit_id long, action string, outlet_code string, center string, outlet_name string, emp_id string, emp_name string, branch string, address string, field string, value string"


def _edit(edit_id, action, code, name=None, field=None, value=None):
    return (edit_id, action, code, "C", name, None, None, None, None, field, value)


def _apply(spark, *edits):
    rows = [(1, " a1 ", "old", "B", "C", "", "", ""), (2, "A1", "second", "B", "C", "", "", ""), (3, "B2", "other", "B", "C", "", "", ""), (4, None, "no code", "B", "C", "", "", "")]
    directory = spark.createDataFrame(rows, "row_seq long, " + ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS))
    out = apply_edit_batch(directory, spark.createDataFrame(edits, EDITS)).orderBy("row_seq").collect()
    return [(r.outlet_code, r.outlet_name) for r in out]


def test_edits_of_one_outlet_follow_their_order(spark):
    rest = [("B2", "other"), (None, "no code")]
    delete, upsert = _edit(5, "delete", "a1"), lambda i: _edit(i, "upsert", "A1", "new")
    assert _apply(spark, delete, upsert(6)) == [(" a1 ", "old"), *rest, ("A1", "new")]
    assert _apply(spark, upsert(4), delete) == [(" a1 ", "old"), *rest]
    assert _apply(spark, _edit(1, "patch", "A1", field="outlet_code", value="Z9"), _edit(2, "replace", "Z9", "moved"), _edit(3, "prepend", "N", "top")) == [
        ("N", "top"), ("Z9", "moved"), ("A1", "second"), *rest]


def test_a_task_takes_many_outlets_and_keeps_each_together(spark):
    rows = [(i, f"K{i % 3}", f"row {i}", "B", "C", "", "", "") for i in range(30)]
    directory = spark.createDataFrame(rows, "row_seq long, " + ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS))
    edits = spark.createDataFrame([_edit(i, "patch", f"k{i % 3}", field="center", value="C") for i in range(30)], EDITS)
    _, some, changes = by_outlet(directory, edits)
    told = lambda own, edits: [(len(own), len(edits), own[0]["clean"]["outlet_code"], *[str([e["edit_id"] for e in edits] == sorted(e["edit_id"] for e in edits))] * 6)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)  # an outlet's rows come in several batches
    try:
        found = fold_outlets(some, changes, told, PLACED, PLACED_TYPES).select("grp", "ord", "outlet_code", "center").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == [(10, 10, "K0", "True"), (10, 10, "K1", "True"), (10, 10, "K2", "True")]


@pytest.fixture(scope="module")
def whole(spark, data_dir):
    return sorted(map(str, replay_edit_log(spark, os.path.join(data_dir, "sf0.001")).collect()))


def test_batches_and_stops_change_nothing(spark, data_dir, whole):
    root = os.path.join(data_dir, "sf0.001")
    target = tempfile.mkdtemp(prefix="replay-") + "/d"
    replay_edit_log(spark, root, target=target, batch_edits=8, max_batches=1)
    assert sorted(map(str, replay_edit_log(spark, root, target=target, batch_edits=8).collect())) == whole
    assert sorted(map(str, replay_edit_log(spark, root, target=target).collect())) == whole


def test_late_edits_take_their_place(spark, tmp_path):
    rows = [(1, 7, "A1", "old", "B", "C", "", "", ""), (2, 7, "B2", "other", "B", "C", "", "", "")]
    base = spark.createDataFrame(rows, "row_seq long, version long, " + ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS))
    arrivals = [[_edit(1, "upsert", "N", "new"), _edit(5, "patch", "A1", field="outlet_name", value="fifth")],
                [_edit(3, "patch", "A1", field="outlet_name", value="third"), _edit(4, "patch", "B2", field="outlet_name", value="fourth")], [_edit(2, "delete", "N")]]
    wanted = [["fifth", "other", "new"], ["fifth", "fourth", "new"], ["fifth", "fourth"]]
    for edits, want in zip(arrivals, wanted, strict=True):
        for _ in range(2):  # an arrival that is repeated after a stop changes nothing
            got = apply_edits(spark, spark.createDataFrame(edits, EDITS), base, f"{tmp_path}/d")
        assert [r.outlet_name for r in got.orderBy("row_seq").collect()] == want


def test_edits_after_a_finished_replay_are_applied(spark, data_dir, tmp_path, whole):
    root = os.path.join(data_dir, "sf0.001")
    current_rows(read_table(spark, root, "outlet_directory")).write.parquet(f"{tmp_path}/outlet_directory.parquet")
    edits = read_table(spark, root, "directory_edits")
    edits.filter("edit_id % 9 != 0 and edit_id < 15").write.parquet(f"{tmp_path}/directory_edits.parquet")
    target = f"{tmp_path}/d"
    replay_edit_log(spark, str(tmp_path), target=target)
    replay_edit_log(spark, str(tmp_path), target=target)
    edits.filter(F.col("edit_id") >= 15).write.mode("append").parquet(f"{tmp_path}/directory_edits.parquet")
    late = replay_edit_log(spark, str(tmp_path), target=target)
    at_once = replay_edit_log(spark, str(tmp_path))
    assert sorted(map(str, late.collect())) == sorted(map(str, at_once.collect()))


def test_a_long_log_writes_the_directory_once(spark, data_dir, tmp_path, whole, monkeypatch):
    monkeypatch.setattr(edit_log, "BATCH_EDITS", 3)  # fewer than there are edits, which are fewer than the rows
    rows = replay_edit_log(spark, os.path.join(data_dir, "sf0.001"), target=f"{tmp_path}/d").collect()
    assert sorted(map(str, rows)) == whole
    assert len(list_dir(f"{tmp_path}/d")) == 1
