"""Traced directory edits, board pages, partner terms and flat outlet cards: reference SQL and rows worked out by hand."""

import os

import pytest

from outletlens.plans import board_pages, directory_trace
from outletlens.sources.tables import DIRECTORY_COLUMNS
from tests.compare import duckdb_over, normal

JOBS = {
    "board_page_index": board_pages, "directory_upsert_positions": directory_trace, "directory_patch_copies": directory_trace,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    got = getattr(JOBS[name], name)(spark, root)
    want = duckdb_over(root).execute(getattr(JOBS[name], name.upper()))
    assert got.columns == [d[0] for d in want.description]
    assert normal(got.collect()) == normal(want.fetchall())


def test_pages_through_the_index(spark):
    messages = spark.createDataFrame([(i * 3, f"post {i}") for i in range(1, 38)], "id long, text string")
    index = board_pages.page_index(messages, spark.createDataFrame([(111,), (111,), (3,), (4,)], "message_id long"))
    assert [tuple(r) for r in index.orderBy("page").collect()] == [(1, 15, 111, 69, 37, 2), (2, 15, 66, 24, 22, 0), (3, 7, 21, 3, 7, 1)]
    assert [(r.id, r.number) for r in board_pages.posts_of_page(messages, index, 3).orderBy("number").collect()] == [(3 * i, i) for i in range(1, 8)]
    assert board_pages.posts_of_page(messages, index, 4).count() == 0


def _directory(spark, *rows):
    return spark.createDataFrame([(i, code, f"n{i}", "B", center, "", "", "") for i, code, center in rows], "row_seq long, " + ", ".join(f"{c} string" for c in DIRECTORY_COLUMNS))


def test_upserts_match_in_place_or_append_once(spark):
    edits = spark.createDataFrame(
        [(5, "A", "C", "5"), (6, "N", "C", "6"), (7, None, "C", "7"), (8, "N ", "C", " 8"), (9, "a", "C", "9"), (10, None, "C", "10")],
        "edit_id long, outlet_code string, center string, emp_id string")
    got = directory_trace.upsert_positions(_directory(spark, (1, "A ", "C"), (1, "A ", "C"), (2, "A", "D")), edits).orderBy("position").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("A ", "C", "5", False, 5, 5), ("A ", "C", "5", False, 5, 5), ("A", "D", "", False, None, None),
        ("N", "C", "8", True, 6, 8), (None, "C", "7", True, 7, 7), ("a", "C", "9", True, 9, 9), (None, "C", "10", True, 10, 10)]


def test_a_patch_changes_one_copy(spark):
    edits = spark.createDataFrame([(1, " a", "center", " X "), (2, "A", "center", None), (3, "A", "memo", "m"), (4, "Z", "center", "Y")], "edit_id long, outlet_code string, field string, value string")
    got = directory_trace.patch_copies(_directory(spark, (4, "A ", "C"), (4, "A ", "C"), (7, "A", "D"), (9, None, " E")), edits).orderBy("position").collect()
    assert [(r.position, r.row_seq, r.copy, r.outlet_code, r.center, r.patched) for r in got] == [
        (1, 4, 1, "A", None, True), (2, 4, 2, "A", "C", False), (3, 7, 1, "A", "D", False), (4, 9, 1, None, "E", False)]
