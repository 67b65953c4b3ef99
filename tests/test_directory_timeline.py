"""Owners over time and stored days of the directory: worked examples, and what both must have in common with a full replay."""

import datetime
import os
from outletlens.plans.directory_timeline import daily_changes, directory_on, owner_periods

ROWS = "version long, uploaded_at timestamp, row_seq long, outlet_code string, emp_id string, outlet_name string, branch string, center string, emp_name string, address string"
EDITS = "edit_id long, edited_at timestamp, action string, outlet_code string, center string, outlet_name string, emp_id string, emp_name string, branch string, address string, field string, value string"


def _at(day, hour=0):
    return datetime.datetime(2026, 1, day, hour)


def _directory(spark, rows):
    return spark.createDataFrame([(v, _at(v), n, code, owner, "o", "B", "C", "", "") for v, n, code, owner in rows], ROWS)


def _edits(spark, rows):
    return spark.createDataFrame([(i, at, action, code, "C", None, owner, None, None, None, field, value) for i, at, action, code, owner, field, value in rows], EDITS)


def test_owner_periods(spark):
    directory = _directory(spark, [
        (1, 1, "a1", "X"), (2, 1, " A1 ", " "), (2, 2, "A1", "X "), (3, 1, "A1", "Y"),  # the first row with an owner counts
        (1, 2, "B2", "X"), (3, 2, "B2", "X"), (1, 3, None, "X"), (1, 4, " ", "X"), (3, 5, "D4", "V")])  # B2 is missing in between
    edits = _edits(spark, [
        (1, _at(5), "patch", "A1", None, "emp_id", "Z"), (2, _at(4), "patch", "a1", None, "emp_name", "same owner"), (3, _at(6), "delete", "B2", None, None, None),
        (4, _at(7), "upsert", "N", "W", None, None), (5, _at(8), "patch", "D4", None, "outlet_code", "E5"), (6, _at(9), "patch", "E5", None, "emp_id", "U")])
    got = {tuple(r) for r in owner_periods(directory, edits).collect()}
    assert got == {
        ("A1", 1, None, "X", _at(1), _at(3)), ("A1", 3, None, "Y", _at(3), _at(5)), ("A1", 3, 1, "Z", _at(5), None),
        ("B2", 1, None, "X", _at(1), _at(2)), ("B2", 3, None, "X", _at(3), _at(6)), ("N", 3, 4, "W", _at(7), None),
        ("D4", 3, None, "V", _at(3), _at(8)), ("E5", 3, 5, "V", _at(8), _at(9)), ("E5", 3, 6, "U", _at(9), None)}


def test_late_edits_count_from_their_own_day(spark):
    directory = _directory(spark, [(1, 1, "A1", "X"), (1, 1, "A1", "X"), (1, 2, "B2", "X")])
    edits = _edits(spark, [(1, _at(3, 23), "patch", "A1", None, "emp_id", "third"), (2, _at(4), "delete", "B2", None, None, None), (3, _at(2), "patch", "A1", None, "emp_id", "late")])
    changes = daily_changes(directory, edits)
    got = {(r.edit_date.day, r.outlet_code, r.emp_id, r.change) for r in changes.collect()}
    assert got == {(2, "A1", "X", -1), (2, "A1", "late", 1), (4, "B2", "X", -1)}  # edit 3 arrived last, so it also stands on the third
    on = lambda day: [(r.outlet_code, r.emp_id) for r in directory_on(directory, changes, datetime.date(2026, 1, day)).orderBy("position").collect()]
    assert on(1) == [("A1", "X"), ("A1", "X"), ("B2", "X")]
    assert on(2) == on(3) == [("A1", "X"), ("A1", "late"), ("B2", "X")]
    assert on(4) == [("A1", "X"), ("A1", "late")]
