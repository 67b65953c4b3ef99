"""Streaming jobs across restarts."""

import datetime

from outletlens.streaming import jobs


def test_edits_that_arrive_days_late_are_counted(spark, tmp_path):
    landing, checkpoint, sink = (str(tmp_path / name) for name in ("landing", "checkpoint", "sink"))
    at = lambda day, minute: datetime.datetime(2026, 3, day, 10, minute)
    legs = [[("patch", "A1", at(5, 0)), ("patch", " a1", at(5, 7))], [("patch", "B2", at(3, 0)), ("patch", "C3", at(5, 59))]]
    for i, rows in enumerate(legs):
        edits = spark.createDataFrame(rows, "action string, outlet_code string, edited_at timestamp")
        edits.write.parquet(f"{landing}/{i}")
        jobs.run_directory_edit_counts(spark, landing, edits.schema, checkpoint, sink)
    found = jobs.directory_edit_counts_result(spark, sink).collect()
    assert sorted((r.window_start.day, r.edits, r.outlets) for r in found) == [(3, 1, 1), (5, 3, 2)]
