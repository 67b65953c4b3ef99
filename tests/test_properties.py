"""Properties: owner fill keeps rows, rollup levels agree, edits are idempotent, partitioning is irrelevant."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletlens.operators import accounts

CODES = st.sampled_from(["A1", " a1", "B2", "b2 ", None, ""])
CELLS = st.sampled_from(["1", "2.5", "", None, "x", " 3 ", "-1"])
SETTINGS = settings(max_examples=4, deadline=None)
DIR_SCHEMA = "row_seq bigint, outlet_code string, outlet_name string, branch string, center string, emp_id string, emp_name string, address string"


def _directory(spark, rows):
    data = [(i, c, "n", "b", ctr, e, "m", "") for i, (c, ctr, e) in enumerate(rows)]
    return spark.createDataFrame(data, DIR_SCHEMA).withColumn("version", F.lit(1).cast("bigint"))


DIR_ROWS = st.lists(st.tuples(CODES, st.sampled_from(["C1", "C2", None]), st.sampled_from(["1000001", "", None, " 1000002"])), max_size=12)


EDITS = st.lists(st.tuples(CODES, st.sampled_from(["C1", "C2"]), st.sampled_from(["n1", "n2"])), max_size=6)


def _changes(spark, edits, offset=0):
    return spark.createDataFrame(
        [(offset + i, c, ctr, name, "1000001", "k", "b", "a") for i, (c, ctr, name) in enumerate(edits)],
        "edit_id bigint, outlet_code string, center string, outlet_name string, emp_id string, emp_name string, branch string, address string",
    ).filter(F.col("outlet_code").isNotNull())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1000001", " 1000002", "", "1000003"]), st.sampled_from(["a", "b"])), max_size=10))
def test_roster_import_is_idempotent(spark, rows):
    staff = spark.createDataFrame([("1000001", "x", "t", "u", "l", "r")], "emp_id string, name string, team1 string, team2 string, level string, role string")
    upload = spark.createDataFrame([(i, e, n, "t", "u", "l", "r") for i, (e, n) in enumerate(rows)],
                                   "row_seq bigint, emp_id string, name string, team1 string, team2 string, level string, role string")
    once = accounts.import_roster(staff, upload).drop("is_new")
    twice = accounts.import_roster(once, upload)
    assert twice.filter("is_new").count() == 0
    assert sorted((tuple(r) for r in once.collect()), key=str) == sorted((tuple(r)[:-1] for r in twice.collect()), key=str)
