"""Operators on small frames built by the tests, including odd rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from outletlens.operators import accounts
from outletlens.operators.ordering import assign_positions, first_per_key, top_k_per_key

DIR_SCHEMA = "row_seq bigint, outlet_code string, outlet_name string, branch string, center string, emp_id string, emp_name string, address string"


def _dir(spark, rows):
    return spark.createDataFrame(rows, DIR_SCHEMA).withColumn("version", F.lit(1).cast("bigint"))


def test_top_k_ties_go_to_smaller_name(spark):
    rows = [(1, f"m{i}", 10 - i) for i in range(7)] + [(1, "zz", 2), (1, "aa", 2)]
    df = spark.createDataFrame(rows, "k int, model string, total int")
    got = [r.model for r in top_k_per_key(df, ["k"], [F.col("total").desc(), F.col("model").asc()], 8).orderBy("rank").collect()]
    assert len(got) == 8 and got[-1] == "aa"


def test_first_per_key_combines_copies(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "a", 3), (2, "b", 9)], "k int, v string, row_seq int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"]).collect())
    assert got == [(1, 3, "a"), (2, 9, "b")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.sampled_from(["a", "b", "", None])), min_size=0, max_size=60))
def test_positions_match_a_full_sort(spark, rows):
    df = spark.createDataFrame(rows, "x int, s string") if rows else spark.createDataFrame([], "x int, s string")
    order = [F.col("x").desc_nulls_last(), F.col("s").asc_nulls_first()]
    got = [(r.position, r.x, r.s) for r in assign_positions(df, order, num_partitions=3).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or ""))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(x, s) for _, x, s in got] == expected


def test_request_validation_order(spark):
    # Made-up usernames: a valid one submitted twice, a short one and a padded one.
    req = spark.createDataFrame([(1, "1000001"), (2, "1000001"), (3, "100001"), (4, " 100000")], "request_id bigint, username string")
    got = sorted((r.request_id, r.reject_reason) for r in accounts.validate_requests(req).collect())
    assert got == [(1, None), (2, "pending"), (3, "bad_id"), (4, "bad_id")]


def test_promote_skips_unknown_and_existing_accounts(spark):
    staff = spark.createDataFrame([("1000001", "a", "t", "u", "l", "관리자")], "emp_id string, name string, team1 string, team2 string, level string, role string")
    # Made-up pending requests: one new account and one that already exists.
    pending = spark.createDataFrame(
        [(1, "1000001", "a", "t", "u", "l"), (2, "1000002", "b", "t", "u", None)],
        "request_id bigint, username string, name string, team1 string, team2 string, level string",
    )
    chosen = spark.createDataFrame([("1000002",), ("1999999",), ("1000001",)], "username string")
    new_staff, remaining = accounts.promote(staff, pending, chosen)
    got = sorted((r.emp_id, r.role, r.is_new) for r in new_staff.collect())
    assert got == [("1000001", "관리자", False), ("1000002", "사용자", True)]
    assert remaining.count() == 0
    again, _ = accounts.promote(new_staff.drop("is_new"), pending, chosen)
    assert again.filter("is_new").count() == 0


def test_flag_conflicts_against_hand_counts(spark):
    import datetime

    from outletlens.plans.analytics import flag_conflicts

    w, d, other = "전월가동(무선)", "전월가동(유선)", "2개월(무선)"
    at = datetime.datetime(2026, 3, 1)
    rows = [
        # older upload of the wireless cohort: ignored
        (w, 1, at, 1, "A1", "b0", "X", "9", None),
        # current wireless upload
        (w, 2, at, 1, " a1 ", "b1", "x", "5", None),  # inactive with 5 + 2 = 7 units
        (w, 2, at, 2, "A1", "b9", " O", "2", None),  # ' O' is not the flag (untrimmed)
        (w, 2, at, 3, "B2", "b2", "o", "0", "8"),  # active, wireless 0: conflict even though wired has 8
        (w, 2, at, 3, "B2", "b2", "o", "0", "8"),  # exact copy
        (w, 2, at, 4, "C3", "b3", "O", "n/a", None),  # active, unparsable: 0 units
        (w, 2, at, 5, "D4", "b4", "O", "3", None),  # active with sales: fine
        (w, 2, at, 6, None, "b5", "X", "4", None),  # no code: skipped
        (w, 2, at, 7, "E5", "b6", None, "1,234", None),  # inactive, comma text is not a number: fine
        # current wired upload: the wired column counts
        (d, 3, at, 1, "A1", "b1", "X", "7", "1"),  # inactive with wired 1
        (d, 3, at, 2, "F6", "b7", "O", "5", ""),  # active, wired blank: conflict
        # another cohort: never checked
        (other, 4, at, 1, "G7", "b8", "O", "0", "0"),
    ]
    schema = "cohort string, version long, uploaded_at timestamp, row_seq long, outlet_code string, branch string, active_flag string, prev_wireless string, prev_wired string"
    got = sorted(tuple(r) for r in flag_conflicts(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        (w, 2, "A1", "b1", 2, False, 7.0, "inactive_with_sales"),
        (w, 2, "B2", "b2", 2, True, 0.0, "active_without_sales"),
        (w, 2, "C3", "b3", 1, True, 0.0, "active_without_sales"),
        (d, 3, "A1", "b1", 1, False, 1.0, "inactive_with_sales"),
        (d, 3, "F6", "b7", 1, True, 0.0, "active_without_sales"),
    ]


def test_activity_trend_against_hand_counts(spark):
    import datetime

    from outletlens.plans.analytics import activity_trend

    w, d = "전월가동(무선)", "2개월(유선)"
    jan, feb = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 2, 1)
    rows = [
        (w, 1, jan, 1, "A1", "b1", "O"),
        (w, 1, jan, 2, " a1", "b2", "X"),  # same outlet as A1: active, counted in b1 (its first row)
        (w, 1, jan, 3, "B2", "b1", " O"),  # untrimmed flag is not active
        (w, 1, jan, 4, "C3", "b2", "o"),
        (w, 1, jan, 4, "C3", "b2", "o"),  # exact copy: still one outlet
        (w, 1, jan, 5, None, "b2", "O"),  # no code: skipped
        (w, 1, jan, 6, "D4", None, None),  # no branch: its own group
        (w, 2, feb, 1, "A1", "b1", "Ｏ"),  # full-width letter is not the flag
        (d, 3, feb, 1, "E5", "b1", "O"),
    ]
    schema = "cohort string, version long, uploaded_at timestamp, row_seq long, outlet_code string, branch string, active_flag string"
    got = sorted((tuple(r) for r in activity_trend(spark.createDataFrame(rows, schema)).collect()), key=lambda r: (r[1], str(r[3])))
    assert got == [
        (w, 1, jan, None, 1, 0, 1, 0.0),
        (w, 1, jan, "b1", 2, 1, 1, 50.0),
        (w, 1, jan, "b2", 1, 1, 0, 100.0),
        (w, 2, feb, "b1", 1, 0, 1, 0.0),
        (d, 3, feb, "b1", 1, 1, 0, 100.0),
    ]
