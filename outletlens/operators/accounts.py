"""Staff accounts and account requests.

A request is valid when its username, exactly as submitted, starts with ``1`` and has seven
characters; among valid requests for one username only the first (by request id) is accepted and
the later ones are reported as already pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions import clean

DEFAULT_ROLE = "사용자"
STAFF_COLUMNS = ["emp_id", "name", "team1", "team2", "level", "role"]


def valid_id(c: str = "username") -> F.Column:
    return F.coalesce(F.col(c).startswith("1") & (F.length(c) == F.lit(7)), F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with ``reject_reason`` ('bad_id', 'pending' or NULL) and ``accepted``.

    The first valid request per username is found with a partial/final aggregate, so a username
    submitted many times is combined inside each task before the shuffle.
    """
    first = (
        requests.filter(valid_id())
        .groupBy("username")
        .agg(F.min("request_id").alias("_first"))
    )
    j = requests.join(first, "username", "left")
    reason = F.when(~valid_id(), F.lit("bad_id")).when(F.col("request_id") != F.col("_first"), F.lit("pending"))
    return j.select(*requests.columns, reason.alias("reject_reason")).withColumn("accepted", F.col("reject_reason").isNull())


def pending_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests, one per username."""
    return validate_requests(requests).filter("accepted").drop("reject_reason", "accepted")


def add_accounts(staff: DataFrame, candidates: DataFrame) -> DataFrame:
    """Staff table plus candidate accounts whose emp_id is not taken; ``is_new`` marks additions."""
    existing = staff.select(*STAFF_COLUMNS, F.lit(False).alias("is_new"))
    taken = staff.select("emp_id")
    added = candidates.join(taken, "emp_id", "left_anti").select(*STAFF_COLUMNS, F.lit(True).alias("is_new"))
    return existing.unionByName(added)


def promote(staff: DataFrame, pending: DataFrame, usernames: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Move approved pending requests to the staff table with the default role.

    Returns (new staff table, remaining pending requests). Unknown usernames are ignored and a
    username that already holds an account adds nothing.
    """
    approved = pending if usernames is None else pending.join(usernames.select("username").distinct(), "username", "left_semi")
    candidates = approved.select(
        F.col("username").alias("emp_id"), "name", "team1", "team2", "level", F.lit(DEFAULT_ROLE).alias("role")
    )
    remaining = pending.join(approved.select("username"), "username", "left_anti")
    return add_accounts(staff, candidates), remaining


def import_roster(staff: DataFrame, upload: DataFrame) -> DataFrame:
    """Roster upload into the staff table: trimmed fields, first row per id, existing ids skipped.

    ``upload`` holds emp_id, name, team1, team2, level, role and ``row_seq`` (upload order).
    """
    from outletlens.operators.ordering import first_per_key

    trimmed = upload.select("row_seq", *[clean(c).alias(c) for c in STAFF_COLUMNS]).filter(
        F.coalesce(F.col("emp_id") != F.lit(""), F.lit(False))
    )
    first = first_per_key(trimmed, ["emp_id"]).drop("row_seq")
    return add_accounts(staff, first)


def delete_by_key(df: DataFrame, keys: DataFrame, col: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals no key exactly (anti join)."""
    k = keys.select(F.col(key_col or col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return df.join(k, col, "left_anti").select(*df.columns)
