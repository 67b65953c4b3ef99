"""Account jobs: request validation, approval, roster import and deletions; notice-board deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.operators import accounts as ops
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import run_dir, write_table


def signup_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Judge every account request; the accepted ones are written as the pending list."""
    judged = ops.validate_requests(read_table(spark, root, "signup_requests"))
    pending_path = f"{run_dir(spark, 'signup_request_validation')}/pending"
    write_table(judged.filter("accepted").drop("reject_reason", "accepted"), pending_path)
    return judged.select("request_id", "username", "reject_reason", "accepted")


def signup_approval(spark: SparkSession, root: str, usernames: list[str] | None = None) -> DataFrame:
    """Approve pending requests (all by default); writes the new staff table and pending list."""
    pending = ops.pending_requests(read_table(spark, root, "signup_requests"))
    chosen = None
    if usernames is not None:
        chosen = spark.createDataFrame([(u,) for u in usernames], "username string")
    staff, remaining = ops.promote(read_table(spark, root, "staff_roster"), pending, chosen)
    out = run_dir(spark, "signup_approval")
    write_table(remaining, f"{out}/pending")
    return write_table(staff, f"{out}/staff_roster")


def import_roster_upload(spark: SparkSession, staff: DataFrame, upload: DataFrame) -> tuple[DataFrame, int]:
    """Import a roster upload; writes the new staff table and returns it with the number added."""
    merged = ops.import_roster(staff, upload)
    written = write_table(merged, f"{run_dir(spark, 'roster_import')}/staff_roster")
    added = written.filter("is_new").count()
    return written, added


def delete_signup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Delete requests whose username already holds an account; writes the remaining requests."""
    requests = read_table(spark, root, "signup_requests")
    keys = read_table(spark, root, "staff_roster").select(F.col("emp_id").alias("username"))
    remaining = ops.delete_by_key(requests, keys, "username")
    return write_table(remaining, f"{run_dir(spark, 'delete_signup_requests')}/signup_requests")


def delete_board_messages(spark: SparkSession, root: str, before: str = "2026-08-01") -> DataFrame:
    """Delete posts written before ``before`` (time text order); their replies stay.

    Writes the remaining posts and the attachment names of the deleted posts (for file removal),
    and returns the remaining posts with their reply counts.
    """
    from outletlens.functions import parse_string_list

    messages = read_table(spark, root, "board_messages")
    replies = read_table(spark, root, "board_replies")
    keys = messages.filter(F.col("time") < F.lit(before)).select("id")
    remaining = ops.delete_by_key(messages, keys, "id")
    deleted = messages.join(keys, "id", "left_semi")
    out = run_dir(spark, "delete_board_messages")
    write_table(
        deleted.select("id", F.explode(parse_string_list("image_filenames")).alias("filename")),
        f"{out}/deleted_attachments",
    )
    kept = write_table(remaining, f"{out}/board_messages")
    counts = replies.groupBy("message_id").agg(F.count(F.lit(1)).alias("reply_count"))
    return kept.join(counts, kept["id"] == counts["message_id"], "left").select(
        *remaining.columns, F.coalesce(F.col("reply_count"), F.lit(0).cast("bigint")).alias("reply_count")
    )
