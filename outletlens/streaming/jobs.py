"""Streaming jobs over arriving rows.

Every job reads a folder of arriving Parquet files with ``readStream`` (one or more files per
micro-batch), keeps its progress in a checkpoint folder and writes to a sink folder. Sinks are
written per micro-batch into a ``batch=<id>`` partition with dynamic partition overwrite, so a
batch replayed after a failure replaces its own output instead of adding to it; together with the
checkpoint this gives exactly-once results across stops and restarts. ``run`` processes what has
arrived (``availableNow``) and returns; pass another trigger to keep a job running.

The ``*_result`` readers turn a sink into the job's current answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from outletlens.functions import code_key


def source(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Arriving Parquet files under ``folder`` (searched recursively), oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(sink)
    )


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None, sink: str | None = None,
         output_mode: str = "update", trigger: dict | None = None, state_partitions: int | None = None) -> None:
    """Start the query (and wait for it under ``availableNow``).

    ``state_partitions`` sets the number of state partitions of a new query; Spark keeps it in the
    checkpoint, so restarts use the number the query started with.
    """
    spark = stream.sparkSession
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        w = w.foreachBatch(handler)
    else:
        w = w.format("parquet").option("path", sink)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        q = w.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if (trigger or {}).get("availableNow", True):
        q.awaitTermination()


def _read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    from outletlens.sources.warehouse import path_exists

    if not path_exists(sink):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.parquet(sink)


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row written by the newest batch per key (updates replace earlier counts)."""
    others = [c for c in df.columns if c not in keys and c != "batch"]
    last = F.max(F.struct("batch", *others)).alias("_l")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in others])


# ---------------------------------------------------------------------------------------------
# Current daily snapshot


DAILY_SNAPSHOT_SCHEMA = "sheet string, version bigint, row_seq bigint, outlet_code string, total string"
SHEET_VERSION_SCHEMA = "sheet string, version bigint"


def run_current_daily_snapshot(spark: SparkSession, folder: str, schema: StructType, checkpoint: str, sink: str, trigger: dict | None = None) -> None:
    """Keep each daily sheet's newest version as uploads arrive.

    Besides the rows, every batch records the newest version it stored per sheet in a small log
    (one row per sheet and batch). Each batch reads only that log to learn the known versions,
    drops rows of older versions and stores rows of a newer or the same version, partitioned by
    version. Readers take the highest logged version per sheet, so a newer version replaces the
    whole older snapshot while rows of one version arriving over several batches accumulate.
    """
    rows_path, log_path = f"{sink}/rows", f"{sink}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sheet", "version", "row_seq", "outlet_code", "total")
        log = _read_sink(spark, log_path, SHEET_VERSION_SCHEMA)
        known = log.filter(F.col("batch") != batch_id).groupBy("sheet").agg(F.max("version").alias("_known"))
        fresh = rows.join(F.broadcast(known), "sheet", "left").filter(
            F.col("_known").isNull() | (F.col("version") >= F.col("_known"))
        ).drop("_known")
        (
            fresh.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version", "batch")
            .parquet(rows_path)
        )
        stored = spark.read.parquet(rows_path).filter(F.col("batch") == batch_id)
        _write_batch(stored.groupBy("sheet").agg(F.max("version").alias("version")), log_path, batch_id)

    _run(source(spark, folder, schema), checkpoint, handle, trigger=trigger)


def current_daily_snapshot_result(spark: SparkSession, sink: str) -> DataFrame:
    log = _read_sink(spark, f"{sink}/versions", SHEET_VERSION_SCHEMA)
    newest = log.groupBy("sheet").agg(F.max("version").alias("version"))
    from outletlens.sources.warehouse import path_exists

    if not path_exists(f"{sink}/rows"):
        return spark.createDataFrame([], DAILY_SNAPSHOT_SCHEMA)
    stored = spark.read.parquet(f"{sink}/rows").withColumn("version", F.col("version").cast("bigint"))
    # The newest versions form a tiny table; joining on the partition column prunes old versions.
    return stored.join(F.broadcast(newest), ["sheet", "version"], "left_semi").select(
        "sheet", "version", "row_seq", "outlet_code", "total"
    )


# ---------------------------------------------------------------------------------------------
# Hourly edit counts


EDIT_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, action string, code_key string, edits bigint"


def run_directory_edit_counts(
    spark: SparkSession, folder: str, schema: StructType, checkpoint: str, sink: str, trigger: dict | None = None,
) -> None:
    """Hourly edit counts per action, with exact distinct outlets, however late an edit arrives.

    Each batch writes its own counts per (hour, action, outlet key); readers add them up and fold keys
    into hours. Nothing is kept between batches, so no hour is ever closed to late edits.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("edited_at", "1 hour").alias("w"), "action", code_key("outlet_code").alias("code_key")).agg(
            F.count(F.lit(1)).alias("edits"))
        hours = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "code_key", "edits")
        _write_batch(hours, sink, batch_id)

    _run(source(spark, folder, schema), checkpoint, handle, trigger=trigger)


def directory_edit_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    hour = ["window_start", "window_end", "action"]
    per_key = _read_sink(spark, sink, EDIT_COUNT_SCHEMA).groupBy(*hour, "code_key").agg(F.sum("edits").alias("edits"))
    return per_key.groupBy(*hour).agg(F.sum("edits").cast("bigint").alias("edits"), F.count("code_key").alias("outlets"))


# ---------------------------------------------------------------------------------------------
# Request validation with pending usernames as state


VALIDATION_SCHEMA = "request_id bigint, username string, reject_reason string, accepted boolean"


def _validate_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pending = state.exists and bool(state.get[0])
    rows = pd.concat(list(batches)).sort_values("request_id")
    reasons = []
    for name in rows["username"]:
        if not (isinstance(name, str) and len(name) == 7 and name.startswith("1")):
            reasons.append("bad_id")
        elif pending:
            reasons.append("pending")
        else:
            reasons.append(None)
            pending = True
    if pending:
        state.update((True,))
    out = rows[["request_id", "username"]].copy()
    out["reject_reason"] = reasons
    out["accepted"] = out["reject_reason"].isna()
    yield out


def run_signup_validation(
    spark: SparkSession, folder: str, schema: StructType, checkpoint: str, sink: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> None:
    """Validate requests as they arrive; accepted usernames are kept as per-username state.

    Requests are grouped by username inside each batch, so state is one flag per username and a
    username's requests are judged in request_id order.
    """
    requests = source(spark, folder, schema).select("request_id", "username")
    judged = requests.groupBy("username").applyInPandasWithState(
        _validate_group, VALIDATION_SCHEMA, "pending boolean", "append", GroupStateTimeout.NoTimeout
    )
    _run(judged, checkpoint, lambda df, bid: _write_batch(df, sink, bid), output_mode="append", trigger=trigger,
         state_partitions=state_partitions)


def signup_validation_result(spark: SparkSession, sink: str) -> DataFrame:
    return _read_sink(spark, sink, VALIDATION_SCHEMA).select("request_id", "username", "reject_reason", "accepted")


# ---------------------------------------------------------------------------------------------
# Reply counts


REPLY_COUNT_SCHEMA = "message_id bigint, replies bigint, last_reply_time string"


def run_board_reply_counts(
    spark: SparkSession, folder: str, schema: StructType, checkpoint: str, sink: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> None:
    """Running reply count and latest reply time per post from the reply stream."""
    replies = source(spark, folder, schema)
    counts = replies.groupBy("message_id").agg(F.count(F.lit(1)).alias("replies"), F.max("time").alias("last_reply_time"))
    _run(counts, checkpoint, lambda df, bid: _write_batch(df, sink, bid), trigger=trigger, state_partitions=state_partitions)


def board_reply_counts_result(spark: SparkSession, sink: str, messages: DataFrame) -> DataFrame:
    """Newest counts per post, flagged ``orphan`` when the post is not in ``messages``."""
    latest = _latest_per_key(_read_sink(spark, sink, REPLY_COUNT_SCHEMA), ["message_id"])
    posts = messages.select(F.col("id").alias("message_id"), F.lit(False).alias("orphan"))
    return latest.join(posts, "message_id", "left").select(
        "message_id", "replies", "last_reply_time", F.coalesce("orphan", F.lit(True)).alias("orphan")
    )


# ---------------------------------------------------------------------------------------------
# Directory kept current from the edit stream


def run_directory_edit_apply(
    spark: SparkSession, folder: str, schema: StructType, checkpoint: str, directory_path: str, base: DataFrame, trigger: dict | None = None
) -> None:
    """Apply each micro-batch of edits to the directory and write the result as a new version.

    Each version keeps the edits it added, so a batch that is replayed after a stop adds only what the
    directory lacks, and late edits take their place in the order. ``base`` is the directory the stream starts from; its version is kept with the
    table, so a restart with a newer base goes on from the same one.
    """
    from outletlens.plans.edit_log import apply_edits

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_edits(spark, batch, base, directory_path)

    _run(source(spark, folder, schema), checkpoint, handle, trigger=trigger)


def directory_edit_apply_result(spark: SparkSession, directory_path: str) -> DataFrame:
    from outletlens.sources.tables import DIRECTORY_COLUMNS, current_rows

    d = current_rows(spark.read.parquet(directory_path))
    return d.select(F.col("row_seq").alias("position"), *DIRECTORY_COLUMNS)
