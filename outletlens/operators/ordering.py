"""Row order as data.

Spark has no row order, so positions are computed. ``assign_positions`` numbers rows 1..n in a
global sort order without pulling them into one task: rows are range-partitioned on the sort keys
and sorted inside each partition, tagged with their partition and index, and written once as a
Parquet table in the shared work folder. A per-partition row count over the materialised rows (one row
per partition) gives each partition its offset, and the offsets are broadcast back. This is
``zipWithIndex`` expressed with DataFrame operators; the broadcast side is bounded by the number
of partitions. Materialising matters: two separately planned range shuffles sample different
boundaries, so counts and rows must come from the same partitioned data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.sources.warehouse import scratch_table

_ID_BITS = 33  # monotonically_increasing_id puts the partition id above the low 33 bits


def ensure_checkpoint_dir(spark) -> None:
    """Point reliable checkpoints at the shared work folder when the session has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        from outletlens.sources.warehouse import base_dir

        spark.sparkContext.setCheckpointDir(f"{base_dir(spark)}/outletlens/_checkpoints")


def assign_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + rank of the row in ``order``.

    ``order`` must break every tie between rows that differ in any output column; rows tied on
    the whole order are interchangeable.
    """
    # Without an explicit count the range exchange takes the session's partition count and AQE
    # may coalesce small ranges; either way the one materialised copy fixes the partitioning.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pos_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pos_part", F.shiftrightunsigned(F.col("_pos_mid"), _ID_BITS)).withColumn(
        "_pos_idx", F.col("_pos_mid") - F.shiftleft(F.col("_pos_part"), _ID_BITS)
    )
    # Materialised as a Parquet table in the shared work folder: the per-partition counts then
    # read a single column, and lineage is cut so a lost executor cannot re-sample the ranges.
    tagged = scratch_table(tagged, "positions")
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    # One row per partition: a global window over it is tiny.
    offsets = counts.withColumn(
        "_pos_offset",
        F.coalesce(
            F.sum("_pos_n").over(Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pos_part", "_pos_offset")
    out = tagged.join(F.broadcast(offsets), "_pos_part").withColumn(
        name, (F.col("_pos_offset") + F.col("_pos_idx") + F.lit(start)).cast("bigint")
    )
    return out.drop("_pos_mid", "_pos_part", "_pos_idx", "_pos_offset")


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "row_seq") -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key (the first in source order).

    Written as an aggregate of ``min(struct(order_col, ...))`` so that it combines map-side: a key
    holding a third of all rows is reduced inside each task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col] + others])


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Best ``k`` rows per key by ``order`` (a rank column is added, 1 = best).

    Spark plans ``row_number() <= k`` as a WindowGroupLimit that keeps only k rows per key in each
    task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def paginate(df: DataFrame, order: list[Column], page: int, size: int = 15) -> tuple[DataFrame, int, int, int]:
    """One page of ``df`` in ``order`` with a countdown number; returns (rows, shown page, pages, count).

    The page is clamped to ``max(1, min(page, pages))`` with ``pages = ceil(count / size)``. Only the
    row count reaches the driver; the page itself is a top-k of ``offset + size`` rows per task.
    ``number`` counts down from the total: ``count - (offset + index)``.
    """
    count = df.count()
    pages = -(-count // size)
    shown = max(1, min(page, pages))
    offset = (shown - 1) * size
    rows = df.orderBy(*order).offset(offset).limit(size)
    # At most ``size`` rows remain, so numbering them with a global window is bounded.
    numbered = rows.withColumn("number", (F.lit(count) - F.lit(offset) - F.row_number().over(Window.orderBy(*order)) + 1).cast("bigint"))
    return numbered, shown, pages, count
