"""Sharding by minimax contiguous partition: shards as equal in bytes as whole groups of equal texts allow.

Groups of equal texts lie on a line in the order of their texts' hashes and are never split. A binary search
finds the smallest capacity for which filling one shard after another reaches the end in time; the line is
then cut so that no shard exceeds it and each comes near an equal share of what is left.

The line may hold billions of groups, so the driver sees it in blocks of hashes, and looks into a block only
where a cut falls: a few thousand sums at a time, whatever the number of documents.

Null and empty texts are equal and weigh only the fixed part of a size. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

_FIRST_BITS, _MORE_BITS = 13, 10  # bits of the hash told apart at first, and with each closer look
_SLOT_ROWS = 20_000


class Line:
    """Sizes along the line, known block by block; ``inside`` collects blocks that a cut falls into."""

    def __init__(self, groups: DataFrame):
        self.groups, self.inside = groups, set()
        self.blocks = self._read(groups, 64 - _FIRST_BITS)

    def _read(self, rows: DataFrame, shift: int) -> list[tuple[int, int, int, int]]:
        """(first key, last key, size, shift) of each block."""
        sums = rows.groupBy(F.shiftright("key", shift).alias("block")).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
        return [(low, high, size, shift) for _, low, high, size in sums]

    def measure(self) -> None:
        self.blocks.sort()
        self.ends = np.cumsum([b[2] for b in self.blocks], dtype=np.int64)
        self.total = int(self.ends[-1]) if len(self.ends) else 0

    def look_closer(self) -> None:
        """Split the blocks in ``inside`` and their neighbours."""
        near = {j for i in self.inside for j in (i - 1, i, i + 1) if 0 <= j < len(self.blocks) and self.blocks[j][0] < self.blocks[j][1]}
        split = [self.blocks[i] for i in near]
        self.blocks = [b for i, b in enumerate(self.blocks) if i not in near]
        for shift in {b[3] for b in split}:
            among = reduce(lambda a, b: a | b, [F.col("key").between(low, high) for low, high, _, s in split if s == shift])
            self.blocks += self._read(self.groups.filter(among), max(0, shift - _MORE_BITS))
        self.inside.clear()

    def edge(self, at: int, up: bool = False) -> int:
        """The last place at or before ``at`` (or first at or after it) between two groups, as far as is known."""
        if at <= 0 or at >= self.total:
            return min(max(at, 0), self.total)
        i = int(np.searchsorted(self.ends, at, "right"))
        start = int(self.ends[i - 1]) if i else 0
        if start == at:
            return at
        if self.blocks[i][0] < self.blocks[i][1]:
            self.inside.add(i)
            return at
        return int(self.ends[i]) if up else start


def _fits(line: Line, capacity: int, shards: int) -> bool:
    at = 0
    for _ in range(shards):
        at = line.edge(at + capacity)
    return at >= line.total


def _cuts(line: Line, shards: int) -> list[int]:
    """Places of the cuts between shards on what is known of the line."""
    low, high = -(-line.total // shards), line.total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(line, middle, shards) else (middle + 1, high)
    line.inside.clear()
    _fits(line, low, shards)
    earliest = [line.total]  # where each shard must end at least, for the rest to fit
    for _ in range(shards - 1):
        earliest.append(line.edge(earliest[-1] - low, up=True))
    cuts, at = [], 0
    for left, least in zip(range(shards, 1, -1), earliest[:0:-1], strict=True):
        fair = at + (line.total - at) // left
        below, above = line.edge(fair), line.edge(fair, up=True)
        nearest = below if at < below and fair - below <= above - fair else above
        at = min(max(nearest, least), line.edge(at + low))
        cuts.append(at)
    return cuts


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Keys at which the second and later shards begin; ``groups`` has key and size, rows of a key being one group."""
    line = Line(groups)
    while True:
        line.measure()
        cuts = _cuts(line, shards)
        if not line.inside:
            break
        line.look_closer()
    return [line.blocks[int(np.searchsorted(line.ends, at, "right"))][0] for at in cuts if at < line.total]


def with_slots(rows: DataFrame, total: int) -> DataFrame:
    """Number each shard's rows from 0. Hashes of the ids deal a shard's rows into blocks that are numbered apart."""
    deal = F.pmod(F.xxhash64("doc_id", "key"), F.lit(-(-total // _SLOT_ROWS) or 1))
    rows = rows.withColumn("deal", deal)
    before = Window.partitionBy("shard").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "deal").count().select("shard", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "deal").orderBy("doc_id")) - 1
    return rows.join(starts, ["shard", "deal"]).withColumn("slot", (F.col("start") + place).cast("long")).drop("deal", "start")


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with shards near equal in bytes and equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch_table(
        read_table(spark, root, "documents").select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")),
        "shard_sizes",
    )
    shard = sum([(F.col("key") >= F.lit(key)).cast("int") for key in minimax_cuts(rows, shards)], F.lit(0))
    out = with_slots(rows.withColumn("shard", shard), rows.count())
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
