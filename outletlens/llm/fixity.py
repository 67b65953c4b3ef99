"""Fixity audit of web archive replicas with Merkle trees: find damaged records without comparing all of them.

Each record of an archive file is hashed. Records are grouped by ordered ranges of their offsets, a range's hash
covers its records' offsets and hashes, and ranges combine by sixteen up to one root for each file. Replicas are
compared from the roots down: only ranges below a mismatch are looked at, and records only in ranges that differ.

``records`` tables have file, offset and record (its bytes). A null record has a hash of its own; a null file
counts as the file "" and a null offset as -1. Equal rows count once. Empty replicas have no roots, and every
record that one replica lacks is reported as missing there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.sources.warehouse import scratch_table

RANGE_BITS = 20  # a lowest range covers 2**20 bytes of a file
FAN_BITS = 4


def record_digest(record: Column) -> Column:
    """The hash of a record's bytes. Records are hashed where they are read, so that only hashes move between tasks."""
    return F.coalesce(F.sha2(record.cast("binary"), 256), F.lit("none"))


def hash_records(records: DataFrame) -> DataFrame:
    """file, offset and digest of each record."""
    return records.select("file", "offset", record_digest(F.col("record")).alias("digest"))


def tree_levels(hashed: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, digest) from the lowest ranges to the roots. A node's hash covers what lies in one range."""
    out, below = [], hashed.select("file", F.shiftright("offset", RANGE_BITS).alias("node"), F.struct(F.col("offset").alias("at"), "digest").alias("part"))
    for _ in range(levels):
        parts = F.transform(F.sort_array(F.collect_set("part")), lambda p: F.concat_ws(":", p["at"], p["digest"]))
        nodes = scratch_table(below.groupBy("file", "node").agg(F.sha2(F.array_join(parts, ",").cast("binary"), 256).alias("digest")), "fixity_nodes")
        out.append(nodes)
        below = nodes.select("file", F.shiftright("node", FAN_BITS).alias("node"), F.struct(F.col("node").alias("at"), "digest").alias("part"))
    return out


def _differing(left: DataFrame, right: DataFrame, keys: list[str], digest: str = "digest") -> DataFrame:
    """Keys with both sides' digests, where these differ or one is absent."""
    sides = left.select(*keys, F.col(digest).alias("left")).join(right.select(*keys, F.col(digest).alias("right")), keys, "full")
    return sides.filter(~F.col("left").eqNullSafe(F.col("right")))


def compare_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each record that differs: file, offset, state (changed, missing_left, missing_right) and the hashes on both sides."""
    return compare_hashes(hash_records(left), hash_records(right))


def compare_hashes(left: DataFrame, right: DataFrame) -> DataFrame:
    """:func:`compare_replicas` for records that are hashed already (file, offset and digest)."""
    place = [F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("offset")]
    sides = [scratch_table(side.select(*place, "digest"), "fixity_records") for side in (left, right)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 1 + -(-max(0, last.bit_length() - RANGE_BITS) // FAN_BITS)
    trees = [tree_levels(side, levels) for side in sides]
    differ = _differing(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", "node")
    for level in range(levels - 2, -1, -1):
        above = differ.select("file", F.col("node").alias("above"))
        below = [tree[level].withColumn("above", F.shiftright("node", FAN_BITS)).join(above, ["file", "above"], "left_semi") for tree in trees]
        differ = scratch_table(_differing(*below, ["file", "node"]).select("file", "node"), "fixity_mismatches")
    inside = [side.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(differ, ["file", "node"], "left_semi") for side in sides]
    found = _differing(*[side.groupBy("file", "offset").agg(F.array_join(F.sort_array(F.collect_set("digest")), ",").alias("digest")) for side in inside], ["file", "offset"])
    state = F.when(F.col("left").isNull(), "missing_left").when(F.col("right").isNull(), "missing_right").otherwise("changed")
    return found.select("file", "offset", state.alias("state"), "left", "right")
