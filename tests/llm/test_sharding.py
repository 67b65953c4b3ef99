"""The minimax cuts against every possible partition of a short line, and the shards of odd tables."""

import random
import zlib
from collections import Counter
from functools import cache

import pytest

from outletlens.llm import sharding


def _smallest_largest(sizes, shards):
    """By trying every last cut."""

    @cache
    def best(n, k):
        if k == 1:
            return sum(sizes[:n])
        return min(max(best(m, k - 1), sum(sizes[m:n])) for m in range(n + 1))

    return best(len(sizes), shards)


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_smallest_possible(spark, seed, monkeypatch):
    monkeypatch.setattr(sharding, "_FIRST_BITS", 2)
    monkeypatch.setattr(sharding, "_MORE_BITS", 3)
    draw = random.Random(seed)
    groups = sorted((draw.randrange(-(2**63), 2**63), draw.choice([1, 2, 9, 50, 400])) for _ in range(draw.choice([1, 5, 40])))
    rows = [(k, s) for k, s in groups] + [(groups[0][0], 7)]  # two rows of one group
    sizes = [s + 7 * (i == 0) for i, (_, s) in enumerate(groups)]
    cuts = sharding.minimax_cuts(spark.createDataFrame(rows, "key long, size long"), 4)
    shards = Counter()
    for (key, _), size in zip(groups, sizes, strict=True):
        shards[sum(key >= cut for cut in cuts)] += size
    assert max(shards.values()) == _smallest_largest(sizes, 4)
    assert max(shards) < 4


def test_shards_of_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_SLOT_ROWS", 50)
    rows = [(i, "same text" if i % 3 == 0 else f"text {i}") for i in range(600)] + [(900, None), (901, ""), (None, "x"), (1, "text 1")]
    spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, slot int").write.parquet(f"{tmp_path}/documents.parquet")
    out = sharding.document_shards(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert len({r.shard for r in out if r.text_crc32 == zlib.crc32(b"same text")}) == 1
    for shard in range(24):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots))) and slots


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.document_shards(spark, str(tmp_path)).count() == 0
