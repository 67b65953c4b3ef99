"""Water-filling against a plain loop, and what the seeded sample takes of each source."""

import random

import pytest
from pyspark.sql import functions as F

from outletlens.llm.mixing import mix, source_mix, source_targets, word_count

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _targets(sizes, weights, share, most):
    """Clamp, reshare the excess, repeat."""
    left, open_, out = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not over:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in over:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ -= over
    return out


@pytest.mark.parametrize("sizes,share", [([100, 1, 5, 300, 20, 0], 1.0), ([10, 10], 1.0), ([5, 900], 2.9), ([4, 6], 9.0), ([0, 0], 1.0)])
def test_targets(spark, sizes, share):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    rows = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), share, 3).collect()}
    assert [got[n] for n in names] == pytest.approx(_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], share, 3))


def _documents(spark, root):
    random.seed(1)
    rows = [(i, " ".join("w" for _ in range(random.randrange(200))), None, random.choice(["hot"] * 6 + ["a", "b", "é", "", None]), 1) for i in range(3000)]
    rows += [(5000, None, None, "a", None), (5001, "", None, "only empty", 0), (None, "no id", None, "b", 5), rows[0]]
    spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash")).write.parquet(f"{root}/documents.parquet")
    return rows


def test_each_source_comes_near_its_target(spark, tmp_path):
    rows = _documents(spark, str(tmp_path))
    out = source_mix(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    assert {(r.doc_id, r.size) for r in out} == {(r[0], len((r[1] or "").split())) for r in rows}
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
    assert all(r.taken <= 3 * r.size for r in out)
    assert sorted(out, key=str) == sorted(source_mix(spark, str(tmp_path)).collect(), key=str)


def test_the_mix_repeats_rows_as_planned(spark, tmp_path):
    _documents(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    planned = source_mix(spark, str(tmp_path)).agg(F.sum("taken")).first()[0]
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == planned
    assert mix(docs.limit(0)).count() == 0
