"""The damaged records that the trees lead to are those that a plain comparison finds. The damage is made up."""

import random

import pytest

from outletlens.llm import fixity

SCHEMA = "file string, offset long, record binary, digest string"


@pytest.mark.parametrize("bits", [20, 6])
def test_damage_is_found(spark, monkeypatch, bits):
    monkeypatch.setattr(fixity, "RANGE_BITS", bits)
    draw, left = random.Random(8), {}
    for file in ("a", "b", None):
        offset = 0
        for _ in range(60):
            left[file, offset] = draw.randbytes(draw.randrange(60))
            offset += len(left[file, offset]) + 1
    left["b", None] = b"no offset"
    right, want = dict(left), set()
    for i, (key, record) in enumerate(left.items()):
        of = (key[0] or "", -1 if key[1] is None else key[1])
        if i % 29 == 3:
            right[key] = record + b"!"
            want.add((*of, "changed"))
        elif i % 29 == 5:
            del right[key]
            want.add((*of, "missing_right"))
    left["b", 7_000_000] = None
    right["new", 5] = b"x"
    want |= {("b", 7_000_000, "missing_right"), ("new", 5, "missing_left")}
    table = lambda side: spark.createDataFrame([(f, o, r, "clash") for (f, o), r in side.items()] + [("a", 0, side["a", 0], "clash")], SCHEMA)
    assert {(r.file, r.offset, r.state) for r in fixity.compare_replicas(table(left), table(right)).collect()} == want


def test_equal_and_empty_replicas(spark):
    one = spark.createDataFrame([("a", 0, b"x", "")], SCHEMA)
    assert fixity.compare_replicas(one, one).count() == 0
    assert fixity.compare_replicas(one.limit(0), one.limit(0)).count() == 0
    assert [r.state for r in fixity.compare_replicas(one, one.limit(0)).collect()] == ["missing_right"]
