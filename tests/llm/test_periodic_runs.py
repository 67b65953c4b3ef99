"""Runs found through the grammar are those that a plain search over all periods finds, and odd texts."""

import random

import numpy as np

from outletlens.llm.periodic_runs import Grammar, periodic_runs


def plain_runs(words):
    """(start, length, period) of every run: the longest stretches with words equal ``period`` apart."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def _text(draw):
    words = [draw.choice(["a", "b", "c", "Ä"][: draw.randrange(1, 5)]) for _ in range(draw.randrange(70))]
    if len(words) > 8 and draw.random() < 0.7:
        start = draw.randrange(len(words) - 6)
        period = draw.randrange(1, (len(words) - start) // 3 + 1)
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
    return "".join(word + draw.choice([" ", "\n", "\t  ", "\x0b"]) for word in words)


def test_runs_are_those_of_a_plain_search(spark):
    draw = random.Random(2)
    texts = [_text(draw) for _ in range(800)]
    rows = periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts) and sum(bool(r.runs) for r in rows) > 200
    for row in rows:
        words = texts[row.doc_id].split()
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == without_repeats(words, want)


def test_common_stretches_by_comparing_word_by_word():
    draw = np.random.default_rng(4)
    row = np.append(np.tile(draw.integers(0, 3, 40), 6)[: 40 * 6 - 7], 9)
    row[100:110] = 1
    a = draw.integers(0, len(row) - 1, 500)
    b = (a + draw.integers(1, len(row) - 1, 500)) % len(row)
    for i, j, n in zip(a, b, Grammar(row).common(a, b), strict=True):
        if i != j:
            want = next(k for k in range(len(row)) if max(i, j) + k == len(row) or row[i + k] != row[j + k])
            assert n == want


def test_odd_rows(spark):
    long = " ".join(str(i % 70_000) for i in range(300_000))
    rows = [(1, None), (2, ""), (3, " \n "), (None, "x x x x x x"), (5, "x x x x x"), (5, "x x x x"), (7, long), (7, long)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string")
    out = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed[:20]) for r in periodic_runs(docs).collect()]
    assert out[:3] == [(1, [], ""), (2, [], ""), (3, [], "")]
    assert out[3:6] == [(None, [(0, 6, 1)], "x"), (5, [], "x x x x x"), (5, [], "x x x x")]
    assert out[6] == out[7] == (7, [(0, 300_000, 70_000)], long[:20])
    assert periodic_runs(docs.limit(0)).count() == 0
