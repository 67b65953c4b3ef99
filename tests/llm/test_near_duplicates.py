"""Components against a comparison of all pairs, with groups, shared passages and odd rows."""

import random
from itertools import combinations

import pytest

from outletlens.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, n_shingles string"


def _set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def _plain(rows):
    """(doc_id, n_shingles, component_id) by comparing all pairs."""
    sets, top = [_set(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            top[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, len(sets[i]), least.get(find(i))) for i, (d, _) in enumerate(rows)), key=str)


def _rows(seed):
    draw = random.Random(seed)
    text = lambda n: [f"w{draw.randrange(10**5)}" for _ in range(n)]
    passage, texts = text(60), []
    for size, copies in [(40, 25), (200, 30), (90, 8), (12, 6), (300, 2)]:
        base = text(size)
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randrange(1 + size // 25)):
                own[draw.randrange(size)] = "changed"
            texts.append(" ".join(own))
    texts += [" ".join(passage + text(n)) for n in [5, 8, 12, 15, 18, 20, 60, 100, 200] * 4]
    texts += ["A b  c", "a B\tc", "a b", "a", "", " \n", None, "é É", "É é", "x " * 500, "x " * 9] + texts[:3]
    draw.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[5]), (None, None), (None, "alone and without id")]


@pytest.mark.parametrize("seed,common,rounds", [(1, 40, 6), (2, 5, 1), (3, 3, 0)])
def test_components(spark, monkeypatch, seed, common, rounds):
    monkeypatch.setattr(nd, "COMMON", common)
    monkeypatch.setattr(nd, "FEW_CANDIDATES", common)
    monkeypatch.setattr(nd, "ROUNDS", rounds)
    rows = _rows(seed)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == _plain(rows)


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "a b c d e f g"), (3, "other words"), (3, "other words"), (4, None), (5, ""), (None, "a b c d e f g")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    kept = nd.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert nd.keep_one_each(docs.limit(0)).count() == 0


def test_whole_sets_stay_in_their_tasks_when_candidates_are_picked(spark, monkeypatch):
    plans, write = {}, nd.scratch_table

    def noted(df, job):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, job)

    monkeypatch.setattr(nd, "scratch_table", noted)
    docs = spark.createDataFrame([(*r, "clash") for r in _rows(4)], SCHEMA)
    nd.near_duplicates(docs)
    assert "Exchange" not in plans["near_duplicates_candidates"]


def test_only_a_share_is_sent_at_a_time(spark, monkeypatch):
    asked, picked, found, write = set(), set(), [], nd.scratch_table

    def noted(df, job):
        table = write(df, job)
        if job == "near_duplicates_pairs":
            asked.update(node for r in table.collect() for node in (r.a, r.b))
        elif job == "near_duplicates_candidates":
            nodes = {r[0] for r in table.collect()}
            assert nodes <= asked  # whole sets of other texts stay where they are
            picked.update(nodes)
        elif job == "near_duplicates_found":
            found.append(table.count())
        return table

    monkeypatch.setattr(nd, "scratch_table", noted)
    docs = spark.createDataFrame([(*r, "clash") for r in _rows(5)], SCHEMA).repartition(4)
    nd.near_duplicates(docs)
    assert picked
    assert max(found) < sum(found) / 2
