"""Accuracy on held-out texts of small invented languages, the best path by brute force, and odd texts."""

import itertools
import random

import numpy as np
import pytest

from outletlens.llm import language

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "gg": ["αλ", "φα", "βη", "τα"]}


def _text(draw, lang, words=30):
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randrange(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(3)
    rows = [(i, _text(draw, lang), lang, 1) for i, lang in enumerate(list(SOUNDS) * 40)] + [(900, None, "aa", 1), (901, "x", None, 1), (902, "", "bb", 1)]
    return language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))


def test_held_out_texts(model):
    draw = random.Random(5)
    langs = [draw.choice(list(SOUNDS)) for _ in range(200)]
    found, scores = model.predict([_text(draw, lang, draw.randrange(3, 40)) for lang in langs])
    assert np.mean([a == b for a, b in zip(langs, found, strict=True)]) > 0.97
    assert ((0 <= scores) & (scores <= 1)).all()


def test_spans_of_a_mixed_text(model):
    draw = random.Random(6)
    words, labels = model.label([_text(draw, "aa", 20) + "\n" + _text(draw, "bb", 20), _text(draw, "gg", 5)])
    names = [model.langs[i] for i in labels]
    assert words.counts.tolist() == [40, 5]
    assert names[:19] == ["aa"] * 19 and names[21:40] == ["bb"] * 19 and names[40:] == ["gg"] * 5


def test_best_path_by_trying_all():
    draw = np.random.default_rng(1)
    counts = np.array([0, 5, 1, 3])
    scores = draw.normal(0, 12, (9, 3))
    labels, at = language._viterbi(scores, counts), 0
    value = lambda path, own: sum(own[i, p] for i, p in enumerate(path)) - language.SWITCH * sum(a != b for a, b in itertools.pairwise(path))
    for n in counts:
        own = scores[at : at + n]
        best = max(value(path, own) for path in itertools.product(range(3), repeat=int(n)))
        assert value(labels[at : at + n], own) == pytest.approx(best)
        at += n


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 $ 34!"), (4, "漢字"), (None, "kalomi tuka"), (6, "lokami " * 40_000), (6, "ΑΛΦΑ βητα")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang_pred string")
    out = [(r.doc_id, r.lang_pred, r.score) for r in language.identify(docs, model).collect()]
    assert out[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert out[3] == (4, model.langs[0], 0)
    assert [r[:2] for r in out[4:]] == [(None, "aa"), (6, "aa"), (6, "gg")]
    assert language.train(docs.withColumn("lang", docs.text).limit(0)) is None
    assert language.identify(docs, None).filter("lang_pred != 'und'").count() == 0
