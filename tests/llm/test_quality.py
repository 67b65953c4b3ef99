"""Measures against a plain version per text, and which lines and documents go."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from outletlens.llm.quality import filter_documents, judge
from outletlens.llm.shingles import _powers, runs, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _plain(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, inside = Counter(triples), set()
    for i, triple in enumerate(triples):
        inside |= {i, i + 1, i + 2} if often[triple] > 1 else set()
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n\t\x0b\x1cé한"), max_size=30), min_size=1, max_size=6))
def test_hashes_are_equal_where_words_are(texts):
    hashes, counts = word_hashes([t.encode() for t in texts])
    words = [t.encode().split() for t in texts]
    assert counts.tolist() == [len(w) for w in words]
    every = [w for of in words for w in of]
    assert len(set(zip(every, hashes.tolist(), strict=True))) == len(set(every)) == len(set(hashes.tolist()))
    pairs, have = runs(hashes, counts, 2)
    want = [(a, b) for of in words for a, b in zip(of, of[1:], strict=False)]
    assert len(set(zip(want, pairs.tolist(), strict=True))) == len(set(want)) == len(set(pairs.tolist()))
    assert have.tolist() == [max(0, len(w) - 1) for w in words]


def test_long_texts_are_hashed_block_by_block(monkeypatch):
    texts = [b"one two  three " * 50, b"", b"x" * 300 + b" one", b"  two"]
    whole = word_hashes(texts)
    monkeypatch.setattr("outletlens.llm.shingles._BLOCK", 40)
    monkeypatch.setattr("outletlens.llm.shingles._block_powers", lambda: _powers(80))
    assert all((a == b).all() for a, b in zip(word_hashes(texts), whole, strict=True))


def _documents():
    draw = random.Random(4)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    rows = [(i, f"{text(60)}\nRead  more HERE\n{text(60)}", "h") for i in range(40)]  # a line that all share
    rows += [(100 + i, f"{text(20)}\n" + "read more here\n" * 10, "h") for i in range(3)]  # little else
    copied = [text(80), text(80)]
    rows += [(200 + i, "\n".join(copied), "h") for i in range(50)]  # exact copies
    rows += [(300 + i, "\n".join([*copied, f"end {i}"]), "h") for i in range(50)]  # near copies
    rows += [(400, "read more here\n" * 20 + text(60), "other host"), (401, None, None), (402, "", None), (403, "a | b\nä #\na | b", "h")]
    rows += [(404, "one two three " * 40, "h"), (None, text(70), None), rows[0]]
    return [(i, t, None, s, len(t or ""), "clash") for i, t, s in rows]


def test_measures_and_verdicts(spark):
    rows = _documents()
    out = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    measured = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out)
    assert measured == Counter((r[0], *_plain(r[1])) for r in rows)
    kept = {r.doc_id for r in out if r.kept}
    assert kept == {*range(40), *range(200, 250), *range(300, 350), 400, None}


def test_kept_documents_lose_only_shared_lines(spark):
    docs = spark.createDataFrame(_documents(), SCHEMA)
    out = filter_documents(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r for r in out.collect()}
    assert "HERE" not in texts[3].text and len(texts[3].text.split()) == 120 and texts[3].n_chars == len(texts[3].text)
    assert len(texts[220].text.split()) == 160
    assert filter_documents(docs.limit(0)).count() == 0


def test_templates_and_footers_are_told_from_copies(spark):
    draw = random.Random(6)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    rows = []
    for share in (60, 70, 80):  # pages that are mostly template, each with a text of its own
        template = text(2 * share)
        rows += [(1000 * share + i, f"{template}\n{text(200 - 2 * share)}", f"host {share}") for i in range(40)]
    footer, copied = "all rights reserved by us", text(150)
    rows += [(i, f"{text(150)}\n{footer}", "h") for i in range(20)]
    rows += [(100 + i, f"{copied}\n{footer}\nend {i}", "h") for i in range(100)]  # many copies of one more page
    out = judge(spark.createDataFrame([(i, t, None, s, len(t), "") for i, t, s in rows], SCHEMA)).collect()
    assert {r.doc_id: r.n_boilerplate_words for r in out} == {i: 5 if s == "h" else 2 * int(s[5:]) for i, _, s in rows}
    assert {r.doc_id for r in out if r.kept} == {*range(20), *range(100, 200)}
