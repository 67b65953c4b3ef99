"""The base forms against plain searches, and what the trained classifier adds. All data here is invented."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from outletlens.llm.personal_data import BASE, base_spans, document_personal_data, mask_documents


def _plain(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(i, *m.span()) for i, kind in enumerate(BASE) for m in re.finditer(rules[kind][0], text) if rules[kind][1](m[0])]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"a@@.. +-(1207é%", "4111111111111111", "255", "256", "001", "a@b.c", "+1 (555) 010-9999"]), max_size=14).map("".join))
def test_base_spans(text):
    assert base_spans(text) == _plain(text)


def test_documents(spark, tmp_path):
    secret = "token = \"4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e\""
    rows = [(1, "né a.b@c.example 10.0.0.1"), (2, None), (3, ""), (None, "+1 (555) 010-9999"), (5, "é" * 300_000 + " 4111 1111 1111 1111"), (5, "twice"), (5, "twice")]
    rows += [(10 + i, f"some words {secret} more") for i in range(20)] + [(40 + i, f"version 9{i}1-234-5678 of it") for i in range(20)]
    rows += [(70, "call me: 212-555-0187"), (71, "nothing to see at all, 12 of 30")]
    docs = spark.createDataFrame([(i, t, len(t or ""), "clash") for i, t in rows], "doc_id long, text string, n_chars long, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = document_personal_data(spark, str(tmp_path)).collect()
    listed = lambda t: ",".join(f"{BASE[k]}:{a}:{b}" for k, a, b in _plain(t or ""))
    assert sorted((str(r.doc_id), r.base_sha256) for r in out) == sorted((str(i), hashlib.sha256(listed(t).encode()).hexdigest()) for i, t in rows)
    spans = {r.doc_id: r.spans for r in out}
    assert spans[1] == "email:3:16,ip:17:25" and spans[5] in ("", "card:300001:300020")
    assert spans[12] == "secret:20:60" and spans[45] == "" and spans[71] == "" and spans[70] == "local_phone:9:21"
    masked = mask_documents(docs)
    assert masked.columns == docs.columns
    texts = [(r.doc_id, r.text, r.n_chars) for r in masked.collect()]
    assert len(texts) == len(rows) and (1, "né <email> <ip>", 15) in texts and (2, None, None) in texts and (12, 'some words token = "<secret>" more', 34) in texts
    assert mask_documents(docs.limit(0)).count() == 0
