"""Token files hold exactly the tokenizer's ids of the whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outletlens.llm.token_files import WordTokenizer, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)
BY_WORD = WordTokenizer(PATH)


def _ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \ń'sİé <|>")), max_size=60))
def test_cutting_at_spaces_keeps_the_ids(text):
    ids, lengths = BY_WORD(pa.array([text]))
    assert ids.tolist() == _ids(text) and lengths.tolist() == [len(ids)]


def test_special_tokens_in_a_text():
    for text in ("a <|endoftext|> b", "a<|endoftext|>b <|startoftext|>", "<|endoftext|>\n<|endoftext|><|endof text|>"):
        assert BY_WORD(pa.array([text]))[0].tolist() == _ids(text)
    assert 49407 in _ids("a <|endoftext|> b")


def test_files_return_every_document(spark, tmp_path):
    rows = [(7, "The cat sat."), (3, None), (3, ""), (9, "word " * 5000), (1, "It's\n<|endoftext|> here"), (7, "The cat sat."), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    got = read_token_files(write_token_files(docs, f"{tmp_path}/new", PATH, end_id=2)).orderBy("start").collect()
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*_ids(text), 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, f"{tmp_path}/none", PATH, end_id=2)).count() == 0
