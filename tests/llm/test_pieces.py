"""Segmentation into pieces against the library's own unigram model, and exact round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outletlens.llm.chunks import ChunkIds
from outletlens.llm.pieces import PieceModel, document_pieces, encode_pieces, words_of

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "a", "The cat  sat on the mat. ", "  two", "naïve café 한글 \U0001f600", "▁ literal ▁mark", "tab\tnew\nline", "x" * 5000, "a\x00b", "¿Qué?   "]


@pytest.fixture(scope="module")
def pieces():
    return PieceModel(MODEL)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """The library's unigram encoder over the same pieces and scores."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def _encode(pieces, text):
    ids, _ = pieces.encode_words(words_of(text))
    return ids.tolist()


def test_paths_score_as_well_as_the_librarys(pieces, unigram):
    score = lambda ids: sum(unigram.get_score(i) for i in ids)
    for text in [t for t in TEXTS if t and "▁" not in t and "\x00" not in t]:
        ours, theirs = _encode(pieces, text), unigram.encode(text)
        assert score(ours) == pytest.approx(score(theirs)), text
        assert unigram.decode(ours) == text


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" ▁eaté\n")), max_size=60))
def test_every_text_decodes_to_itself(pieces, text):
    assert pieces.decode(_encode(pieces, text)) == text


def test_rows_keep_their_order_and_nulls(spark, pieces):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, "a"])] + [(None, "no id")]
    out = encode_pieces(spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, ids string"), MODEL).collect()
    assert sorted((r.doc_id, r.decoded) for r in out if r.doc_id is not None) == sorted(((i, t) for i, t in rows[:-1]), key=lambda r: r[0])
    assert all(r.n_tokens == len(r.ids) for r in out)
    assert all(r.ids == _encode(pieces, r.decoded) for r in out if r.decoded is not None)
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


def test_a_full_memory_of_chunks_changes_nothing(pieces):
    lookup = ChunkIds(pieces.encode_words, 3)
    for _ in range(3):
        ids, lengths = lookup(pa.array([word for t in TEXTS for word in words_of(t)]), np.array([len(words_of(t)) for t in TEXTS]))
        assert ids.tolist() == [i for t in TEXTS for i in _encode(pieces, t)]
        assert lengths.sum() == len(ids)


def test_frequent_words_stay_whole(spark, pieces, tmp_path):
    texts = ["the language of the people", "people and the language", "", None, "the  end \U0001f600"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in document_pieces(spark, str(tmp_path), MODEL).collect()}
    assert [pieces.texts[i] for i in out[0].ids] == [b" the", b" language", b" of", b" the", b" people"]
    assert [out[i].decoded for i in range(5)] == texts
