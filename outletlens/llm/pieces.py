"""SentencePiece encoding and decoding: the most likely segmentation of a text into pieces with log scores.

Pieces lie in a double-array trie over UTF-8 bytes. The best path (Viterbi) is found for all distinct words of
a batch side by side: one step handles the same byte position of every word. Characters that no piece covers
fall back to their bytes. A space is the marker U+2581 in pieces and one marker precedes each text; decoding
turns markers back into spaces and drops the first. A U+2581 of the text itself is written as bytes, so that
every text decodes to itself.

A model of merges has ranks for scores, which don't add up along a path. ``piece_scores`` gives pieces log scores from
their use in a corpus: counted first in the words as the model's own encoder cuts them, then in the best paths.

Null text has an empty list of ids and null as its decoded text; the empty text has the marker alone and
decodes to itself. Repeated rows and ids are encoded each on its own.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.chunks import ChunkIds, portions, spread
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import scratch_table

MARK = "▁"
_LITERAL = b"\xff"  # stands for a U+2581 of the text; no UTF-8 has this byte
_WINDOW = 2048  # states looked through at once for free places
_UNUSED = 0.1  # count of a piece that the corpus doesn't use
_UNKNOWN_COST = 10.0  # an uncovered character scores this much below the worst piece


class DoubleArray:
    """A trie in two arrays: from state s, byte b leads to t = base[s] + b + 1 if check[t] == s."""

    def __init__(self, keys: list[bytes]):
        children: dict[bytes, set[int]] = {b"": set()}
        for key in keys:
            for i in range(len(key)):
                children.setdefault(key[:i], set()).add(key[i] + 1)
                children.setdefault(key[: i + 1], set())
        size = 3 * len(children) + 2 * _WINDOW
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        free, dense = np.ones(size, bool), 0
        free[0] = False
        state, values = {b"": 0}, {key: i for i, key in enumerate(keys)}
        for prefix in sorted(children, key=len):
            at = state[prefix]
            self.value[at] = values.get(prefix, -1)
            if not children[prefix]:
                continue
            labels, window = np.array(sorted(children[prefix])), dense
            while True:
                spots = np.flatnonzero(free[window + 256 : window + _WINDOW]) + window + 256 - labels[0]
                fits = spots[free[spots[:, None] + labels].all(axis=1)]
                if len(fits):
                    break
                dense = window + _WINDOW - 256 if len(spots) < _WINDOW // 20 and window == dense else dense
                window += _WINDOW - 256
            base = int(fits[0])
            self.base[at], free[base + labels], self.check[base + labels] = base, False, at
            state.update((prefix + bytes([label - 1]), base + int(label)) for label in labels)
        end = int(np.flatnonzero(~free)[-1]) + 300
        self.base, self.check, self.value = self.base[:end], self.check[:end], self.value[:end]

    def matches(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """(starts, length, values) of all keys found from ``starts`` on in ``data``, length by length."""
        states, length = np.zeros(len(starts), np.int32), 0
        while len(starts):
            there = starts + length < len(data)
            starts, states = starts[there], states[there]
            to = self.base[states] + data[starts + length] + 1
            on = self.check[to] == states
            starts, states, length = starts[on], to[on], length + 1
            found = self.value[states]
            yield starts[found >= 0], length, found[found >= 0]


class PieceModel:
    """Pieces and their scores, with the trie; small enough to send to every task."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.texts = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.ids = np.array([i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))], np.int32)
        self.scores = np.array([model.get_score(int(i)) for i in self.ids])
        self.trie = DoubleArray([model.id_to_piece(int(i)).encode() for i in self.ids])
        self.lookup = ChunkIds(self.encode_words, 200_000)  # a worker keeps it from task to task
        if any(MARK in model.id_to_piece(int(i)).lstrip(MARK) for i in self.ids):
            raise ValueError(f"{path} has pieces that go beyond a word; texts can't be encoded word by word")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has. Spaces in a word are markers."""
        parts = [word.encode().replace(MARK.encode(), _LITERAL).replace(b" ", MARK.encode()) for word in words]
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.array([len(p) for p in parts], np.int64)
        begins = np.cumsum(sizes) - sizes
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        char_sizes = np.diff(np.append(chars, len(data)))
        # Edges of the lattice: pieces found by the trie, and single characters that no piece equals.
        found = list(self.trie.matches(data, chars))
        start = np.concatenate([s for s, _, _ in found] or [chars[:0]])
        length = np.concatenate([np.full(len(s), n) for s, n, _ in found] or [chars[:0]])
        piece = np.concatenate([v for _, _, v in found] or [chars[:0]])
        size_at = np.zeros(len(data) + 1, np.int64)
        size_at[chars] = char_sizes
        covered = np.zeros(len(data) + 1, bool)
        covered[start[length == size_at[start]]] = True
        bare = chars[~covered[chars]]
        start, length = np.concatenate([start, bare]), np.concatenate([length, size_at[bare]])
        piece = np.concatenate([piece, np.full(len(bare), -1)]).astype(np.int64)
        score = np.where(piece >= 0, self.scores[piece], self.scores.min() - _UNKNOWN_COST)
        # In a word, edges from one position end at different ones: a step takes that position of all words.
        offset = start - np.repeat(begins, sizes)[start]
        order = np.argsort(offset, kind="stable")
        start, length, piece, score = start[order], length[order], piece[order], score[order]
        stops = np.flatnonzero(np.diff(offset[order], append=-1)) + 1
        # Places are one further for each word before, so that a word's end isn't the next one's begin.
        shift = np.repeat(np.arange(len(parts)), sizes)[start]
        source, target = start + shift, start + shift + length
        best, back = np.full(len(data) + len(parts) + 1, -np.inf), np.full(len(data) + len(parts) + 1, -1)
        best[begins + np.arange(len(parts))] = 0
        a = 0
        for b in stops:
            to, reached = target[a:b], best[source[a:b]] + score[a:b]
            better = reached > best[to]
            best[to[better]], back[to[better]] = reached[better], np.arange(a, b)[better]
            a = b
        # Back from every word's end at once; the steps give the edges last first.
        word, at = np.arange(len(parts)), begins + sizes + np.arange(len(parts))
        words_of, edges = [], []
        while len(word := word[(open_ := back[at] >= 0)]):
            at = at[open_]
            edges.append(back[at])
            words_of.append(word)
            at = source[edges[-1]]
        if not edges:
            return np.empty(0, np.int32), np.zeros(len(parts), np.int64)
        edges, words_of, step = np.concatenate(edges), np.concatenate(words_of), np.repeat(np.arange(len(edges)), [len(e) for e in edges])
        edges = edges[np.lexsort((-step, words_of))]
        words_of = np.sort(words_of)
        return self._ids(data, start[edges], length[edges], piece[edges], words_of, len(parts))

    def _ids(self, data, start, length, piece, word, words) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids along the paths, with uncovered characters as ids of their bytes."""
        literal = np.frombuffer(MARK.encode(), np.uint8)
        many = np.where(piece >= 0, 1, np.where(data[start] == _LITERAL[0], len(literal), length))
        ids = np.repeat(np.where(piece >= 0, self.ids[piece], 0), many).astype(np.int32)
        bare = np.flatnonzero(piece < 0)
        if len(bare):
            raw = [literal if data[start[i]] == _LITERAL[0] else data[start[i] : start[i] + length[i]] for i in bare]
            ids[spread((np.cumsum(many) - many)[bare], many[bare])] = self.byte_ids[np.concatenate(raw)]
        return ids, np.bincount(word, weights=many, minlength=words).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.texts[i] for i in ids]).decode(errors="replace")[1:]


def words_of(text: str) -> list[str]:
    """The text with a space before it, cut before each run of spaces."""
    if "  " in text or text[:1] in ("", " ") or text[-1] == " ":
        return re.findall(" *[^ ]+| +", f" {text}")
    return [f" {word}" for word in text.split(" ")]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for some in portions(texts):
            counts = Counter(word for text in texts[some] if text is not None for word in words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def piece_scores(docs: DataFrame, model: str) -> np.ndarray:
    """Log scores of the model's pieces, by how often the texts of ``docs`` use them."""
    from sentencepiece import SentencePieceProcessor

    own, pieces = SentencePieceProcessor(model_file=model), PieceModel(model)
    words = scratch_table(docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "piece_words")

    def cut(some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = own.encode([word[1:] for word in some])  # the encoder puts a marker first
        return np.array([i for of in ids for i in of], np.int64), np.array([len(of) for of in ids])

    for first in (True, False):
        shared = docs.sparkSession.sparkContext.broadcast(pieces)

        def count(batches: Iterator[pa.RecordBatch], first: bool = first, shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.texts), np.int64)
            for batch in batches:
                some, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                for part in portions(some, 100_000):
                    ids, lengths = cut(some[part]) if first else shared.value.encode_words(some[part])
                    np.add.at(total, ids, np.repeat(n[part], lengths))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        used = words.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each piece
        counts = np.full(len(pieces.texts), _UNUSED)
        counts[used["piece"].to_numpy()] = used["n"].to_numpy()
        pieces.scores = np.log(counts[pieces.ids] / counts.sum())
    return pieces.scores


def encode_pieces(docs: DataFrame, model: str, scores: np.ndarray | None = None) -> DataFrame:
    """doc_id, n_tokens, ids and the text decoded from them, for each row of ``docs``; by the model's scores if none are given."""
    pieces = PieceModel(model)
    pieces.scores = pieces.scores if scores is None else scores
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for some in portions(texts):
                part = texts[some]
                words = [[] if text is None else words_of(text) for text in part]
                ids, lengths = pieces.lookup(pa.array((word for own in words for word in own), pa.string()), np.array([len(own) for own in words]))
                ends = np.concatenate([[0], np.cumsum(lengths)])
                none = np.array([text is None for text in part])
                back = [None if empty else pieces.decode(ids[a:b].tolist()) for a, b, empty in zip(ends, ends[1:], none, strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[some], pa.array(lengths), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)), pa.array(back, pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents")
    return encode_pieces(docs, model, piece_scores(docs, model))
