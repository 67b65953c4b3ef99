"""Language identification of mixed texts: spans of words in one language, found by Viterbi.

Training counts groups of three characters by language on a bounded sample of labelled documents. A word scores
for each language by the groups it holds; only languages that use the word's script take part. The best path
over a text's words then labels each with a language, where every switch from one language to another costs a
penalty, so that a span changes language only on the evidence of several words. The language with the most
letters is the text's; the score is its share of them.

Texts that are null or have no letter are ``und`` with score 0. A text in a script that no training document
uses gets the language seen most often, with score 0, as its letters speak for none. Without any labelled
document everything is ``und``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm.chunks import portions
from outletlens.sources.tables import read_table

SAMPLE_DOCS = 1000  # labelled documents learned from, for each language
SWITCH = 12.0  # cost of a change of language, in nats
UNKNOWN = "und"

_CELLS = 1 << 16
# Scripts by the first code points of their ranges; letters before 0x370 count as Latin, what is unlisted as "other".
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic", 0x0780: "other", 0x0900: "devanagari",
    0x0980: "bengali", 0x0A00: "other", 0x0B80: "tamil", 0x0C00: "other", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian", 0x1100: "hangul",
    0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana", 0x3100: "han", 0x3130: "hangul", 0x3190: "han", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "other", 0x20000: "han",
}
_NAMES = sorted(set(SCRIPTS.values()))


@cache
def _letters() -> np.ndarray:
    """For every code point the number of its script, or -1 if it is no letter."""
    table = np.array([_NAMES.index(s) for s in SCRIPTS.values()])[np.searchsorted(list(SCRIPTS), np.arange(0x110000), "right") - 1]
    table[[not unicodedata.category(chr(i)).startswith("L") for i in range(0x110000)]] = -1
    return table.astype(np.int8)


class Words:
    """The words (runs of letters) of several texts, and the cells of their groups of three characters."""

    def __init__(self, texts: list[str]):
        points = np.frombuffer(("\n" + "\n".join(t.lower() for t in texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
        script = _letters()[points]
        edges = np.flatnonzero(np.diff(script >= 0)) + 1
        self.first, self.last = edges[::2], edges[1::2]
        self.script, self.size = script[self.first], self.last - self.first
        plain = np.where(script >= 0, points, 0).astype(np.uint64)  # a word's groups include its two ends
        mix = plain[:-2] * np.uint64(0x9E3779B97F4A7C15) + plain[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + plain[2:] * np.uint64(0x165667B19E3779F9)
        self.cells = (mix >> np.uint64(48)).astype(np.int64)  # of the group around each letter, one place to its left
        breaks = np.flatnonzero(points == 10)
        at = np.cumsum([0, *(t.lower().count("\n") + 1 for t in texts)])
        self.counts = np.diff(np.searchsorted(self.first, breaks[at]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, cell, n); cells from ``_CELLS`` on count words by script."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = Words([text])
            inside = np.zeros(len(words.cells) + 1, np.int64)
            inside[words.first - 1], ends = 1, words.last - 1
            np.subtract.at(inside, ends, 1)
            total = totals.setdefault(lang, np.zeros(_CELLS + len(_NAMES), np.int64))
            total[:_CELLS] += np.bincount(words.cells[np.cumsum(inside)[:-1] > 0], minlength=_CELLS)
            total[_CELLS:] += np.bincount(words.script, minlength=len(_NAMES))
    for lang, total in totals.items():
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(total[cell])], names=["lang", "cell", "n"])


class LanguageModel:
    """Log scores of all cells by language, and the scripts that each language uses."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        order = np.argsort(-counts.sum(axis=1), kind="stable")  # ties go to the language seen most
        self.langs = [langs[i] for i in order]
        cells, scripts = counts[order, :_CELLS], counts[order, _CELLS:]
        self.scores = np.log((cells + 0.1) / (cells.sum(axis=1, keepdims=True) + 0.1 * _CELLS)).T.astype(np.float32)
        self.uses = (scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)).T & (scripts.T > 0)

    def label(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of all texts and the language number of each; -1 in scripts of no language."""
        words = Words(texts)
        if not len(words.first):
            return words, np.empty(0, np.int64)
        sums = np.zeros((len(words.cells) + 1, len(self.langs)))
        np.cumsum(self.scores[words.cells], axis=0, out=sums[1:], dtype=np.float64)
        scores = sums[words.last - 1] - sums[words.first - 1]
        uses = self.uses[words.script]
        known = uses.any(axis=1)
        scores = np.where(uses, scores, np.where(known, -1e6, 0.0)[:, None])
        labels = _viterbi(scores, words.counts)
        return words, np.where(known, labels, -1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        words, labels = self.label(texts)
        text = np.repeat(np.arange(len(texts)), words.counts)
        letters = np.bincount(text, words.size, len(texts))
        by = np.bincount((text * len(self.langs) + labels)[labels >= 0], words.size[labels >= 0], len(texts) * len(self.langs)).reshape(len(texts), -1)
        best = by.argmax(axis=1)
        return [self.langs[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)], by.max(axis=1) / np.maximum(letters, 1)


def _viterbi(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Best labels of each text's words; a step handles the same word of all texts that are long enough."""
    order = np.argsort(-counts, kind="stable")
    begins, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")  # texts with a word at each step
    stay = np.ones(scores.shape, bool)
    leap = np.zeros(len(scores), np.int64)  # the language that a switch comes from
    best = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(active):
        at, reach = begins[:n] + step, best[:n]
        if step:
            leap[at] = reach.argmax(axis=1)
            switched = reach.max(axis=1, keepdims=True) - SWITCH
            stay[at] = reach >= switched
            reach = np.maximum(reach, switched)
        best[:n] = reach + scores[at]
    labels, now = np.zeros(len(scores), np.int64), best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        labels[at] = now[:n]
        now[:n] = np.where(stay[at, now[:n]], now[:n], leap[at])
    return labels


def train(docs: DataFrame, per_language: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learn from text and lang: of each language the ``per_language`` documents that come first by hash."""
    read = docs.select("lang", "text", F.xxhash64("text").alias("draw")).filter("lang is not null and text is not null")
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = read.withColumn("first", first).filter(F.col("first") <= per_language)
    counted = sample.select("lang", "text").mapInArrow(_count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()  # at most the number of cells for each language
    if not rows.num_rows:
        return None
    langs, at = np.unique(np.array(rows["lang"].to_pylist(), object), return_inverse=True)
    counts = np.zeros((len(langs), _CELLS + len(_NAMES)))
    counts[at, rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(list(langs), counts)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score for each row of ``docs``, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for some in portions(texts, 1_000_000):
                part = [text or "" for text in texts[some]]
                langs, scores = model.predict(part) if model else ([UNKNOWN] * len(part), np.zeros(len(part)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[some], pa.array(langs, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, train(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
