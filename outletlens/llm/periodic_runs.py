"""Stretches of words that repeat with a period, found by recompression.

A portion of texts becomes one row of word numbers, which is compressed into a run-length grammar: equal neighbours
merge into blocks, then pairs of neighbours into new symbols, by turns, until one symbol is left. Equal stretches get
equal symbols but for a few at their edges, so two places are compared by climbing the grammar while they agree and
going down again where they differ: a few steps for each level, however long the common stretch is.

A run of period ``q`` and at least ``4 * q`` words has equal words ``q`` apart for ``3 * q`` places in a row. So for
each period one place in ``3 * q`` is tried, and both extensions of a place that agrees give the whole run.

Words lie between ASCII white space; case counts. Null, empty and blank texts have no runs and an empty ``collapsed``.
Each row is judged by itself, so repeated rows and ids stay. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.chunks import spread

LEAST_WORDS = 6
LEAST_PERIODS = 4
_PORTION = 1_000_000  # bytes of text handled at once
_TRIED = 1_000_000  # places tried at once
_RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar:
    """A run-length grammar of a row of symbols. Even levels turn into the next one by blocks, odd ones by pairs."""

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.inside, self.first = [symbols.astype(np.int64)], [], []
        fresh = int(symbols.max()) + 1
        while len(row := self.symbols[-1]) > 1:
            if len(self.symbols) % 2:
                head = np.concatenate([[True], row[1:] != row[:-1]])
                first = np.flatnonzero(head)
                size = np.diff(np.append(first, len(row)))
                joined = np.flatnonzero(size > 1)
                names = np.stack([row[first[joined]], size[joined]], 1)
            else:
                left = (row + len(self.symbols)) * np.int64(0x5851F42D4C957F2D) >> 40 & 1  # a random half, another one each time
                second = np.concatenate([[False], (left[:-1] == 1) & (left[1:] == 0)])
                head = ~second
                first = np.flatnonzero(head)
                joined = np.cumsum(head)[second] - 1
                names = np.stack([row[:-1][second[1:]], row[second]], 1)
            above = row[first]
            _, number = np.unique(names[:, 0] << 32 | names[:, 1], return_inverse=True)
            above[joined] = fresh + number
            fresh += len(joined)
            self.symbols.append(above)
            self.inside.append(np.cumsum(head) - 1)
            self.first.append(np.append(first, len(row)))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on. Some symbol that occurs once must end each."""
        begin, which, stopped = a, np.arange(len(a)), []
        for level, (inside, first) in enumerate(zip(self.inside, self.first, strict=True)):
            up_a, up_b = inside[a], inside[b]
            within = (first[up_a] != a) | (first[up_b] != b)
            step = np.where(within, self._equal(level, a, b), 0)
            a, b = a + step, b + step
            up_a, up_b = inside[a], inside[b]
            ended = (within & (step == 0)) | (first[up_a] != a) | (first[up_b] != b)
            stopped.append((which[ended], a[ended], b[ended]))
            which, a, b = which[~ended], up_a[~ended], up_b[~ended]
        for level in range(len(self.first) - 1, -1, -1):
            a, b = self.first[level][a], self.first[level][b]
            step = self._equal(level, a, b)
            late, late_a, late_b = stopped[level]
            which, a, b = np.concatenate([which, late]), np.concatenate([a + step, late_a]), np.concatenate([b + step, late_b])
        out = np.empty(len(begin), np.int64)
        out[which] = a
        return out - begin

    def _equal(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far ``a`` and ``b`` agree within a block or, between pairs, for one symbol."""
        row = self.symbols[level]
        if level % 2:
            return (row[a] == row[b]).astype(np.int64)
        inside, first = self.inside[level], self.first[level]
        return np.where(row[a] == row[b], np.minimum(first[inside[a] + 1] - a, first[inside[b] + 1] - b), 0)


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of every run in texts of ``counts`` words, given in a row as numbers."""
    texts, total = len(counts), int(counts.sum()) + len(counts) + 1
    begins = np.cumsum(counts + 1) - counts  # a symbol of its own stands before, between and after the texts
    row = np.arange(total) + (int(words.max()) + 1 if len(words) else 0)
    row[spread(begins, counts)] = words
    periods = counts // LEAST_PERIODS
    text = np.repeat(np.arange(texts), periods)
    period = spread(np.ones(texts, np.int64), periods)
    tries = (counts[text] - period - 1) // ((LEAST_PERIODS - 1) * period) + 1
    ends, found = np.cumsum(tries), [np.empty((0, 4), np.int64)]
    ahead = back = None
    cut = 0
    while cut < len(tries):
        stop = max(cut + 1, int(np.searchsorted(ends, ends[cut] - tries[cut] + _TRIED, "right")))
        of = np.repeat(np.arange(cut, stop), tries[cut:stop])
        step = spread(np.zeros(stop - cut, np.int64), tries[cut:stop]) * (LEAST_PERIODS - 1)
        cut = stop
        at = begins[text[of]] + step * period[of]
        same = row[at] == row[at + period[of]]
        if not same.any():
            continue
        if ahead is None:
            ahead, back = Grammar(row), Grammar(row[::-1])
        of, at = of[same], at[same]
        q = period[of]
        start = at - back.common(total - at, total - at - q)
        length = at + q + ahead.common(at, at + q) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.stack([text[of], start - begins[text[of]], length, q], 1)[long])
    rows = np.unique(np.concatenate(found), axis=0)
    smallest = np.ones(len(rows), bool)  # of the periods of one stretch
    smallest[1:] = (rows[1:, :3] != rows[:-1, :3]).any(1)
    rows = rows[smallest]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return tuple(rows.T)


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _texts_runs(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repetitions."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, of = split.flatten(), pc.list_parent_indices(split)
    full = pc.not_equal(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    words, of = words.filter(full), of.filter(full)
    counts = np.bincount(of.to_numpy(), minlength=len(texts)).astype(np.int64)
    text, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), counts)
    runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    begins, edges = np.cumsum(counts) - counts, np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, begins[text] + start + period, 1)
    np.add.at(edges, begins[text] + start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0
    left = np.bincount(of.to_numpy()[kept], minlength=len(texts))
    joined = pc.binary_join(pa.ListArray.from_arrays(_offsets(left), words.filter(pa.array(kept))), " ")
    return pa.ListArray.from_arrays(_offsets(np.bincount(text, minlength=len(texts))), runs), joined


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
        edges = [0, *(np.flatnonzero(np.diff(size // _PORTION)) + 1), batch.num_rows]
        for first, last in zip(edges, edges[1:], strict=False):
            if first < last:
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), *_texts_runs(part.column(1))], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` by start and period (word numbers from 0), and the text ``collapsed`` to each run's first period."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _search, f"doc_id long, runs {_RUNS}, collapsed string")
