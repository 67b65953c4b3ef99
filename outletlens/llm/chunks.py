"""Token ids of texts by way of their distinct chunks.

A tokenizer that never joins characters across a space gives a text the ids of its chunks, one after another.
A corpus repeats its words, so a task encodes each chunk once and looks up the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

KEPT_CHUNKS = 600_000
AT_ONCE = 10_000  # chunks encoded in one call, which bounds what an encoder holds


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class ChunkIds:
    """Encodes chunks; remembers the first chunks it meets, ``most`` of them, which bounds its memory."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = KEPT_CHUNKS):
        """``encode`` returns the ids of all chunks in a row, and how many each has."""
        self.encode, self.most, self.places = encode, most, {}
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)  # of all remembered chunks, in a row

    def __call__(self, chunks: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has; ``counts`` tells how many of the chunks are each text's."""
        coded = chunks.dictionary_encode()  # from here on, Python sees each different chunk once
        different, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.places
        fresh = [chunk for chunk in different if chunk not in places]
        kept = len(places), len(self.ids)
        if fresh:
            some = [self.encode(fresh[i : i + AT_ONCE]) for i in range(0, len(fresh), AT_ONCE)]
            ids, lengths = (np.concatenate(part) for part in zip(*some, strict=True))
            places.update(zip(fresh, range(kept[0], kept[0] + len(fresh)), strict=True))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        at = np.fromiter((places[chunk] for chunk in different), np.int64, len(different))[coded.indices.to_numpy()]
        lengths = self.lengths[at]
        out = self.ids[spread((np.cumsum(self.lengths) - self.lengths)[at], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        if len(places) > self.most:
            for chunk in fresh:
                del places[chunk]
            self.ids, self.lengths = self.ids[: kept[1]], self.lengths[: kept[0]]
        return out, np.diff(ends)


def portions(texts: list[str | None] | np.ndarray, most: int = 2_000_000) -> Iterable[slice]:
    """Cut a batch, given by its texts or their lengths, so that each portion has about ``most`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") if text is None or isinstance(text, str | bytes) else int(text)
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
