"""64-bit hashes of words and of runs of words, for many texts at once.

Words lie between ASCII white space. A word's hash is a polynomial over its UTF-8 bytes, taken from running
sums over all texts of a batch, so no Python code runs per word.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_RANDOM = np.random.default_rng(20).integers(1, 2**63, 300, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE, _FACTOR = _RANDOM[:256], _RANDOM[256]
_BLOCK = 1 << 19
_WHITE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    inverse = np.array([pow(int(_FACTOR), -1, 1 << 64)], np.uint64)
    up, down = np.full(size, _FACTOR), np.full(size, inverse[0])
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_block_powers = cache(lambda: _powers(2 * _BLOCK))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in a row, and how many words each text has."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data) - 1:  # a block from one white space to another, which bounds what is held beside the text
        end = min(at + _BLOCK, len(data) - 1)
        while not _WHITE[data[end]]:
            end += 1
        part = data[at : end + 1]
        up, down = _block_powers() if len(part) <= 2 * _BLOCK else _powers(len(part))
        edges = np.flatnonzero(np.diff(_WHITE[part]))  # a word's bytes are edges[0] + 1 to edges[1], and so on
        first, last = edges[::2], edges[1::2]
        sums = np.cumsum(_VALUE[part] * up[: len(part)], dtype=np.uint64)
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate([*hashes, np.empty(0, np.uint64)]), np.diff(np.searchsorted(np.concatenate([*starts, np.empty(0, np.int64)]), begins))


def runs(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` successive words of a text, and how many of these each text has."""
    have = np.maximum(counts - width + 1, 0)
    inside = np.concatenate([[0], np.cumsum(have)])
    starts = np.repeat(np.cumsum(counts) - counts - inside[:-1], have) + np.arange(inside[-1])
    out = np.zeros(len(starts), np.uint64)
    for i in range(width):
        out = mixed(out + words[starts + i] * _RANDOM[260 + i])
    return out, have
