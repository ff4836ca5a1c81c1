"""Hashes of the words and word shingles of whole texts, computed over the
bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, so that a worker's arrays stay small; a longer text is hashed alone.
SLICE_BYTES = 1 << 18

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_STEP = _U(0xBF58476D1CE4E5B9)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


#: Values of bytes: all distinct, and with A-Z counting as a-z.
EXACT = mix(np.arange(1, 257, dtype=_U) * _ODD)
FOLDED = np.concatenate([EXACT[:65], EXACT[97:123], EXACT[91:]])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(size, _ODD), np.full(size, _U(pow(int(_ODD), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data``, and the number of words before each
    text; texts begin at ``starts``, whose last entry is the length.  Words
    are what ASCII white space separates, compared by ``values``."""
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(starts), np.int64)
    up, down = _powers(max(2 * SLICE_BYTES, 1 << int(len(data)).bit_length()))
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first = word & (edge[:-1] | ~np.r_[False, word[:-1]])
    last = word & (edge[1:] | ~np.r_[word[1:], False])
    sums = np.cumsum(values[data] * up[: len(data)])
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    hashes = (sums[end] - np.where(begin > 0, sums[begin - 1], _U(0))) * down[begin]
    return mix(hashes), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words.  A
    text with fewer words has one shingle, one without words (or null) none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        words, bounds = word_hashes(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        rolled = words[: max(0, len(words) - width + 1)].copy()
        for k in range(1, width):
            rolled = rolled * _STEP + words[k : len(rolled) + k]
        rolled = mix(rolled)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                short = np.array([b - a], _U)
                for k in range(a, b):
                    short = short * _STEP + words[k]
                yield mix(short)
            else:
                yield words[:0]
        at = to
