"""Words and word n-grams of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space, tab and the line breaks ``\\n \\v \\f \\r``; A-Z
count as a-z. Texts are hashed a few hundred kilobytes at a time, so that memory stays bounded however
long the texts or the Arrow batches are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 200_000
_U = np.uint64
_random = np.random.default_rng(20_240_229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``first + i`` holds those from ``bounds[i]`` to ``bounds[i + 1]``.

    ``endings`` are the words' last three bytes as one number.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    endings: np.ndarray


class Ngrams(NamedTuple):
    """Hashes of word n-grams, laid out like :class:`Words`."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    return np.concatenate(([_U(1)], np.full(n - 1, _U(base)))).cumprod(dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(1 << 18, 1 << (n - 1).bit_length()))[:n]


def word_hashes(texts: pa.Array) -> Iterator[Words]:
    """Hash the words of every text; NULL texts have none. Yields runs of texts of bounded total size."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + CHUNK_BYTES, side="right")) - 1)
        yield Words(i, *_hash_run(data[ends[i] : ends[j]], ends[i : j + 1] - ends[i]))
        i = j


def _hash_run(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64), np.empty(0, np.int32)
    in_word = ~_IS_SPACE[data]
    opens = in_word.copy()
    opens[1:] &= ~in_word[:-1]
    inner = ends[1:-1]
    inner = inner[inner < len(data)]
    opens[inner] |= in_word[inner]
    closes = in_word.copy()
    closes[:-1] &= ~in_word[1:]
    last = ends[1:-1]
    last = last[last > 0] - 1
    closes[last] |= in_word[last]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    endings = np.zeros(len(starts), np.int32)
    for back in (3, 2, 1):
        endings = endings << 8 | np.where(stops - back >= starts, _LOWER[data[stops - back]], 0)
    return hashes, np.searchsorted(starts, ends), endings


def ngram_hashes(words: Words, n: int) -> Ngrams:
    """Hashes of the ``n``-word sequences of each text; a shorter text with words has one, its whole sequence."""
    hashes, bounds = words.hashes, words.bounds
    sizes = np.diff(bounds)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    starts = np.concatenate(([0], counts.cumsum()))
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    room = np.repeat(bounds[1:], counts)
    found = np.zeros(len(at), np.uint64)
    padded = np.append(hashes, _U(0))
    for k in range(n):
        here = at + k
        found = mix(found * _U(_BASE) + np.where(here < room, padded[np.minimum(here, len(hashes))], _U(0)))
    return Ngrams(words.first, found, starts)
