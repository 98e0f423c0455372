"""Word shingles of a text as sets of 64-bit hashes, computed with numpy array operations.

Words are maximal runs of characters other than the ASCII blanks, after A-Z
are lower-cased. A text of at least ``width`` words has the set of its distinct
``width``-word shingles; a shorter one has one shingle, its whole sequence of
words; a text without words has none.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_PLACES = 1 << 14


def _odd_numbers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE = _odd_numbers(11, 256)
_PLACE = _odd_numbers(12, _PLACES)
_SLOT = _odd_numbers(13, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8)
    solid = ~_BLANK[raw]
    edge = np.diff(solid.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE[raw[solid]] * _PLACE[place % _PLACES], first))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted 64-bit hashes."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for slot in range(width):
        total += words[slot : len(words) - width + 1 + slot] * _SLOT[slot]
    return np.unique(mix(total))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a & b| >= percent * |a | b| for two sorted sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
