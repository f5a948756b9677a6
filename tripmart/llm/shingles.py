"""Word shingles of texts as sorted 64-bit hashes, computed with array operations."""

from __future__ import annotations

import numpy as np

WORDS = 5
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.where(_SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * _STEP))
_powers = np.cumprod(np.full(256, _STEP))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``; A-Z count as a-z, ASCII white space separates."""
    global _powers
    data = np.frombuffer(text.encode().translate(_LOWER), np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(data) else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    at = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * int(lengths.max()), _STEP))
    return mix(np.add.reduceat(_BYTES[data[starts[0]:]] * _powers[at], starts - starts[0]))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one run."""
    words = word_hashes(text)
    size = min(WORDS, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs * _STEP + words[k: len(words) - size + 1 + k])
    return np.unique(runs)
