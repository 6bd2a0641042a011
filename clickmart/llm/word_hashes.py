"""64-bit hashes of words and word windows, computed on whole byte arrays.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Its hash is a
polynomial of per-byte random values modulo 2**64; windows of words are hashed
the same way over the word hashes.  Both use prefix sums, so every hash of a
text costs a few array operations, whatever the window length.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_IS_WORD_BYTE = np.ones(256, dtype=np.int8)
_IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = 0
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * len(_powers[base])), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair of bounds."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where each word starts and ends."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = _IS_WORD_BYTE[np.frombuffer(text, dtype=np.uint8)]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def hash_words(text: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    return _range_hashes(_BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)], starts, ends)


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if there are fewer."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _range_hashes(words, starts, starts + length)


def hash_ranges(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of words ``words[start:end]``."""
    return _range_hashes(words, starts, ends)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words.

    A text with fewer words has its whole word sequence as the only element; a
    text without words has none.
    """
    words = hash_words(text)
    return np.unique(hash_windows(words, min(length, len(words)))) if len(words) else words
