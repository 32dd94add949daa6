"""Hashes of words and word runs of whole texts, computed with numpy.

A word's hash is a polynomial over its bytes modulo 2^64, taken from running sums over the
text, so a text costs a few vector steps whatever its number of words."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_powers = np.ones((2, 1), np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]  # A to Z count as lower case


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to the n-th."""
    global _powers
    if _powers.shape[1] <= n:
        grown = np.ones((2, 2 * n + 1), np.uint64)
        grown[0, 1:], grown[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(grown, axis=1)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word; words are runs without ASCII white space, A to Z lower-cased."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACES[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, and
    a text without words has none."""
    words = word_hashes(text)
    if len(words) == 0:
        return words
    size_now = min(size, len(words))
    runs = np.full(len(words) - size_now + 1, size_now, np.uint64)
    for k in range(size_now):
        runs = mixed(runs * np.uint64(_BASE) + words[k:len(words) - size_now + 1 + k])
    return np.unique(runs)
