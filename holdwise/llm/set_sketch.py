"""SetSketch registers of word shingle sets, and what two sketches say of the similarity.

A register is the smallest of one random value per shingle, kept as a step on an exponential
scale. Sketches of unions are maxima of registers, and two registers are equal about as often
as the sets are similar.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

REGISTERS = 140
BASE = 1.001  # ratio of one step of the scale to the next
RATE = 20.0
HIGHEST = 65_535
AT_ONCE = 4_096

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `words` words, with A-Z in lower case.

    Words are separated by ASCII white space. A shorter text is one shingle as a whole; a
    text without words, or null, has none.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    length = min(words, len(parts))
    mixed = np.full(len(parts) - length + 1, length, np.uint64)
    for n in range(length):
        mixed = (mixed ^ hashes[n : n + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of shingles; all zeros for the empty set."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), AT_ONCE):
        least = np.minimum(least, ((values[None, start : start + AT_ONCE] ^ _MASKS) * _FACTORS).min(1))
    waiting = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(waiting) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sets, given the registers of both
    (a row per pair) and their sizes.

    The likelihood of how many registers are greater, smaller or equal is concave in the
    similarity, so halving the interval by the sign of its slope finds the maximum.
    """
    greater, smaller = (left > right).sum(1), (left < right).sum(1)
    equal = left.shape[1] - greater - smaller
    u = n_left / (n_left + n_right)
    v = 1 - u
    part = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * part) / np.log(BASE)

    def slope(x: np.ndarray) -> np.ndarray:
        return part / np.log(BASE) / (1 - x * part)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(25):
        middle = (low + high) / 2
        x, y = np.maximum(u - v * middle, 1e-12), np.maximum(v - u * middle, 1e-12)
        rising = (
            equal * (v * slope(x) + u * slope(y)) / np.maximum(1 - chance(x) - chance(y), 1e-12)
            - greater * v * slope(x) / chance(x)
            - smaller * u * slope(y) / chance(y)
        ) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2
