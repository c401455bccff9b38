"""Arithmetic on bitmaps that hold one bit of a number for every row of a block.

Bitmaps are arrays of 64-bit words. A number per row is a list of bitmaps, its slices,
least significant first.
"""

from __future__ import annotations

import numpy as np

Slices = list[np.ndarray]


def pack(flags: np.ndarray) -> np.ndarray:
    """The bitmap of one flag per row; rows are filled up to whole words with zeros."""
    return np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view("<u8")


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    """The rows whose bit is set, in order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def add_up(waiting: list[Slices]) -> Slices:
    """The sum per row of all bitmaps, those in `waiting[n]` counting 2**n each.

    Full adders turn three bitmaps of one weight into one of that weight and a carry.
    """
    total: Slices = []
    weight = 0
    while weight < len(waiting):
        here = waiting[weight]
        if len(here) > 1 and weight + 1 == len(waiting):
            waiting.append([])
        while len(here) > 2:
            a, b, c = here.pop(), here.pop(), here.pop()
            either = a ^ b
            waiting[weight + 1].append((a & b) | (c & either))
            here.insert(0, either ^ c)
        if len(here) == 2:
            waiting[weight + 1].append(here[0] & here[1])
            here = [here[0] ^ here[1]]
        total.append(here[0] if here else None)
        weight += 1
    blank = np.zeros_like(next(s for s in total if s is not None)) if total else None
    return [blank if s is None else s for s in total]


def at_least(number: Slices, bound: int, among: np.ndarray) -> np.ndarray:
    """The rows of `among` whose number is `bound` or more."""
    if bound >> len(number):
        return np.zeros_like(among)
    above, equal = np.zeros_like(among), among
    for n in reversed(range(len(number))):
        if bound >> n & 1:
            equal = equal & number[n]
        else:
            above = above | (equal & number[n])
            equal = equal & ~number[n]
    return above | equal


def greatest(number: Slices, k: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of `among` surely within the `k` greatest numbers, and the rows that tie for
    the places left. The slices are gone through from the most significant downward."""
    sure, tied = np.zeros_like(among), among
    if count(among) <= k:
        return among, sure
    for bits in reversed(number):
        high = tied & bits
        found = count(sure) + count(high)
        if found <= k:
            sure = sure | high
            tied = tied & ~bits
        else:
            tied = high
        if found == k:
            return sure, np.zeros_like(among)
    return sure, tied
