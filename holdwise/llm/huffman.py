"""Canonical Huffman codes of limited length for arrays of ids, written and read with numpy.

Only the lengths of the codes need to be stored: codes of equal length are numbered in order
of their ids. Reading looks up a whole code at a time in a table of every possible window of
bits, and advances many stretches of the text in step, each from its own checkpoint.
"""

from __future__ import annotations

import numpy as np

LONGEST = 16  # bits of a code; more only if there are too many ids for it


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The bits of each code in the best prefix code without codes of more than `longest`
    bits, by package-merge: in every round, the items so far are paired and go in among the
    single ids again. `counts` are above 0."""
    order = np.argsort(counts, kind="stable")
    single, n = counts[order], len(counts)
    lengths = np.zeros(n, np.int64)
    if n < 2:
        return lengths + 1
    pairs, rounds = single[:0], []
    for _ in range(longest):
        items = np.concatenate([single, pairs])
        by_count = np.argsort(items, kind="stable")
        rounds.append(by_count < n)
        items = items[by_count]
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * n - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:taken].sum())
        lengths[:singles] += 1
        taken = 2 * (taken - singles)
    return lengths[np.argsort(order)]


class HuffmanCode:
    """The canonical code that gives each of `ids`, which are in order, a code of so many bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids.astype(np.int64), lengths.astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        order = np.argsort(self.lengths, kind="stable")
        share = 1 << (self.longest - self.lengths[order])  # windows that begin with the code
        self.code_of = np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64)
        self.length_of = np.zeros(len(self.code_of), np.int64)
        self.code_of[self.ids[order]] = (np.cumsum(share) - share) >> (self.longest - self.lengths[order])
        self.length_of[self.ids] = self.lengths
        self.id_in = np.zeros(1 << self.longest, np.uint32)
        self.length_in = np.zeros(1 << self.longest, np.int64)
        self.id_in[: share.sum()] = np.repeat(self.ids[order], share)
        self.length_in[: share.sum()] = np.repeat(self.lengths[order], share)

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> HuffmanCode:
        return cls(ids, code_lengths(counts, max(LONGEST, len(ids).bit_length())))

    def write(self, ids: np.ndarray, sizes: np.ndarray, stretch: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Code texts of `sizes` ids each, every one from a new byte on. Gives the bytes, how
        many of them each text takes, and the bits of each stretch of `stretch` ids."""
        lengths = self.length_of[ids]
        ends = np.cumsum(sizes)
        bits_before = np.concatenate([[0], np.cumsum(lengths)])
        n_bytes = (bits_before[ends] - bits_before[ends - sizes] + 7) // 8
        shift = 8 * (np.cumsum(n_bytes) - n_bytes) - bits_before[ends - sizes]
        at = bits_before[:-1] + np.repeat(shift, sizes)
        words = np.zeros(int(n_bytes.sum()) // 8 + 2, np.uint64)
        word, room = at >> 6, 64 - (at & 63) - lengths
        codes = self.code_of[ids]
        here = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if len(first):
            words[word[first]] = np.bitwise_or.reduceat(here, first)
        over = np.flatnonzero(room < 0)  # at most one code crosses into each word
        words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        starts, n_ids = stretches(sizes, stretch)
        return words.astype(">u8").tobytes()[: int(n_bytes.sum())], n_bytes, bits_before[starts + n_ids] - bits_before[starts]

    def read(self, coded: bytes, sizes: np.ndarray, bits: np.ndarray, stretch: int) -> np.ndarray:
        """The ids of texts written by `write`, from their sizes and the bits of their stretches."""
        starts, n_ids = stretches(sizes, stretch)
        per_text = -(-sizes // stretch)
        first = np.cumsum(per_text) - per_text
        before = np.concatenate([[0], np.cumsum(bits)])
        text_bits = before[first + per_text] - before[first]
        text_starts = 8 * (np.cumsum((text_bits + 7) // 8) - (text_bits + 7) // 8)
        at = before[:-1] + np.repeat(text_starts - before[first], per_text)
        padded = np.frombuffer(coded + bytes(4), np.uint8).astype(np.uint32)
        wide = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        longest_first = np.argsort(-n_ids, kind="stable")
        at, starts = at[longest_first], starts[longest_first]
        live = len(n_ids) - np.cumsum(np.bincount(n_ids, minlength=1))
        found = np.zeros(int(sizes.sum()), np.uint32)
        for step in range(len(live) - 1):
            now = at[: live[step]]
            window = wide[now >> 3] >> (32 - self.longest - (now & 7)).astype(np.uint32) & np.uint32((1 << self.longest) - 1)
            found[starts[: live[step]] + step] = self.id_in[window]
            now += self.length_in[window]
        return found


def stretches(sizes: np.ndarray, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of at most `stretch` ids starts, and how many ids it has, in texts
    of `sizes` ids one after the other."""
    per_text = -(-sizes // stretch)
    place = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = np.repeat(np.cumsum(sizes) - sizes, per_text) + stretch * place
    return starts, np.minimum(stretch, np.repeat(sizes, per_text) - stretch * place)
