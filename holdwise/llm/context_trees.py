"""Code lengths of byte sequences under prediction by partial matching.

Each language has a context tree of up to `ORDER` preceding bytes. A byte seen after a
context costs -log2(count / (total + distinct)); one never seen there pays the escape,
-log2(distinct / (total + distinct)), and is coded in the next shorter context, down to a
uniform code. The statistics are frozen, so the cost of a byte depends only on the bytes
just before it. All costs are therefore worked out once for every sequence seen in
training, and scoring is a lookup per byte and order, for all languages at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ORDER = 3
UNIFORM_BITS = 8.0


class Level(NamedTuple):
    """Costs at one context length, sorted by code; a column per language."""

    symbols: np.ndarray  # codes of context and byte
    bits: np.ndarray  # whole cost of the byte after the context, escapes included
    contexts: np.ndarray  # codes of the contexts alone
    escapes: np.ndarray  # cost of leaving the context; 0 where a language never saw it


class ContextTrees(NamedTuple):
    languages: list[str]
    levels: list[Level]  # from the empty context up to ORDER bytes

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that each language's tree needs for `data`."""
        return self._bits(sequence_codes(data), ORDER).sum(0, dtype=np.float64)

    def _bits(self, codes: np.ndarray, order: int) -> np.ndarray:
        """Cost of the last byte of every code, one column per language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), UNIFORM_BITS, np.float32)
        level = self.levels[order]
        found, at = _lookup(level.symbols, codes)
        bits = level.bits[at]
        if not found.all():
            unseen = codes[~found]
            known, at = _lookup(level.contexts, unseen >> np.uint32(8))
            left = np.where(known[:, None], level.escapes[at], np.float32(0))
            bits[~found] = left + self._bits(_shorter(unseen, order), order - 1)
        return bits


def sequence_codes(data: bytes) -> np.ndarray:
    """A 32-bit code of every byte with the `ORDER` bytes before it; blanks precede the first."""
    padded = np.frombuffer(b" " * ORDER + data, np.uint8).astype(np.uint32)
    n = len(data)
    return padded[:n] << 24 | padded[1 : n + 1] << 16 | padded[2 : n + 2] << 8 | padded[3:]


def _shorter(codes: np.ndarray, order: int) -> np.ndarray:
    """The codes without their first context byte."""
    return codes & np.uint32((1 << 8 * order) - 1)


def _lookup(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return keys[at] == codes, at


def build_trees(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Trees from each language's counts of full-order codes (codes, counts)."""
    languages = sorted(counts)
    trees = ContextTrees(languages, [])
    for order in range(ORDER + 1):
        seen = [(_shorter(codes, order + 1), n) if order < ORDER else (codes, n) for codes, n in map(counts.get, languages)]
        symbols = np.unique(np.concatenate([codes for codes, _ in seen]))
        contexts, context_of = np.unique(symbols >> np.uint32(8), return_inverse=True)
        bits = trees._bits(_shorter(symbols, order), order - 1)
        escapes = np.zeros((len(contexts), len(languages)), np.float32)
        for column, (codes, n) in enumerate(seen):
            count = np.bincount(np.searchsorted(symbols, codes), n, len(symbols))
            total = np.bincount(context_of, count, len(contexts))
            distinct = np.bincount(context_of, count > 0, len(contexts))
            used = total > 0
            escapes[used, column] = np.log2((total + distinct)[used] / distinct[used])
            coded = count > 0
            bits[:, column] += escapes[context_of, column]
            bits[coded, column] = np.log2((total + distinct)[context_of[coded]] / count[coded])
        trees.levels.append(Level(symbols, bits, contexts, escapes))
    return trees
