"""Approximate nearest neighbours by counting collisions of single projections.

Every projection keeps the vectors in sorted order. Around a query's own projections, one
window per order widens step by step (virtual rehashing) until enough vectors lie in most
of the windows; those are verified by their exact inner product.

Largest inner product becomes smallest distance by one more component that gives all
vectors the same norm. That only separates vectors whose norms are much alike, so vectors
are searched in bands of norms, longest first, until no shorter vector can be among the best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm import bitmaps
from holdwise.llm.vector_blocks import best_of, search_blocks, usable_vectors

WIDENING = 1.06  # ratio of a window's width to the one before
STEPS = 120
SMALLEST_WINDOW = 0.01  # in the norm of the longest vector
BANDS_PER_DOUBLING = 2
MARKS = 128  # places in each sorted order at which a window can end


class SortedProjections:
    """Vectors of equal norm, sorted by each of several orthogonal sets of projections."""

    def __init__(self, points: np.ndarray, bases: int, seed: int = 5):
        random = np.random.default_rng(seed)
        width = points.shape[1]
        turns = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(bases)]
        self.directions = np.concatenate(turns, axis=1) * np.sqrt(width)
        projected = points @ self.directions
        self.every = bitmaps.pack(np.ones(len(points), bool))
        places = np.linspace(0, len(points), MARKS + 1).astype(np.int64)[1:-1]
        self.marks = np.sort(projected, axis=0)[places].T.copy()
        # below[j][n]: the vectors that come before mark n - 1 of projection j; equal ones stay together
        self.below = [
            [np.zeros_like(self.every), *(bitmaps.pack(column < mark) for mark in marks), self.every]
            for column, marks in zip(projected.T, self.marks, strict=True)
        ]

    def collisions(self, query: np.ndarray, radius: float) -> bitmaps.Slices:
        """How many of its windows, `radius` to either side of the query, hold each vector."""
        first = (self.marks <= (query - radius)[:, None]).sum(1)
        last = (self.marks <= (query + radius)[:, None]).sum(1) + 1
        return bitmaps.add_up([[b[n] ^ b[m] for b, n, m in zip(self.below, last.tolist(), first.tolist(), strict=True)]])

    def candidates(self, query: np.ndarray, needed: int, threshold: int, step: int) -> tuple[np.ndarray, int]:
        """The vectors that collide at least `threshold` times in windows narrow enough that
        few more than `needed` vectors do, and the step of that width. `step` is where to
        start looking."""
        projected = query @ self.directions

        def frequent(step: int) -> np.ndarray:
            counts = self.collisions(projected, SMALLEST_WINDOW * WIDENING**step * np.sqrt(len(query)))
            return bitmaps.at_least(counts, threshold, self.every)

        found = frequent(step)
        if bitmaps.count(found) > 1.5 * needed:
            while step and bitmaps.count(narrower := frequent(step - 1)) >= needed:
                found, step = narrower, step - 1
        else:
            while step < STEPS and bitmaps.count(found) < needed:
                step += 1
                found = frequent(step)
        return found if step < STEPS else self.every, step


def nearest_vectors(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    bases: int = 2,
    most_windows: float = 0.85,
    verified_share: float = 0.025,
    verified_least: int = 600,
) -> DataFrame:
    """For each query, the `k` vectors found with the largest inner product.

    Reads vec_id and embedding; other columns are ignored. Returns query_id, rank (from 1),
    vec_id and score (the inner product in double precision), ties to the smaller vec_id.
    In every block of vectors, at least `verified_least` plus `verified_share` of those with
    norms alike are verified: the ones in at least `most_windows` of the query's windows.
    Where no more than that are alike, all of them are. Vectors that are
    null, empty or zero, or hold null or non-finite components, take no part; vectors of
    different lengths don't meet; rows that share an id never find each other.
    """
    vectors = usable_vectors(embeddings).where(F.exists("embedding", lambda x: x != 0))

    def search(ids, vectors, asked, wanted):
        largest = np.abs(vectors).max(1)
        norms = largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(1))
        band = np.floor(BANDS_PER_DOUBLING * np.log2(norms))
        found = [(np.array([], np.int64), np.array([])) for _ in asked]
        for one in np.unique(band)[::-1]:
            members = np.flatnonzero(band == one)
            longest = norms[members].max()
            needed = int(verified_least + verified_share * len(members))
            index, step = None, STEPS // 2
            if needed < len(members):
                scaled = vectors[members] / longest
                rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
                index = SortedProjections(np.column_stack([scaled, rest]), bases)
            for n, (query_id, query) in enumerate(zip(asked, wanted, strict=True)):
                rows, scores = found[n]
                length = np.linalg.norm(query)
                if len(rows) == k and scores[-1] > 1.001 * longest * length:
                    continue  # no vector of this band reaches the last of the best
                near = members
                if index:
                    threshold = int(most_windows * index.directions.shape[1])
                    chosen, step = index.candidates(np.append(query / length, 0.0), needed, threshold, step)
                    near = members[bitmaps.rows_of(chosen)]
                near = near[ids[near] != query_id]
                rows, order = np.unique(np.concatenate([rows, near]), return_index=True)
                found[n] = best_of(rows, np.concatenate([scores, (vectors[near] * query).sum(1)])[order], k)
        return found

    return search_blocks(vectors, is_query, search, k, "double").withColumn("rank", F.col("rank").cast("int"))
