"""Exact top-k search by integer inner product over a bit-sliced index.

A block of vectors is kept as slices: for every component, one bitmap per binary digit of
its quantised value. A query's score is a sum of those slices, shifted by the digits of its
own components, for all rows of the block at a time. The best rows are then read off the
sum's slices from the most significant downward.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm import bitmaps
from holdwise.llm.vector_blocks import best_of, search_blocks, usable_vectors


def signed_digits(number: int) -> list[tuple[int, int]]:
    """(power, sign) of the fewest powers of two that add up to `number`."""
    digits = []
    power = 0
    while number:
        if number & 1:
            sign = 2 - (number & 3)
            digits.append((power, sign))
            number -= sign
        number >>= 1
        power += 1
    return digits


class SlicedIndex:
    """The slices of an integer matrix, a row per vector."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.every = bitmaps.pack(np.ones(len(values), bool))
        least = values.min(0)
        widths = [int(top).bit_length() for top in values.max(0) - least]
        self.slices = [
            [bitmaps.pack((column >> n & 1).astype(bool)) for n in range(width)]
            for column, width in zip((values - least).T, widths, strict=True)
        ]
        self.complements = [[~bits for bits in slices] for slices in self.slices]

    def scores(self, query: list[int]) -> bitmaps.Slices:
        """Slices of each row's inner product with `query`, less a number that is the same
        for all rows. Subtracting a value is adding its complement."""
        waiting: list[bitmaps.Slices] = []
        for factor, slices, complements in zip(query, self.slices, self.complements, strict=True):
            for power, sign in signed_digits(factor):
                for n, bits in enumerate(slices if sign > 0 else complements, power):
                    while len(waiting) <= n:
                        waiting.append([])
                    waiting[n].append(bits)
        return bitmaps.add_up(waiting)

    def best(self, query: np.ndarray, k: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The `k` rows of `among` with the greatest scores, and those scores; of rows that
        tie for the last places, the first ones."""
        sure, tied = bitmaps.greatest(self.scores(query.tolist()), k, among)
        rows = np.concatenate([bitmaps.rows_of(sure), bitmaps.rows_of(tied)[: k - bitmaps.count(sure)]])
        rows.sort()
        return best_of(rows, self.values[rows] @ query, k)


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` rows with the greatest integer inner product for each query.

    Reads vec_id and embedding; other columns are ignored. Components x count as
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. Vectors that are null or empty, or hold null or non-finite components, take no
    part; vectors of different lengths don't meet; rows that share an id never find each
    other. Scores must fit 63 bits.
    """

    def search(ids, vectors, asked, wanted):
        index = SlicedIndex(np.floor(scale * vectors).astype(np.int64))
        found = []
        for query_id, query in zip(asked, np.floor(scale * wanted).astype(np.int64), strict=True):
            others = index.every & ~bitmaps.pack(ids == query_id)
            found.append(index.best(query, k, others))
        return found

    return search_blocks(usable_vectors(embeddings), is_query, search, k, "long").withColumn("rank", F.col("rank").cast("int"))
