"""Rank all documents for a set of questions by dense multiplication of tiles.

The questions of a tile share a small vocabulary. A tile of documents becomes a matrix with
the impact of each of those terms on each document's score; its product with the matrix of
the questions' terms gives all scores of the tile at once. Impacts are whole numbers, and no
sum in the product reaches 2 ** 53, so double precision is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.frames import small_batches, staged

#: ASCII letters in lower case, digits and all other alphabets; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
EXACT_DOUBLES = 1 << 53
UNIT = 10**6  # no term adds as much as its weight times this
MOST_COLUMNS = 4096


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Questions:
    """Questions with their terms, as tiles of few questions and the terms that these use."""

    def __init__(self, texts: dict[int, str], per_tile: int):
        self.ids = np.array(sorted(texts), np.int64)
        terms = [sorted(set(terms_of((texts[n] or "").encode("utf-8", "replace")))) for n in self.ids.tolist()]
        self.place_of = {term: n for n, term in enumerate(sorted(set().union(*terms)))}
        self.tiles: list[tuple[int, np.ndarray, np.ndarray]] = []
        for first in range(0, len(terms), per_tile):
            tile = [np.array([self.place_of[t] for t in one], np.int64) for one in terms[first : first + per_tile]]
            used = np.unique(np.concatenate(tile))
            matrix = np.zeros((len(used), len(tile)))
            for column, places in enumerate(tile):
                matrix[np.searchsorted(used, places), column] = 1
            self.tiles.append((first, used, matrix))


def count_terms(documents: DataFrame, place_of: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, `n`, and of the terms in `place_of` that it
    has their places, `terms`, and how often they occur, `tf`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, numbers = [], [], []
            for text in batch["text"].cast(pa.binary()):
                terms = terms_of(text.as_py() or b"")
                known = np.fromiter(map(place_of.get, terms, repeat(-1)), np.int32, len(terms))
                found, n = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(terms))
                places.append(found)
                numbers.append(n.astype(np.int32))
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (places, numbers)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "tf"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tf array<int>")


class BestDocuments:
    """The `k` best documents of each question so far."""

    def __init__(self, n_questions: int, k: int):
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)  # question, score, doc_id
        self.least = np.ones(n_questions, np.int64)  # a score below this is out of the running

    def add(self, first: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Scores of documents (rows) for the questions from `first` on (columns)."""
        document, question = np.nonzero(scores >= self.least[first : first + scores.shape[1]])
        new = np.array([question + first, scores[document, question], doc_ids[document]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        start = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - start
        last = place == self.k - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows = rows[:, place < self.k]


def _rank_tile(documents: DataFrame, questions: Questions, k: int) -> DataFrame:
    counted = staged(count_terms(documents, questions.place_of), "terms")
    filled, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(questions.place_of), np.int64)
    table = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row a term of the questions
    holding[table["term"].to_numpy()] = table["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    columns = min(MOST_COLUMNS, (EXACT_DOUBLES - 1) // (UNIT * max(1, int(weights.max(initial=1)))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(questions.ids), k)
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            term, tf = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "tf"))
            row = np.repeat(np.arange(len(n)), batch["terms"].value_lengths().to_numpy())
            length = 100 - 50 + (50 * n * filled) // max(1, total)
            impact = weights[term] * ((10**9 * tf) // (1000 * tf + 20 * length[row]))
            for first, used, matrix in questions.tiles:
                scores = np.zeros((len(n), matrix.shape[1]), np.int64)
                for start in range(0, len(used), columns):
                    some = used[start : start + columns]
                    place = np.searchsorted(some, term)
                    mine = np.flatnonzero(some[np.minimum(place, len(some) - 1)] == term)
                    impacts = np.zeros((len(n), len(some)))
                    impacts[row[mine], place[mine]] = impact[mine]
                    scores += (impacts @ matrix[start : start + columns]).astype(np.int64)
                best.add(first, scores, doc_ids)
        found = [questions.ids[best.rows[0]], best.rows[2], best.rows[1]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["item_id", "doc_id", "score"])

    return counted.where("doc_id IS NOT NULL").mapInArrow(score, "item_id long, doc_id long, score long")


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 50, items_per_tile: int = 64, items_at_once: int = 4096
) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item.

    Reads doc_id and text of `documents`, and item_id and text of `items`; other columns are
    ignored. Returns item_id, rank (from 1), doc_id and score, ties to the smaller doc_id.
    Null texts have no terms. Documents without an id count in the statistics and are not
    listed; repeated rows are listed each time. Items that share an id are one item with the
    terms of all; items without an id are left out. Items come to every task, at most
    `items_at_once` at a time; each such part reads the documents anew.
    """
    small_batches(documents.sparkSession)
    text = F.concat_ws(" ", F.collect_list("text")).alias("text")
    items = staged(items.where("item_id IS NOT NULL").groupBy("item_id").agg(text), "items")
    parts = 1 + items.count() // items_at_once
    found = None
    for part in range(parts):
        texts = dict(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).select("item_id", "text").collect())
        if texts or found is None:
            ranked = _rank_tile(documents, Questions(texts, items_per_tile), k)
            found = ranked if found is None else found.union(ranked)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
