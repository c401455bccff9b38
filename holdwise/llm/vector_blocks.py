"""Search a set of query vectors against all vectors in blocks of bounded size.

All rows are dealt into blocks and the queries into chunks by a hash of the id; each pair of
block and chunk is one task's work, whose few best rows per query are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ids of the block's rows and their vectors, then the same of the queries; gives for each
#: query the places of its best rows in the block, and their scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding (as doubles) of the rows that have an id and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, and their vectors."""
    ids = table["vec_id"].to_numpy()
    vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def search_blocks(
    vectors: DataFrame,
    is_query: Column,
    search: Search,
    k: int,
    score_type: str,
    rows_per_block: int = 1 << 15,
    queries_per_chunk: int = 1 << 10,
) -> DataFrame:
    """The `k` best rows of each query: query_id, rank, vec_id and score.

    `vectors` has vec_id and embedding; the queries are its rows that fit `is_query`, once
    per id. A query meets the vectors of its own length, whose id isn't its own. Ties go to
    the smaller vec_id.
    """
    sizes = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, chunks = 1 + sizes[0] // rows_per_block, 1 + sizes[1] // queries_per_chunk
    place = F.xxhash64("vec_id")
    cell = [F.size("embedding").alias("length"), "block", "chunk"]
    rows = vectors.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    )
    queries = (
        vectors.where(is_query)
        .dropDuplicates(["vec_id"])
        .withColumn("chunk", F.pmod(place, F.lit(chunks)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    number = pa.int64() if score_type == "long" else pa.float64()

    def best_rows(block: pa.Table, chunk: pa.Table) -> pa.Table:
        if not block.num_rows or not chunk.num_rows:
            found, asked, ids = [], [], np.array([], np.int64)
        else:
            (ids, matrix), (asked, wanted) = _matrix(block), _matrix(chunk)
            found = search(ids, matrix, asked, wanted)
        columns = [
            pa.array(np.repeat(asked, [len(rows) for rows, _ in found]) if found else [], pa.int64()),
            pa.array(np.concatenate([ids[rows] for rows, _ in found]) if found else [], pa.int64()),
            pa.array(np.concatenate([scores for _, scores in found]) if found else [], number),
        ]
        return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.groupBy(*cell)
        .cogroup(queries.groupBy(*cell))
        .applyInArrow(best_rows, f"query_id long, vec_id long, score {score_type}")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_of(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` best of `rows`, which are in order of id, with ties to the first."""
    order = np.argsort(-scores, kind="stable")[:k]
    return rows[order], scores[order]
