"""Score documents for quality with boosted trees over statistics of their whole texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.boosted_trees import Trees, fit_trees
from holdwise.llm.frames import id_remainder, where_text, with_text_scores

#: Bytes counted together, as shares of all bytes.
BYTE_CLASSES = {
    "upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower case": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "spaces": b" \t",
    "line ends": b"\n\r",
    "sentence marks": b".,;:?",
    "exclamation marks": b"!",
    "quotes and brackets": b"\"'()[]{}<>",
    "bars": b"|",
    "other signs": b"#$%&*+-/=@\\^_`~",
    "beyond ASCII": bytes(range(128, 256)),
}
CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES))
for _n, _members in enumerate(BYTE_CLASSES.values()):
    CLASS_OF_BYTE[list(_members)] = _n


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; null counts as empty, which gives zeros."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * (len(BYTE_CLASSES) + 10)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = np.bincount(CLASS_OF_BYTE, counts, len(BYTE_CLASSES) + 1)[:-1] / len(data)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    frequent = [n for _, n in Counter(words).most_common(3)] + [0, 0, 0]
    n = max(1, len(words))
    return [
        *shares,
        np.log1p(len(words)),
        (len(data) - counts[32]) / n,
        len(set(words)) / n**0.75,
        len(set(words)) / n,
        frequent[0] / n,
        sum(frequent[:3]) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(data) / max(1, len(lines))),
        counts.max() / len(data),
    ]


def statistics_table(texts: Iterable[str | None]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=np.float64).reshape(-1, len(BYTE_CLASSES) + 10)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Trees fitted to the labelled documents whose id does not fall in the held-out part.

    `labels` has doc_id and quality (0 or 1; null rows are ignored). At most `sample`
    labelled documents, chosen by a hash of the id, take part in the fit; that bound keeps
    the collected statistics to a few megabytes.
    """
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # no more than `sample` rows of two numbers, so the broadcast is bounded
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def statistics(texts: Iterable[str | None]) -> list[pa.Array]:
        return [pa.array(list(statistics_table(texts)), pa.list_(pa.float64()))]

    rows = with_text_scores(texts, statistics, "statistics array<double>").toArrow()
    labels_ = np.array(rows["quality"].to_pylist(), dtype=np.float64)
    table = np.array(rows["statistics"].to_pylist(), dtype=np.float64).reshape(len(labels_), len(BYTE_CLASSES) + 10)
    order = np.lexsort([*table.T, labels_])  # rows arrive in any order; sums should not depend on it
    return fit_trees(table[order], labels_[order])


def held_out(column: str = "doc_id"):
    """Documents never learned from, kept for measuring: a quarter of all, by id."""
    return id_remainder(column, 4) == 2


def score_quality(documents: DataFrame, trees: Trees, threshold: float = 0.7) -> DataFrame:
    """Every document's probability of being good text.

    Returns the columns of `documents` except text, with held_out, score (0 to 1) and
    predicted (1 if score >= `threshold`, else 0). Null and empty texts are scored like any
    other, repeated rows alike.
    """

    def score(texts: Iterable[str | None]) -> list[pa.Array]:
        return [pa.array(trees.probability(statistics_table(texts)), pa.float64())]

    return (
        with_text_scores(documents, score, "score double")
        .withColumn("held_out", held_out())
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def keep_good(documents: DataFrame, trees: Trees, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, whose score is `threshold` or more."""
    return where_text(documents, lambda texts: pa.array(trees.probability(statistics_table(texts)) >= threshold))
