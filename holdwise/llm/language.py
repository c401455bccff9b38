"""Identify the language of whole texts by exact code lengths under byte context trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.context_trees import ContextTrees, build_trees, sequence_codes
from holdwise.llm.frames import id_remainder, where_text, with_text_scores

LETTER = regex.compile(r"\p{L}")
#: ASCII bytes other than letters tell little about the language; they all count as blanks.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNDETERMINED = "und"
PLAIN_BITS = 8.0  # a byte written as it is


def letter_bytes(text: str) -> bytes:
    """The text in lower case as UTF-8, with one blank for each run of other ASCII signs."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY).split())


def held_out() -> Column:
    """Documents never learned from, kept for measuring: a fifth of all, by id."""
    return id_remainder("doc_id", 5) == 0


def fit_languages(documents: DataFrame, per_language: int = 600) -> ContextTrees:
    """Context trees of every language that `lang` names outside the held-out documents.

    About `per_language` documents of each language, chosen by a hash of the id, are
    learned from in full, which bounds the counts that reach the driver. Null languages
    and null texts are not learned from.
    """
    known = documents.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL").where(~held_out())
    shares = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    languages = {row["lang"]: row["share"] for row in shares.collect()}
    if not languages:
        return ContextTrees([], [])
    share = F.element_at(F.create_map(*[F.lit(x) for pair in languages.items() for x in pair]), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) / F.lit(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                codes, numbers = np.unique(sequence_codes(letter_bytes(text)), return_counts=True)
                columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(numbers)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "code", "n"])

    counted = (
        known.where(place < share)
        .select("lang", "text")
        .mapInArrow(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs, codes = np.array(counted["lang"].to_pylist(), dtype=object), counted["code"].to_numpy().astype(np.uint32)
    numbers = counted["n"].to_numpy()
    return build_trees({lang: (codes[langs == lang], numbers[langs == lang]) for lang in set(langs)})


def most_likely(texts: Iterable[str | None], trees: ContextTrees) -> tuple[list[str], list[float], list[float]]:
    """The language of each text, its probability, all languages being equally likely
    beforehand, and the bits that its tree needs for each byte of the text; `und`, 0 and
    `PLAIN_BITS` for texts without a letter."""
    found, scores, rates = [], [], []
    for text in texts:
        if not text or not trees.languages or not LETTER.search(text):
            found.append(UNDETERMINED)
            scores.append(0.0)
            rates.append(PLAIN_BITS)
            continue
        data = letter_bytes(text)
        bits = trees.code_lengths(data)
        best = int(bits.argmin())
        found.append(trees.languages[best])
        scores.append(float(1 / np.exp2(np.minimum(0, bits[best] - bits)).sum()))
        rates.append(float(bits[best]) / len(data))
    return found, scores, rates


def identify_languages(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """The language whose tree codes each whole text in the fewest bits.

    Returns the columns of `documents` except text, with held_out, lang_pred and score (0 to
    1). Texts that are null or have no letter get `und` with score 0, as do all texts when
    nothing was learned. Ties go to the first language by code point.
    """

    def identify(texts: Iterable[str | None]) -> list[pa.Array]:
        found, scores, _ = most_likely(texts, trees)
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return with_text_scores(documents, identify, "lang_pred string, score double").withColumn("held_out", held_out())


def keep_identified(
    documents: DataFrame, trees: ContextTrees, least_score: float = 0.3, most_bits: float = PLAIN_BITS
) -> DataFrame:
    """The documents, with all their columns, whose language can be told.

    Its score must be above `least_score`, and its tree must code the text in fewer than
    `most_bits` bits a byte. A tree that can't even save bits over the plain bytes never saw
    such text: it is gibberish or in a language that was not learned. Texts that are null or
    have no letter always go.
    """

    def identified(texts: Iterable[str | None]) -> pa.Array:
        _, scores, rates = most_likely(texts, trees)
        return pa.array([score > least_score and rate < most_bits for score, rate in zip(scores, rates, strict=True)], pa.bool_())

    return where_text(documents, identified)
