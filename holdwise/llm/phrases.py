"""Mine phrases whose words occur together far more often than apart.

Phrases are counted length by length: one can only be frequent if all its parts are, so words
and pairs that certainly are not frequent drop out before longer phrases are counted. The
counts are then put into two orders. By their first words, every phrase follows the phrases
that it begins with; by their last words, those that it ends with. One pass over each gives
the counts of all parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.frames import small_batches, staged

COUNTS = "lang string, phrase string, a long"
BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
WORDS_AT_ONCE = 1 << 22
FILTER_BITS = 26
STEP = np.uint64(0x9E3779B97F4A7C15)
BUCKETS = 64
EXACT = "decimal(19,0)"


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in lower case (A-Z only), with a BREAK after each piece."""
    return (text + BREAK).lower().translate(BREAKS).replace(BREAK, b" . ").split()


def _hash(word: str | bytes) -> int:
    return xxhash.xxh64_intdigest(word)


class FrequentFilter:
    """Which phrases may be frequent: a bit for each hash. It has the same size for any
    amount of text, and never leaves out a frequent phrase."""

    def __init__(self, frequent: DataFrame):
        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True):
                    hashes = np.array([[_hash(word)] for word in phrase.split(" ")], np.uint64)
                    found.append(int(self.places(lang, hashes)[0]))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["place"])

        self.bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        bit = F.expr("shiftleft(1L, int(place % 64))")
        rows = frequent.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.expr("place div 64").alias("row"))
        table = rows.agg(F.bit_or(bit).alias("bits")).toArrow()  # at most 2 ** 20 rows
        self.bits[table["row"].to_numpy()] = table["bits"].to_numpy()

    @staticmethod
    def places(lang: str, hashes: np.ndarray) -> np.ndarray:
        """The bit of the phrase of hashes[0][i], hashes[1][i] and so on, for every i."""
        place = np.full(hashes.shape[1], _hash(lang), np.uint64)
        for one in hashes:
            place = place * STEP + one
        return (place * STEP >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def may_hold(self, lang: str, hashes: np.ndarray) -> np.ndarray:
        places = self.places(lang, hashes)
        return (self.bits[places >> 6] >> (places & 63) & 1).astype(bool)


class PhraseCounter:
    """Phrases and their numbers in a few million words at a time."""

    def __init__(self, lengths: range, parts: FrequentFilter | None):
        self.lengths, self.parts = lengths, parts
        self._clear()

    def _clear(self) -> None:
        self.place_of: dict[bytes, int] = defaultdict(count().__next__)
        self.place_of[BREAK]  # is word 0
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.n_words = 0

    def add(self, lang: str, text: bytes) -> None:
        words = words_of(text)
        self.texts[lang].append(np.fromiter(map(self.place_of.__getitem__, words), np.int64, len(words)))
        self.n_words += len(words)

    def counted(self) -> Iterator[pa.RecordBatch]:
        """What was counted since the last time."""
        words = np.array(list(self.place_of), object)
        hashes = np.fromiter(map(_hash, words), np.uint64, len(words)) if self.parts else None
        for lang, texts in self.texts.items():
            text = np.concatenate(texts)
            found = self._longer(lang, text, words, hashes) if self.parts else self._single(text, words)
            for phrases, numbers in found:
                columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(numbers)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "a"])
        self._clear()

    def _single(self, text: np.ndarray, words: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Every word; the empty phrase stands for all of them."""
        numbers = np.bincount(text, minlength=len(words))
        seen = np.flatnonzero(numbers[1:]) + 1
        yield [b"", *words[seen]], np.append(numbers[seen].sum(), numbers[seen])

    def _longer(self, lang, text, words, hashes) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Phrases of each length of which no part is known to be rare."""
        size = self.lengths.start - 1  # of the parts
        starts = len(text) - size + 1
        parts = [text[n : starts + n] for n in range(size)]
        usable = np.logical_and.reduce([part > 0 for part in parts])
        usable[usable] = self.parts.may_hold(lang, np.array([hashes[part[usable]] for part in parts]))
        name = text[:starts]
        for length in range(2, self.lengths.stop):
            if length > size:
                usable = usable[:-1] & usable[1:]
            places = np.flatnonzero(usable)
            # a phrase is told by its first words, all but one, and its last words, all but one
            pairs = name[places] << 32 | name[places + 1]
            _, first, inverse, numbers = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            name = np.zeros(len(name), np.int64)
            name[places] = inverse
            if length > size:
                columns = [words[text[places[first] + n]] for n in range(length)]
                yield [b" ".join(phrase) for phrase in zip(*columns, strict=True)], numbers


def count_phrases(documents: DataFrame, lengths: range, parts: FrequentFilter | None = None) -> DataFrame:
    """How often each phrase of so many words occurs in each language: lang, phrase and a.

    Without `parts`, all single words are counted, and for each language the empty phrase
    with the number of all words. With `parts`, phrases are left out of which a part of one
    word less than the shortest of `lengths` is not in that filter.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(lengths, parts)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                counter.add(lang, text.as_py())
                if counter.n_words >= WORDS_AT_ONCE:
                    yield from counter.counted()
        yield from counter.counted()

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(add_up, COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def frequent_phrases(documents: DataFrame, least: int, most_words: int) -> DataFrame:
    """All phrases of up to `most_words` words that occur at least `least` times, and the
    empty phrase of each language, which counts all words: lang, phrase and a."""
    small_batches(documents.sparkSession)
    often = F.col("a") >= least
    words = staged(count_phrases(documents, range(1, 2)).where(often | (F.col("phrase") == "")), "words")
    pairs = staged(count_phrases(documents, range(2, 3), FrequentFilter(words.where("phrase != ''"))).where(often), "pairs")
    if most_words < 3:
        return words.union(pairs)
    longer = count_phrases(documents, range(3, most_words + 1), FrequentFilter(pairs)).where(often)
    return words.union(pairs).union(staged(longer, "phrases"))


def with_part_counts(phrases: DataFrame, singles: DataFrame, key: str, name: str, most_words: int) -> DataFrame:
    """`phrases` (of two words or more) with an array `name` of the counts of the phrases
    that consist of the first word, the first two words, and so on, of the array `key`.

    In the order of `key`, each phrase follows all those that it begins with. Phrases are
    dealt by their first two words, as one word may begin very many of them.
    """
    single = singles.select("lang", F.col("phrase").alias("first_word"), F.col("a").alias("of_first"))
    first_word = F.col(key)[0]
    pairs = phrases.where(F.size(key) == 2).withColumn("first_word", first_word).join(single.hint("merge"), ["lang", "first_word"])
    longer = phrases.where(F.size(key) > 2).withColumns({"first_word": first_word, "of_first": F.lit(None).cast("long")})
    in_order = Window.partitionBy("lang", "first_word", F.col(key)[1]).orderBy(key)
    shorter = [F.last(F.when(F.size(key) == n, F.col("a")), ignorenulls=True).over(in_order) for n in range(2, most_words)]
    counts = F.array(F.last("of_first", ignorenulls=True).over(in_order), *shorter)
    return pairs.unionByName(longer).withColumn(name, counts).drop("first_word", "of_first")


def _ranked(rows: DataFrame, groups: list[str | Column], limit: int) -> DataFrame:
    best_first = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= limit)


def mine_collocations(
    documents: DataFrame, least: int = 100, most_words: int = 5, absorbed_at: int = 100, limit: int = 2000
) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Reads lang and text; other columns are ignored. Null texts count as empty, and null
    languages as `und`; repeated rows count each time. Phrases lie within the pieces between
    punctuation marks and line ends, have 2 to `most_words` words, and occur at least `least`
    times. One that is cut in two parts with l and r occurrences scores a * n * 1000 / (l * r),
    where a is its own number and n that of all words; the weakest cut counts. Phrases within
    a longer one that occurs at least `absorbed_at` percent as often are left out.

    Returns lang, rank, phrase, a, l, r, n and score for the first `limit` of each language,
    ties to the more frequent phrase, then by text. Empty tables give no rows.
    """
    counts = frequent_phrases(documents, least, most_words)
    singles = counts.where("phrase != '' AND NOT contains(phrase, ' ')")
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    phrases = counts.where("contains(phrase, ' ')").withColumn("words", F.split("phrase", " ", -1))
    forward = with_part_counts(phrases, singles, "words", "first", most_words)
    backward = forward.withColumn("turned", F.reverse("words"))
    both = staged(with_part_counts(backward, singles, "turned", "last", most_words).drop("turned"), "collocations")

    size = F.size("words")
    shorter = [F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)]
    reached = [100 * F.col("a") >= absorbed_at * F.col(part)[size - 2] for part in ("first", "last")]
    inner = F.explode(F.array(*[F.when(is_reached, words) for is_reached, words in zip(reached, shorter, strict=True)]))
    absorbed = both.where(size > 2).select("lang", inner.alias("words")).where("words IS NOT NULL").distinct()

    def cut(k: Column) -> Column:
        left, right = F.col("first")[k - 1], F.col("last")[size - k - 1]
        # products of two counts have up to 38 digits
        score = F.call_function("div", F.col("a").cast(EXACT) * (1000 * F.col("n")).cast(EXACT), left.cast(EXACT) * right.cast(EXACT))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    weakest = F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))
    scored = (
        both.join(absorbed.hint("merge"), ["lang", "words"], "left_anti")
        .join(totals, "lang")
        .withColumn("cut", weakest)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    # first within parts of each language, so that no task has to order a whole language
    some = _ranked(scored, ["lang", F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))], limit)
    return _ranked(some, ["lang"], limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
