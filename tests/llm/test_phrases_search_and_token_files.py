"""Phrase mining, ranked search and token files, against plain versions and round trips. All
texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from holdwise.llm.huffman import HuffmanCode, code_lengths
from holdwise.llm.lexical_search import rank_documents
from holdwise.llm.phrases import mine_collocations
from holdwise.llm.queries import tokenizer_file
from holdwise.llm.token_files import TextEncoder, read_token_files, write_token_files

#: Documents with columns whose names the operators also use.
SCHEMA = "doc_id long, text string, lang string, score string, rank string, a string, start string"
BYTE_BPE = "byte_bpe_50k.json"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], SCHEMA)


def made_up_rows():
    """Texts of few words with repeated phrases and every kind of separator, and odd rows."""
    pick = random.Random(4)
    phrases = ["new york city", "Of The", "la la la la", "straße é", "a b c d e f g"]
    rows = []
    for n in range(300):
        parts = pick.choices(["the", "THE", "city", "x1", "é", "É", *phrases], k=pick.randint(0, 40))
        rows.append((n, "".join(part + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " "]) for part in parts), pick.choice(["en", "fr", None])))
    return rows + [(300, None, "en"), (301, "", None), (302, "la " * 40_000, "en"), (5, rows[5][1], rows[5][2]), (303, " .,;", "de")]


def plain_collocations(rows, least, most_words, absorbed_at, limit):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    expected = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + n]
            for p, a in frequent.items()
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * a >= absorbed_at * seen[p[i : i + n]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return expected


@pytest.mark.parametrize(("most_words", "absorbed_at", "limit"), [(5, 100, 2000), (3, 60, 7), (2, 100, 2000)])
def test_collocations_match_a_plain_count(spark, most_words, absorbed_at, limit):
    rows = made_up_rows()
    found = mine_collocations(documents(spark, rows), 20, most_words, absorbed_at, limit).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 20, most_words, absorbed_at, limit))


def test_products_of_counts_beyond_64_bits(spark):
    from holdwise.llm import phrases

    a, n = 3 * 10**15, 9 * 10**15
    counted = spark.createDataFrame([("en", "", n), ("en", "x", a), ("en", "y", a + 1), ("en", "x y", a)], phrases.COUNTS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "frequent_phrases", lambda *_: counted)
        row = mine_collocations(counted).first()
    assert (row.l, row.r, row.score) == (a, a + 1, 1000 * a * n // (a * (a + 1)))


def plain_ranking(rows, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text, _ in rows]
    filled, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    expected = []
    for item_id, text in items.items():
        scores = []
        for doc_id, c in counted:
            length = 100 - 50 + 50 * c.total() * filled // total
            score = 0
            for term in set(terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 20 * length))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return expected


def test_ranking_matches_plain_scores(spark):
    rows = [*made_up_rows(), (None, "New York x1", "en")]
    texts = {1: "New YORK, york", 2: "x1-é É", 3: None, 4: "nothing known", 5: "a b c d e f g straße la", 9: "..."}
    items = [*texts.items(), (None, "city")]
    table = spark.createDataFrame([(*item, 1.0) for item in items], "item_id long, text string, score double")
    for settings in ({}, {"items_per_tile": 2, "items_at_once": 2}):
        found = rank_documents(documents(spark, rows), table, k=20, **settings).collect()
        assert sorted(map(tuple, found)) == sorted(plain_ranking(rows, texts, 20))
    assert rank_documents(documents(spark, rows), table.limit(0)).isEmpty()
    assert rank_documents(documents(spark, []), table).isEmpty()


def test_items_that_share_an_id_are_one(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(1, "york"), (1, "x1 york")], "item_id long, text string")
    found = rank_documents(documents(spark, rows), table).collect()
    assert sorted(map(tuple, found)) == sorted(plain_ranking(rows, {1: "york x1"}, 50))


def test_code_lengths_are_the_best_within_the_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert code_lengths(counts, 16).tolist() == [7, 7, 6, 5, 4, 3, 2, 1]
    every = np.array([lengths for lengths in product(range(1, 5), repeat=8) if sum(0.5**n for n in lengths) <= 1])
    limited = code_lengths(counts, 4)
    assert limited.max() == 4 and (0.5**limited).sum() == 1 and (limited * counts).sum() == (every * counts).sum(1).min()


@pytest.mark.parametrize("n_ids", [1, 2, 700, 70_000])
def test_codes_are_read_back(n_ids):
    random = np.random.default_rng(n_ids)
    ids = np.sort(random.choice(100_000, n_ids, replace=False))
    code = HuffmanCode.of_counts(ids, random.permutation(1 + 10**6 // np.arange(1, n_ids + 1) ** 2))
    sizes = random.integers(1, 500, 40)
    text = random.choice(ids, sizes.sum())
    coded, n_bytes, bits = code.write(text, sizes, 64)
    assert len(coded) == n_bytes.sum() and (code.read(coded, sizes, bits, 64) == text).all()


def test_looked_up_words_give_the_same_ids():
    from tokenizers import Tokenizer

    pick, encode, tokenizer = random.Random(1), TextEncoder(tokenizer_file(BYTE_BPE), 40), Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    parts = ["a", "word", "Zü", "\n", " ", " ", " ", "'s", ".", ",", "!", "7", "\t", "日本", " ", "'", "-", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, weights=[4] * 17 + [1], k=pick.randint(0, 14)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_that_share_words_are_encoded_together():
    from tokenizers import Tokenizer

    pick, tokenizer = random.Random(2), Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    parts = ["reblan", "Étouɏ", "ǆa", "ªb", "日本", "7", "'s", "&&&", "_x", "²", "\xad", ".", "<|endoftext|>"]
    words = ["".join(pick.choices(parts, weights=[9] * 12 + [1], k=pick.randint(1, 4))) for _ in range(300)]
    gaps = [" ", "\n", "\n\n", " \t"]
    texts = ["".join(word + pick.choices(gaps, [40, 9, 1, 1])[0] for word in pick.choices(words, k=n % 25)) + "x" * (n % 2) for n in range(600)]
    encoder = TextEncoder(tokenizer_file(BYTE_BPE), 100)
    asked, encode = [], encoder._encode
    encoder._encode = lambda some: encode(asked.extend(some := list(some)) or some)
    for some in (texts, texts[:1], []):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(some, pa.string()))]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in some]
    asked.clear()
    encoder.encode(pa.array(["unseenword another&&& \nThird"[:n] for n in (10, 21, 18)]))
    assert not [text for text in asked if "unseen" in text]  # letters go straight to the model


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    rows = [*made_up_rows(), (None, "no id", "en")]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    write_token_files(documents(spark, rows), f"{tmp_path}/all", tokenizer_file(BYTE_BPE))
    found = sorted(read_token_files(spark, f"{tmp_path}/all").collect(), key=lambda r: r.start)
    expected = Counter((doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0) for doc_id, text, _ in rows)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found] == sorted((row[0] for row in rows), key=lambda n: (n is not None, n))
    write_token_files(documents(spark, []), f"{tmp_path}/none", tokenizer_file(BYTE_BPE))
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()
