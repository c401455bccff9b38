"""Operators on documents, against brute force and held-out accuracy. All texts are made up
for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdwise.llm import frames
from holdwise.llm.boosted_trees import fit_trees
from holdwise.llm.context_trees import ORDER, build_trees, sequence_codes
from holdwise.llm.language import fit_languages, identify_languages, keep_identified
from holdwise.llm.mixing import mix_documents, mix_sources
from holdwise.llm.near_duplicates import drop_near_duplicates, group_near_duplicates, linked_sets
from holdwise.llm.packing import Piece, merge_open, pack_documents, pack_online
from holdwise.llm.quality import fit_quality, score_quality
from holdwise.llm.queries import tokenizer_file
from holdwise.llm.set_sketch import estimate_similarity, registers, shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
ODD_TEXTS = [None, "", " \n\t", "...", "word", "Ünï çødé " * 5, "long " * 30_000]


def documents(spark, rows):
    """Documents with two more columns whose names the operators also use."""
    return spark.createDataFrame([(*row, 0, "x", "y") for row in rows], SCHEMA)


def odd_documents(spark):
    return documents(spark, [(n, text, None, None) for n, text in enumerate(ODD_TEXTS)] + [(2, " \n\t", None, None)])


def words(seed, n, alphabet="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(alphabet, k=pick.randint(2, 7))) for _ in range(n))


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000])
    assert ((trees.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    assert fit_trees(rows[:0], labels[:0]).probability(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_of_held_out_documents(spark):
    rows = [(n, words(n, 60) if n % 3 else words(n, 60).replace(" ", "!! ").upper(), None, None) for n in range(600)]
    labels = spark.createDataFrame([(n, int(n % 3 > 0), 0) for n in range(600)] + [(7, None, 0)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows)
    found = score_quality(docs, fit_quality(docs, labels)).where("held_out").collect()
    assert len(found) > 100 and all(r.predicted == int(r.doc_id % 3 > 0) for r in found)
    odd = score_quality(odd_documents(spark), fit_quality(docs.limit(0), labels)).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and all(r.score == 0.5 for r in odd)


def test_code_lengths_match_a_plain_context_tree():
    texts = {"x": b"abracadabra abracadabra", "y": b"banana bandana"}
    trees = build_trees({k: tuple(np.unique(sequence_codes(v), return_counts=True)) for k, v in texts.items()})

    def bits(seen, context, byte):
        follow = [seen[i + len(context)] for i in range(ORDER - len(context), len(seen) - len(context)) if seen[i : i + len(context)] == context]
        left = 0.0
        if follow:
            if byte in follow:
                return -np.log2(follow.count(byte) / (len(follow) + len(set(follow))))
            left = -np.log2(len(set(follow)) / (len(follow) + len(set(follow))))
        return left + (bits(seen, context[1:], byte) if context else 8.0)

    data = b"abandon raccoon"
    padded = b" " * ORDER + data
    for n, text in enumerate(texts.values()):
        plain = sum(bits(b" " * ORDER + text, padded[i : i + ORDER], byte) for i, byte in enumerate(data))
        assert trees.code_lengths(data)[n] == pytest.approx(plain, rel=1e-5)


def test_languages_of_held_out_documents(spark):
    rows = [(n, words(n, 30, "aeioubc" if n % 2 else "xyzrstu"), "aa" if n % 2 else "zz", None) for n in range(300)]
    docs = documents(spark, rows)
    trees = fit_languages(docs)
    found = identify_languages(docs, trees).where("held_out").collect()
    assert len(found) > 30 and all(r.lang_pred == r.lang and r.score > 0.99 for r in found)
    odd = {r.doc_id: r.lang_pred for r in identify_languages(odd_documents(spark), trees).collect()}
    assert [odd[n] for n in range(4)] == ["und"] * 4 and odd[4] in ("aa", "zz")
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_only_texts_in_learned_languages_are_kept(spark):
    rows = [(n, words(n, 30, "aeioubc" if n % 2 else "xyzrstu"), "aa" if n % 2 else "zz", None) for n in range(300)]
    trees = fit_languages(documents(spark, rows))
    known = [(1000, words(1000, 1, "aeioubc"), None, None), (1001, words(1001, 3000, "xyzrstu"), None, None)]
    unknown = [(2000, words(2000, 40, "dfghjkl"), None, None), (2001, "жизнь прекрасна", None, None), (2002, None, None, None), (2003, "12 + 30", None, None)]
    docs = documents(spark, known + unknown)
    kept = keep_identified(docs, trees)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1000, 1001]
    assert keep_identified(docs.limit(0), trees).isEmpty()
    assert keep_identified(docs, fit_languages(docs.limit(0))).isEmpty()


def test_mix_reaches_its_targets(spark):
    sources = ["a", "b", "c", None]
    docs = documents(spark, [(n, words(n, 5 + n % 40), None, sources[min(3, n % 9)]) for n in range(2000)])
    mixed = mix_sources(docs)
    by_source = {r.target: (r.taken, r.source_size) for r in mixed.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()}
    total = sum(size for _, size in by_source.values())
    assert sum(by_source) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 60 and target <= 2 * size for target, (taken, size) in by_source.items())
    assert mixed.exceptAll(mix_sources(docs)).isEmpty()
    repeated = mix_documents(docs).groupBy("doc_id").agg(F.count("*").alias("n"))
    assert repeated.exceptAll(mixed.where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("long"))).isEmpty()
    assert mix_sources(odd_documents(spark)).count() == len(ODD_TEXTS) + 1
    assert mix_sources(docs.limit(0)).isEmpty() and mix_documents(docs.limit(0)).isEmpty()


def near_copies():
    """Rows of near and exact copies of a few texts, chains of them, and shared passages."""
    pick, rows = random.Random(3), []
    shared = words(1, 40)
    for base in range(12):
        text = words(100 + base, 90).split()
        for _ in range(14):
            copy = list(text)
            for _ in range(pick.randint(0, 6)):
                copy[pick.randrange(len(copy))] = words(pick.random(), 1)
            rows.append(" ".join(copy))
            if pick.random() < 0.2:
                text = copy
        rows += [rows[-1].upper(), shared + " " + words(base, 60)]
    return [(n, text, None, None) for n, text in enumerate(rows + ["one two", "ONE  two"])]


def test_near_duplicates_match_brute_force(spark):
    rows = near_copies()
    sets = {n: set(shingle_set(text, 4).tolist()) for n, text, *_ in rows}
    component = {n: n for n in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    found = group_near_duplicates(documents(spark, rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        n: (len(sets[n]), component[n], component[n] == n) for n in sets
    }


def test_near_duplicates_of_odd_documents(spark):
    found = group_near_duplicates(odd_documents(spark)).collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(len(ODD_TEXTS)), 2])
    assert all(r.kept for r in found) and all(r.n_shingles == 0 for r in found if r.doc_id < 3)
    assert group_near_duplicates(odd_documents(spark).limit(0)).isEmpty()


def test_one_of_repeated_rows_and_of_rows_without_id_stays(spark):
    one, two, three, four = (words(n, 60) for n in range(4))
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (None, three + " end"), (3, four), (3, None)]
    rows += [(None, None), (None, None), (None, "..."), (4, one + " end")]
    docs = documents(spark, [(*row, None, None) for row in rows])
    found = drop_near_duplicates(docs)
    assert found.schema == docs.schema
    left = [(r.doc_id, r.text.removesuffix(" end") if r.text else None) for r in found.collect()]
    expected = [(1, one), (2, two), (None, three), (3, four), (3, None), (None, None), (None, "...")]
    assert sorted(left, key=str) == sorted(expected, key=str)


def test_sketches_estimate_similarity():
    every = np.unique(np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64))
    a, b = np.sort(np.random.default_rng(2).permutation(every)[:1200]), every
    estimate = estimate_similarity(registers(a)[None], registers(b)[None], np.array([len(a)]), np.array([len(b)]))
    assert estimate[0] == pytest.approx(len(a) / len(b), abs=0.14)
    left, right = linked_sets([a, b, a[:10]], 80)
    assert {(0, 1), (1, 0)} < set(zip(left.tolist(), right.tolist(), strict=True)) and (0, 2) not in set(zip(left, right, strict=True))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    docs = documents(spark, [(n, words(n, 1 + n * n % 900), None, None) for n in range(200)]).union(odd_documents(spark).where("doc_id > 1000"))
    docs = docs.union(documents(spark, [(1000 + n, text, None, None) for n, text in enumerate(ODD_TEXTS)]))
    pieces = pack_documents(docs, tokenizer_file(), length=1024).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    windows = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert all(n >= 1024 - 64 or n & (n - 1) == 0 for n in windows.values()) and max(windows.values()) <= 1024
    assert pack_documents(docs.limit(0), tokenizer_file()).isEmpty()


def test_open_windows_stay_within_bounds():
    pieces = [Piece(n, 0, bytes(4 * (n * 37 % 90 + 1)), 0) for n in range(500)]
    packed = list(pack_online(pieces, 64, 4, 3))
    assert sum(still_open for still_open, _ in packed) <= 4
    assert all(sum(p.length for p in window) >= 61 for still_open, window in packed if not still_open)
    merged = [sum(p.length for p in window) for window in merge_open(pieces, 64)]
    assert sum(merged) == sum(p.length for p in pieces) and all(n & (n - 1) == 0 for n in merged)


def test_pipeline_keeps_clean_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns and 0.6 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.select("doc_id").exceptAll(packed.select("doc_id")).isEmpty() and packed.count() > 0


def test_batches_for_python_stay_small_and_never_grow(spark):
    before = spark.conf.get(frames.ROWS_SETTING)
    try:
        for given, kept in ((10_000, frames.BATCH_ROWS), (0, frames.BATCH_ROWS), (7, 7)):
            spark.conf.set(frames.ROWS_SETTING, given)
            frames.small_batches(spark)
            assert int(spark.conf.get(frames.ROWS_SETTING)) == kept
    finally:
        spark.conf.set(frames.ROWS_SETTING, before)
