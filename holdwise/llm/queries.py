"""The operators over a folder of tables: documents, labels, benchmark, pages and embeddings.

Every function takes the session and the folder, and covers its whole table.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.bit_sliced_search import top_inner_products
from holdwise.llm.collision_search import nearest_vectors
from holdwise.llm.language import fit_languages, identify_languages
from holdwise.llm.lexical_search import rank_documents
from holdwise.llm.main_text import extract_main_text
from holdwise.llm.mixing import mix_sources
from holdwise.llm.near_duplicates import group_near_duplicates
from holdwise.llm.packing import pack_documents
from holdwise.llm.phrases import mine_collocations
from holdwise.llm.quality import fit_quality, score_quality
from holdwise.llm.token_files import read_token_files, write_token_files
from holdwise.llm.url_rules import judge_urls
from holdwise.session import work_root

#: Which sites and sections may be used; the longest rule that fits decides.
SITE_RULES = """
SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from trees fitted to the labelled ones."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    trees = fit_quality(documents, _read(spark, data_dir, "labels"))
    return score_quality(documents, trees).select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with target weights per source takes."""
    return mix_sources(_read(spark, data_dir, "documents"))


def greatest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the greatest integer inner product, for every fiftieth vector."""
    return top_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by the code lengths of its whole text."""
    documents = _read(spark, data_dir, "documents")
    found = identify_languages(documents.select("doc_id", "text"), fit_languages(documents))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_read(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in windows of 4096 tokens, with a checksum
    of its ids."""
    pieces = pack_documents(_read(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_vectors(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL may be used, by the site rules."""
    return judge_urls(_read(spark, data_dir, "pages"), spark.sql(SITE_RULES))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by runs of four words."""
    return group_near_duplicates(_read(spark, data_dir, "documents"), words=4)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, by the terms they share."""
    return rank_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return mine_collocations(_read(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the compact files that all documents were
    written to, with a checksum of the ids read back from them."""
    path = f"{work_root(spark)}/holdwise/llm/tokens-{uuid4().hex}"
    write_token_files(_read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
