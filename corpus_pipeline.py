"""Turn the raw `documents` table into packed training sequences.

Every stage takes the documents that the one before it kept. `run` writes each stage's
result to the shared folder, so that a lost executor costs one task and not the stages
before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.llm.frames import staged
from holdwise.llm.language import fit_languages, keep_identified
from holdwise.llm.mixing import mix_documents
from holdwise.llm.near_duplicates import drop_near_duplicates
from holdwise.llm.packing import pack_documents
from holdwise.llm.quality import fit_quality, keep_good
from holdwise.llm.queries import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs, fit_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good text."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Windows of token ids, a row for each piece of a document. Executors have grown by the
    stages before, so workers cache fewer words than packing alone would."""
    return pack_documents(docs, tokenizer_file(), cached_words=50_000)


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in the folder `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
