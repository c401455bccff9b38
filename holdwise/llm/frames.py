"""Small helpers that the operators share: written intermediate tables, hash remainders
and columns computed from texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdwise.session import work_root

BATCH_ROWS = 1_000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """`frame` written to the shared folder and read back, so that several consumers share
    one computation and a lost executor costs no more than one task's rerun. `options` are
    those of Spark's Parquet writer."""
    spark = frame.sparkSession
    path = f"{work_root(spark)}/holdwise/llm/{name}-{uuid4().hex}"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo `divisor`; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def small_batches(spark: SparkSession) -> None:
    """Let at most `BATCH_ROWS` rows at a time pass between Spark and Python in this session.

    Spark's default is ten times as many. Rows that hold whole texts or shingle sets then fill
    large buffers on both sides, which executors keep from one stage to the next. A lower
    setting of the session is left as it is.
    """
    rows = int(spark.conf.get(ROWS_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(ROWS_SETTING, BATCH_ROWS)


def with_text_scores(
    frame: DataFrame, function: Callable[[Iterable[str | None]], list[pa.Array]], fields: str
) -> DataFrame:
    """`frame` with its `text` column replaced by the columns `fields` (a DDL string) that
    `function` computes from a batch of whole texts. They replace columns of the same name."""
    small_batches(frame.sparkSession)
    added = StructType.fromDDL(fields)
    kept = [f for f in frame.schema.fields if f.name not in {"text", *added.names}]
    schema = StructType(kept + added.fields)
    names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            columns = [batch.column(field.name) for field in kept]
            yield pa.RecordBatch.from_arrays(columns + function(texts), names=names)

    return frame.mapInArrow(score, schema)


def where_text(frame: DataFrame, function: Callable[[Iterable[str | None]], pa.Array]) -> DataFrame:
    """The rows of `frame` for whose whole texts `function` gives true."""
    small_batches(frame.sparkSession)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(function(text.as_py() for text in batch.column("text")))

    return frame.mapInArrow(choose, frame.schema)
