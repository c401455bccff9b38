"""Read the base tables of a data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdwise import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with the declared schema of `name`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """What a stream reads for the files of a table, which is one file or a folder of them.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured responses as landed. Redelivered copies share their payload_id and are
    identical; consumers count each payload_id once after decoding (see
    `holdwise.sources.payloads.parse_responses`)."""
    return read_table(spark, data_dir, "payload")


@dataclass(frozen=True)
class Inputs:
    """The three inputs of a valuation build."""

    balance: DataFrame
    price: DataFrame
    targets: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        balance=read_table(spark, data_dir, "balance"),
        price=read_table(spark, data_dir, "price"),
        targets=read_table(spark, data_dir, "target_allocation"),
    )
