"""Published tables: written whole under a new version, then made visible at once.

Each publish writes every table under `<root>/<table>/v=<version>/` and only then a
one-row manifest under `<root>/_manifest/v=<version>/`. Readers take the newest
manifest, so they see either the previous complete set of tables or the new one, never
a half-written table, and a rerun simply publishes an identical new version. Nothing is
deleted: earlier versions stay until an operator removes them.

Jobs that change few books keep their tables in a `book_store` instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def write_version(tables: Iterable[tuple[str, DataFrame]], root: str, version: str) -> list[str]:
    """Write tables in the given order; returns their names."""
    names = []
    for name, df in tables:
        df.write.mode("overwrite").parquet(f"{root}/{name}/v={version}")
        names.append(name)
    return names


def commit_version(spark: SparkSession, root: str, version: str, names: list[str]) -> None:
    spark.createDataFrame([(version, ",".join(names))], "version string, tables string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{root}/_manifest/v={version}")


def current_version(spark: SparkSession, root: str) -> str:
    manifests = spark.read.schema("version string").json(f"{root}/_manifest")
    newest = manifests.agg(F.max("version")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return newest


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """The table as published with `version`, or with the newest one if none is named."""
    return spark.read.parquet(f"{root}/{name}/v={version or current_version(spark, root)}")
