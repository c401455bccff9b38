"""Lasting tables that are updated book by book, at a cost that follows the update's size.

Every update adds a part: its new balance entries, and the published rows of the books it
touches. Parts are stored by hash bucket of the book, so an update reads only the buckets of
its own books. A book's published rows are those in the newest part that lists it.

Parts are merged in levels: as soon as `PARTS_PER_LEVEL` parts of one level follow each other,
they become one part of the next level. After n updates, readers thus face a number of parts
that grows with the logarithm of n, and each row is rewritten once per level.

A snapshot names the parts that count, with row counts and schemas. It is written last, so
readers see an update whole or not at all, and one that failed leaves nothing visible.
Nothing is deleted: files of merged parts stay until an operator removes them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tables of which every part counts, and those of which each book has one current part.
LOGS = ("balance",)
BY_BOOK = ("valued_balance", "latest_balance", "rebalance")
PARTS_PER_LEVEL = 8
BASE_LEVEL = 9  # of the part that a store starts with, which small ones never pull into a merge


@dataclass(frozen=True)
class Snapshot:
    """What a store holds: its parts (oldest first), the greatest entry id, the rows of each
    published table, the schema of every table, and the path of its price table if it keeps one."""

    version: str = ""
    parts: tuple[str, ...] = ()
    max_id: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    prices: str = ""


def book_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("book_id"), F.lit(buckets)).cast("int")


def write_counted(rows: DataFrame, path: str, *partitions: str) -> int:
    """Write a table and count its rows on the way."""
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy(*partitions).parquet(path, compression="zstd")
    return counted.get["n"]


class BookStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root, self.buckets = spark, root, buckets

    def snapshot(self, before: str | None = None) -> Snapshot:
        """The newest snapshot, or the newest one older than the version `before`. Versions
        are in order of their text. An empty store gives an empty snapshot."""
        try:
            files = self.spark.read.text(f"{self.root}/_snapshots").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Snapshot()
        versions = {found[1] for file in files if (found := re.search(r"/v=([^/]+)/", file))}
        older = [version for version in versions if before is None or version < before]
        if not older:
            return Snapshot()
        held = json.loads(self.spark.read.text(f"{self.root}/_snapshots/v={max(older)}").first()[0])
        return Snapshot(**{**held, "parts": tuple(held["parts"])})

    def commit(self, snapshot: Snapshot) -> None:
        """Make a snapshot the current one."""
        text = json.dumps(vars(snapshot))
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.root}/_snapshots/v={snapshot.version}"
        )

    def dealing(self) -> dict[str, Column]:
        """What to deal rows by, so that few tasks have rows of one bucket."""
        return {"_bucket": book_bucket(self.buckets)}

    def write(self, snapshot: Snapshot, name: str, rows: DataFrame, part: str, dealt: bool = False) -> tuple[Snapshot, int]:
        """Write one table of a part; gives the snapshot with its schema, and the rows written.
        Rows stay in their tasks if they are `dealt`: by `dealing`, or well enough as they are."""
        bucketed = rows.withColumn("book_bucket", book_bucket(self.buckets))
        bucketed = bucketed if dealt else bucketed.hint("rebalance", F.col("book_bucket"))
        n = write_counted(bucketed, f"{self.root}/{name}/part={part}", "book_bucket")
        return replace(snapshot, schemas={**snapshot.schemas, name: rows.schema.jsonValue()}), n

    def rows(self, snapshot: Snapshot, name: str, parts: Iterable[str], buckets: list[int] | None = None) -> DataFrame:
        """All rows of some parts, with the column `part`; `buckets` prunes what is read."""
        schema = T.StructType.fromJson(snapshot.schemas[name]).add("part", T.StringType()).add("book_bucket", T.IntegerType())
        paths = [f"{self.root}/{name}/part={part}" for part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema).drop("book_bucket")
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return (found if buckets is None else found.where(F.col("book_bucket").isin(buckets))).drop("book_bucket")

    def current(
        self, snapshot: Snapshot, name: str, buckets: list[int] | None = None, parts: tuple[str, ...] | None = None
    ) -> DataFrame:
        """The rows that count: all entries, or each book's rows from its newest part."""
        parts = snapshot.parts if parts is None else parts
        rows = self.rows(snapshot, name, parts, buckets)
        if name in LOGS or len(parts) < 2:
            return rows.drop("part")
        place = F.array_position(F.array(*map(F.lit, parts)), F.col("part"))
        books = self.rows(snapshot, "books", parts, buckets).groupBy("book_id").agg(F.max(place).alias("_place"))
        return rows.withColumn("_place", place).join(books, ["book_id", "_place"], "left_semi").drop("part", "_place")

    def merged(self, snapshot: Snapshot) -> Snapshot:
        """The snapshot after merging its newest parts, where enough of one level follow each other."""
        while True:
            newest = snapshot.parts[-PARTS_PER_LEVEL:]
            levels = {int(part.rpartition("-")[2]) for part in newest}
            if len(newest) < PARTS_PER_LEVEL or len(levels) > 1 or BASE_LEVEL in levels:
                return snapshot
            part = f"{snapshot.version}-{levels.pop() + 1}"
            for name in (*LOGS, *BY_BOOK):
                self.write(snapshot, name, self.current(snapshot, name, parts=newest), part)
            self.write(snapshot, "books", self.rows(snapshot, "books", newest).select("book_id").distinct(), part)
            snapshot = replace(snapshot, parts=(*snapshot.parts[:-PARTS_PER_LEVEL], part))
