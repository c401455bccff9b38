"""Keep the three published tables current as balance entries arrive.

Each micro-batch adds its entries to a lasting store and publishes the books that it touches,
reading back only their buckets. Books never affect each other, so the result equals a full
rebuild whatever the arrival order, and back-dated entries are absorbed because a touched book
is recomputed whole. A batch that runs again starts from the snapshot before it and gives the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise import schemas
from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.plans.update import open_store, publish_books
from holdwise.streaming.state import run_available


class RefreshStream:
    """foreachBatch handler: store entries, recompute and publish the touched books."""

    def __init__(self, spark: SparkSession, root: str, price: DataFrame, targets: DataFrame, config: Config):
        self.root = root
        self.price = price
        self.targets = targets
        self.config = config

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, version = open_store(batch.sparkSession, f"{self.root}/store", self.config), f"{batch_id:012d}"
        entries = batch.select(*schemas.BALANCE.fieldNames())
        publish_books(store, store.snapshot(version), version, entries, self.price, self.targets, self.config)


def run_refresh_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    price: DataFrame,
    targets: DataFrame,
    config: Config = DEFAULT_CONFIG,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    reader = spark.readStream.schema(schemas.BALANCE).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    handler = RefreshStream(spark, root, price, targets, config)
    run_available(reader.parquet(source_dir).writeStream.foreachBatch(handler), f"{root}/_checkpoint")


def published_table(spark: SparkSession, root: str, name: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """A published table, or with the name `balance` all entries, as of the last finished batch."""
    store = open_store(spark, f"{root}/store", config)
    return store.current(store.snapshot(), name)
