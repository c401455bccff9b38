"""Build and publish the three derived tables in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.plans import allocation, valuation
from holdwise.sources.book_store import write_counted
from holdwise.sources.published import commit_version, read_published, write_version


def build_derived_tables(
    spark: SparkSession,
    balance: DataFrame,
    price: DataFrame,
    targets: DataFrame,
    root: str,
    version: str,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish valued_balance, then latest_balance, then rebalance, then their row counts,
    and return the published rebalance table.

    Each table is read back from storage before the next one uses it, so later steps
    never recompute earlier ones and a lost executor only repeats the current step. Rows are
    counted while they are written.
    """
    counts = {}

    def publish(name: str, table: DataFrame) -> DataFrame:
        counts[name] = write_counted(table, f"{root}/{name}/v={version}")
        return read_published(spark, root, name, version)

    publish("valued_balance", valuation.valued_balance(balance, price, config))
    latest = publish("latest_balance", valuation.latest_balance(balance, price, config))
    rebalanced = publish("rebalance", allocation.rebalance(allocation.asset_rollup(latest, config), targets))
    counted = spark.createDataFrame(list(counts.items()), "table_name string, n_rows long").coalesce(1)
    write_version([("table_counts", counted)], root, version)
    commit_version(spark, root, version, [*counts, "table_counts"])
    return rebalanced
