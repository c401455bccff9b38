"""Streams equal their batch counterparts whatever the batch boundaries, arrival order,
redeliveries and restarts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from holdwise import queries, schemas
from holdwise.config import DEFAULT_CONFIG
from holdwise.sources.tables import read_table
from holdwise.streaming import refresh as refresh_stream
from tests.compare import normalise


def same_rows(a, b):
    cols = a.columns
    return normalise(a.collect()) == normalise(b.select(*cols).collect())


def land(df, folder, n_files, order_col, seed, extra=None):
    """Write `df` as `n_files` parquet files under `folder`, rows shuffled across files."""
    rng = random.Random(seed)
    keys = [r[0] for r in df.select(order_col).distinct().collect()]
    rng.shuffle(keys)
    bucket = {k: i % n_files for i, k in enumerate(keys)}
    mapping = df.sparkSession.createDataFrame(list(bucket.items()), f"{order_col} long, _file int")
    tagged = df.join(mapping, order_col)
    if extra is not None:
        tagged = tagged.unionByName(extra)
    for i in range(n_files):
        tagged.where(F.col("_file") == i).drop("_file").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part-{i:03d}"
        )


def test_stream_refresh_equals_batch_whatever_arrival_order(spark, sf_small, tmp_path):
    balance = read_table(spark, sf_small, "balance")
    landing = str(tmp_path / "landing")
    land(balance, landing, 5, "id", seed=5)
    root = str(tmp_path / "out")
    price = read_table(spark, sf_small, "price")
    targets = read_table(spark, sf_small, "target_allocation")
    refresh_stream.run_refresh_stream(spark, landing, root, price, targets, max_files_per_trigger=1)
    assert same_rows(refresh_stream.published_table(spark, root, "rebalance"), queries.rebalance(spark, sf_small))
    assert same_rows(
        refresh_stream.published_table(spark, root, "latest_balance"), queries.latest_balance(spark, sf_small)
    )
    assert same_rows(
        refresh_stream.published_table(spark, root, "valued_balance"), queries.valued_balance(spark, sf_small)
    )


def test_replayed_refresh_batch_changes_nothing(spark, sf_small, tmp_path):
    balance = read_table(spark, sf_small, "balance")
    price = read_table(spark, sf_small, "price")
    targets = read_table(spark, sf_small, "target_allocation")
    root = str(tmp_path / "out")
    handler = refresh_stream.RefreshStream(spark, root, price, targets, DEFAULT_CONFIG)
    first, second = balance.where(F.col("date") < "2022-01-01"), balance.where(F.col("date") >= "2022-01-01")
    handler(first, 0)
    handler(second, 1)
    once = normalise(refresh_stream.published_table(spark, root, "rebalance").collect())
    handler(second, 1)  # the same batch delivered again after a failure
    assert normalise(refresh_stream.published_table(spark, root, "rebalance").collect()) == once
    assert once == normalise(queries.rebalance(spark, sf_small).collect())
