"""Inputs at the edge of what each job accepts. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from holdwise import queries, schemas
from holdwise.config import DEFAULT_CONFIG
from holdwise.functions.scalar import business_date
from holdwise.plans import checks
from holdwise.sources.tables import read_inputs
from holdwise.streaming.refresh import RefreshStream, published_table
from tests.compare import normalise

AMOUNT = "123456789012.12345678"
BODIES = {
    "bank": '{"data":[{"attributes":{"displayName":"A","accountType":"TRANSACTIONAL",'
    '"balance":{"value":%s,"currencyCode":"AUD"}}}]}',
    "card": '{"Accounts":[{"AccountNickName":"a card","AccountCurrentBalance":%s}]}',
    "linked": '{"linkedBanks":[{"accounts":[{"nickname":"A","balance":{"available":%s,"currency":"AUD"}}]}]}',
    "broker_holdings": '[{"Code":"FUND","TotalUnits":%s}]',
}


def test_business_date_ignores_the_session_time_zone(spark):
    # clocks in Auckland go back between these two instants
    instants = [dt.datetime(2024, 4, 6, hour, 30, tzinfo=dt.UTC).timestamp() for hour in (13, 14)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        rows = spark.createDataFrame([(t,) for t in instants], "t double").select(F.timestamp_seconds("t").alias("t"))
        found = [r[0] for r in rows.select(business_date("t", "Australia/Brisbane")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [dt.date(2024, 4, 6), dt.date(2024, 4, 7)]


def test_repeated_target_fails_even_a_count(spark):
    rows = [(1, "FUND", 0.5, 1), (1, "FUND", 0.5, 2)]
    with pytest.raises(Exception, match="repeats"):
        checks.load_targets(spark.createDataFrame(rows, schemas.TARGET_ALLOCATION)).count()


def test_target_weights_that_do_not_sum_to_one(spark):
    rows = [(1, "A", 0.4, 1), (1, "B", 0.6, 2), (2, "A", 40.0, 1), (2, "B", 60.0, 2), (3, "A", None, 1), (4, "A", 0.0, 1)]
    found = checks.target_weight_check(spark.createDataFrame(rows, schemas.TARGET_ALLOCATION)).collect()
    assert {r.book_id: (r.n_assets, r.n_null, r.target_sum, r.factor) for r in found} == {
        2: (2, 0, 100.0, 0.01), 3: (1, 1, None, None), 4: (1, 0, 0.0, None),
    }


def test_restarted_refresh_publishes_only_what_it_touched(spark, sf_small, tmp_path):
    """A new handler knows nothing of earlier batches, and still no other book is lost or copied."""
    tables = read_inputs(spark, sf_small)
    book = tables.balance.agg({"book_id": "min"}).first()[0]
    for batch_id, rows in enumerate((tables.balance, tables.balance.where(f"book_id = {book}"))):
        RefreshStream(spark, str(tmp_path), tables.price, tables.targets, DEFAULT_CONFIG)(rows, batch_id)
    written = spark.read.parquet(f"{tmp_path}/store/rebalance/part=000000000001-0").select("book_id").distinct()
    assert [r.book_id for r in written.collect()] == [book]
    assert normalise(published_table(spark, str(tmp_path), "rebalance").collect()) == normalise(
        queries.rebalance(spark, sf_small).collect()
    )
