"""Guarantees of the jobs that write: failing loads, idempotent publishing, new ids."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdwise import queries, schemas
from holdwise.config import DEFAULT_CONFIG
from holdwise.plans import build, checks, ingest, update, valuation
from holdwise.session import job_dir
from holdwise.sources import book_store
from holdwise.sources.book_store import BY_BOOK
from holdwise.sources.published import current_version, read_published
from holdwise.sources.tables import read_inputs, read_payload
from tests.compare import normalise


def test_repeated_target_pair_fails_the_load(spark):
    # Made-up targets for the test: one book types the same asset twice.
    rows = [(1, "Cash", 0.5, 1), (1, "VDHG", 0.5, 2), (1, "Cash", 0.1, 3)]
    df = spark.createDataFrame(rows, schemas.TARGET_ALLOCATION)
    with pytest.raises(Exception, match="repeats"):
        checks.load_targets(df).collect()
    ok = checks.load_targets(df.where("rank < 3")).collect()
    assert {r.asset: (r.n_assets, r.target_sum) for r in ok} == {"Cash": (2, 1.0), "VDHG": (2, 1.0)}


def test_publishing_is_versioned_and_idempotent(spark, sf_small, tmp_path):
    inputs = read_inputs(spark, sf_small)
    root = str(tmp_path / "published")
    first = build.build_derived_tables(spark, inputs.balance, inputs.price, inputs.targets, root, "00000000000000000001")
    rows_one = normalise(first.collect())
    second = build.build_derived_tables(spark, inputs.balance, inputs.price, inputs.targets, root, "00000000000000000002")
    assert current_version(spark, root) == "00000000000000000002"
    assert normalise(second.collect()) == rows_one
    assert normalise(read_published(spark, root, "rebalance", "00000000000000000001").collect()) == rows_one
    counts = {r.table_name: r.n_rows for r in read_published(spark, root, "table_counts").collect()}
    assert counts == {
        "valued_balance": read_published(spark, root, "valued_balance").count(),
        "latest_balance": read_published(spark, root, "latest_balance").count(),
        "rebalance": len(list(rows_one.elements())),
    }


def test_new_ids_follow_payload_ids_that_lie_far_apart(spark):
    # Made-up ingested rows: payload ids on both sides of every block border.
    ids = [1, 4095, 4096, (1 << 24) - 1, 1 << 24, 1 << 40]
    columns = "payload_id long, position int, book_id int, date string, account string, amount_number int, amount_currency string"
    rows = [(p, n, 1, "2024-01-01", f"{p}/{n}", 1, "AUD") for p in reversed(ids) for n in (2, 1)]
    new = ingest.new_entries(7, spark.createDataFrame(rows, columns))
    assert [(r.id, r.account) for r in new.orderBy("id").collect()] == [
        (8 + i, f"{p}/{n}") for i, (p, n) in enumerate((p, n) for p in ids for n in (1, 2))
    ]


def test_table_counts_are_stored(spark, sf_small):
    returned = queries.table_counts(spark, sf_small)
    stored = spark.read.parquet(f"{job_dir(spark, 'published', sf_small)}/table_counts")
    newest = stored.where(F.col("v") == stored.agg(F.max("v")).first()[0]).drop("v")
    assert newest.count() == 3
    assert normalise(newest.collect()) == normalise(returned.collect())


def test_a_second_ingest_stores_nothing_again(spark, sf_small, tmp_path):
    payload = read_payload(spark, sf_small)
    first = ingest.ingest(spark, payload.where("payload_id % 2 = 0"), str(tmp_path), "1")
    assert first.count() == spark.read.parquet(f"{tmp_path}/balance_store").count()
    for run in ("2", "3"):
        returned = ingest.ingest(spark, payload, str(tmp_path), run)
        stored = spark.read.parquet(f"{tmp_path}/balance_store").drop("run")
        assert normalise(stored.collect()) == normalise(returned.collect())
    reports = spark.read.parquet(f"{tmp_path}/report").where("run = 3")
    failed = {r.payload_id for r in reports.where("status = 'failed'").collect()}
    assert failed == {r.payload_id for r in spark.read.parquet(f"{tmp_path}/quarantine").where("run = 3").collect()}
    assert reports.count() == payload.select("payload_id").distinct().count()


def test_update_equals_a_full_rebuild_and_repeats_nothing(spark, sf_small, tmp_path):
    tables, payload, root = read_inputs(spark, sf_small), read_payload(spark, sf_small), str(tmp_path)
    update.start_store(spark, tables.balance, tables.price, tables.targets, root, "1")
    changed = {r.book_id for r in update.update_store(spark, payload, tables.price, tables.targets, root, "2").collect()}
    store = update.open_store(spark, root)
    now = store.snapshot()
    assert {r.book_id for r in store.rows(now, "valued_balance", ["2-0"]).select("book_id").distinct().collect()} == changed
    assert update.update_store(spark, payload, tables.price, tables.targets, root, "3").count() == 0
    assert store.snapshot() == now
    rebuilt = queries.rebalance_from(store.current(now, "balance").drop("payload_id"), tables.price, tables.targets)
    assert normalise(store.current(now, "rebalance").collect()) == normalise(rebuilt.collect())
    assert now.counts == {name: store.current(now, name).count() for name in BY_BOOK}


def test_many_updates_leave_few_parts(spark, tmp_path, monkeypatch):
    # made-up entries: a store of 9 books, then 7 updates of one or two books each
    monkeypatch.setattr(book_store, "PARTS_PER_LEVEL", 2)
    config = replace(DEFAULT_CONFIG, book_buckets=4)
    price = spark.createDataFrame([(1, dt.date(2024, 1, 1), "FUND", Decimal(2), "AUD")], schemas.PRICE_TABLE)
    targets = spark.createDataFrame([(n, "FUND", 1.0, 1) for n in range(9)], schemas.TARGET_ALLOCATION)
    rows = [(n, n + 1, dt.date(2024, 1, 2), "Assets:A", Decimal(n), "FUND") for n in range(9)]
    update.start_store(spark, spark.createDataFrame(rows, schemas.BALANCE), price, targets, str(tmp_path), "00", config)
    store = update.open_store(spark, str(tmp_path), config)
    for n in range(1, 8):
        new = [(book, 10 * n + book, dt.date(2024, 1, 2 + n), "Assets:A", Decimal(100 * n + book), "FUND") for book in {n % 3, n}]
        rows += new
        added = spark.createDataFrame([(*row, None) for row in new], schemas.BALANCE.simpleString()[7:-1].replace(":", " ") + ", payload_id long")
        update.publish_books(store, store.snapshot(), f"{n:02d}", added, price, targets, config)
    now = store.snapshot()
    assert now.parts == ("00-9", "04-2", "06-1", "07-0")
    every = spark.createDataFrame(rows, schemas.BALANCE)
    assert normalise(store.current(now, "balance").drop("payload_id").collect()) == normalise(rows)
    assert normalise(store.current(now, "rebalance").collect()) == normalise(queries.rebalance_from(every, price, targets).collect())
    assert now.counts == {name: store.current(now, name).count() for name in BY_BOOK}
    # an update reads only the folders of its own books' buckets
    read = store.current(now, "valued_balance", update.touched_buckets(every.where("book_id = 3"), config))
    assert "book_bucket" in read._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_entries_are_stored_without_being_moved(spark, tmp_path):
    # made-up entries of one book, read by three tasks
    price = spark.createDataFrame([(1, dt.date(2024, 1, 1), "FUND", Decimal(2), "AUD")], schemas.PRICE_TABLE)
    targets = spark.createDataFrame([(1, "FUND", 1.0, 1)], schemas.TARGET_ALLOCATION)
    rows = [(1, n, dt.date(2024, 1, n), "Assets:A", Decimal(n), "FUND") for n in range(1, 31)]
    balance = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schemas.BALANCE)
    update.start_store(spark, balance, price, targets, str(tmp_path), "1")
    assert len(list(tmp_path.glob("balance/part=*/book_bucket=*/*.parquet"))) == 3
    store = update.open_store(spark, str(tmp_path))
    assert normalise(store.current(store.snapshot(), "balance").drop("payload_id").collect()) == normalise(rows)


def test_valued_rows_are_dealt_by_bucket_before_they_multiply(spark, sf_small, tmp_path):
    tables, store = read_inputs(spark, sf_small), update.open_store(spark, str(tmp_path))
    dealt = valuation.valued_balance(tables.balance, tables.price, dealt=store.dealing())
    places = dealt.select(book_store.book_bucket(store.buckets).alias("bucket"), F.spark_partition_id().alias("task")).distinct()
    # tasks hold neighbouring buckets, so each shares at most one with the next
    tasks = places.select("task").distinct().count()
    assert places.count() < store.buckets + tasks
    assert normalise(dealt.collect()) == normalise(queries.valued_balance(spark, sf_small).collect())


def test_revalued_rows_are_those_that_differ(spark):
    # made-up quotes: FUND is quoted in USD, whose rate comes late; LATE has no quote at first
    day = [dt.date(2024, 1, n) for n in range(1, 9)]
    quotes = [(1, day[1], "FUND", Decimal(2), "USD"), (2, day[1], "SAME", Decimal(3), "AUD")]
    new = [(3, day[0], "USD", Decimal(2), "AUD"), (4, day[4], "LATE", Decimal(1), "LATE"), (5, day[3], "SAME", Decimal(3), "AUD")]
    before, after = [spark.createDataFrame(rows, schemas.PRICE_TABLE) for rows in (quotes, quotes + new)]
    names = ["FUND", "SAME", "LATE", "NONE"]
    rows = [(1, 10 * n + k, day[n], f"Assets:{name}", Decimal(5), name) for n in range(8) for k, name in enumerate(names)]
    balance = spark.createDataFrame(rows, schemas.BALANCE)
    old, now = [{tuple(r)[:3]: r for r in valuation.valued_balance(balance, price).collect()} for price in (before, after)]
    valued = spark.createDataFrame(list(old.values()), valuation.valued_balance(balance, before).schema)
    found = valuation.revalued(valued, before, after)
    assert sorted((r.book_id, r.date, r.account) for r in found.collect()) == sorted(key for key in old if old[key] != now[key])
