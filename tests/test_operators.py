"""Operators against brute-force versions on small generated rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from holdwise.operators import coverage_days, latest_by, range_join
from holdwise.operators.asof import in_buckets

BASE = dt.date(2024, 1, 1)


def test_range_join_equals_brute_force(spark):
    rng = random.Random(1)
    intervals, points = [], []
    for k in range(3):
        for i in range(40):
            start = BASE + dt.timedelta(days=rng.randint(0, 200))
            length = rng.choice([0, 1, 2, 5, 40, 150])
            intervals.append((k, i, start, start + dt.timedelta(days=length)))
        for d in rng.sample(range(0, 260), 60):
            points.append((k, BASE + dt.timedelta(days=d)))
    iv = spark.createDataFrame(intervals, "k long, iid long, s date, e date")
    pt = spark.createDataFrame(points, "k long, p date")
    got = sorted(tuple(r) for r in range_join(iv, pt, ["k"], "s", "e", "p", 7).select("k", "iid", "p").collect())
    want = sorted((k, i, p) for k, i, s, e in intervals for k2, p in points if k == k2 and s <= p < e)
    assert got == want


def test_latest_by_and_coverage_days(spark):
    rows = [
        ("X", BASE, 1, 10.0),
        ("X", BASE, 2, 11.0),
        ("X", BASE + dt.timedelta(days=3), 3, 12.0),
        ("Y", BASE + dt.timedelta(days=1), 4, 5.0),
    ]
    df = spark.createDataFrame(rows, "c string, d date, id long, v double")
    latest = {r.c: r.v for r in latest_by(df, ["c"], ["d", "id"], ["v"]).collect()}
    assert latest == {"X": 12.0, "Y": 5.0}
    until = F.lit(BASE + dt.timedelta(days=4))
    days = {(r.c, r.day): r.v for r in coverage_days(df, ["c"], "d", ["id"], ["v"], until).collect()}
    assert days[("X", BASE)] == 11.0 and days[("X", BASE + dt.timedelta(days=2))] == 11.0
    assert days[("X", BASE + dt.timedelta(days=4))] == 12.0
    assert ("Y", BASE) not in days and days[("Y", BASE + dt.timedelta(days=4))] == 5.0
    assert len(days) == 5 + 4


def test_prices_of_a_large_table_are_looked_up_alike(spark, odd_dir):
    from dataclasses import replace

    from holdwise.config import DEFAULT_CONFIG
    from holdwise.plans import valuation

    balance, price = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("balance", "price"))
    _, days = valuation.quoted_span(price)
    whole = valuation.valued_balance(balance, price).collect()
    assert any(row.price_date for row in whole) and any(row.price_date is None for row in whole)
    # none, then the three busiest commodities, are sent to all executors; the rest are shuffled
    for most_rows in (0, 3 * days):
        divided = valuation.valued_balance(balance, price, replace(DEFAULT_CONFIG, broadcast_max_rows=most_rows))
        assert sorted(map(repr, divided.collect())) == sorted(map(repr, whole))


def test_busiest_commodities_are_those_with_most_rows(spark):
    from holdwise.plans.valuation import busiest_commodities

    rows = spark.createDataFrame([(c,) for c in ["AUD"] * 5 + ["USD"] * 2 + ["BTC"] * 2 + [None] * 9], "amount_currency string")
    assert busiest_commodities(rows, 2) == ["AUD", "BTC"] and busiest_commodities(rows, 0) == []


def test_long_intervals_have_few_copies(spark):
    # made-up intervals from one day to ten years
    lengths = [1, 16, 33, 100, 256, 257, 1826, 3650]
    rows = [(n, BASE, BASE + dt.timedelta(days=n)) for n in lengths]
    copies = in_buckets(spark.createDataFrame(rows, "n int, first date, past date"), "first", "past", [16, 128, 1024, 8192])
    counts = {r.n: r["count"] for r in copies.groupBy("n").count().collect()}
    assert set(counts) == set(lengths) and max(counts.values()) <= 3
