"""Approximate queries within their stated error, and plan shape of the flagship."""

import math
import re

from pyspark.sql import functions as F

from holdwise import queries


def test_allocation_quantiles_within_rank_error(spark, sf_small):
    reb = queries.rebalance(spark, sf_small).where(F.col("actual").isNotNull())
    values = {}
    for r in reb.select("asset", "actual").collect():
        values.setdefault(r.asset, []).append(r.actual)
    for r in queries.approx_allocation_quantiles(spark, sf_small).collect():
        xs = sorted(values[r.asset])
        n = len(xs)
        assert r.n_books == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_accounts_within_five_percent(spark, sf_small):
    bal = queries._balance(spark, sf_small)
    exact = {
        r.institution: (r.n, r.e)
        for r in bal.groupBy(F.try_element_at(F.split("account", ":"), F.lit(2)).alias("institution"))
        .agg(F.countDistinct("book_id", "account").alias("n"), F.count(F.lit(1)).alias("e"))
        .collect()
    }
    got = queries.approx_distinct_accounts(spark, sf_small).collect()
    assert {r.institution for r in got} == set(exact)
    for r in got:
        n, e = exact[r.institution]
        assert r.n_entries == e and abs(r.n_accounts - n) <= 0.05 * n + 1e-9


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(queries.holdings_as_of(spark, sf_small))
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2023-06-30)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(queries.date_spine(spark, sf_small))
    assert "ReadSchema: struct<book_id:bigint,date:date>" in plan


def _shuffles(df):
    return len(re.findall(r"Exchange (?:hash|range)partitioning", _plan(df)))
