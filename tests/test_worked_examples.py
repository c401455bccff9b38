"""Hand-worked examples: a one-book edge case and the demo's last valuation date."""

import datetime as dt
from decimal import Decimal

import pytest

from holdwise import schemas
from holdwise.plans import allocation, reports, valuation

D = dt.date


def balances(spark, rows, book=1):
    data = [(book, i, d, a, Decimal(str(n)), c) for i, d, a, n, c in rows]
    return spark.createDataFrame(data, schemas.BALANCE)


def prices(spark, rows):
    data = [(i, d, c, Decimal(str(n)), q) for i, d, c, n, q in rows]
    return spark.createDataFrame(data, schemas.PRICE_TABLE)


def targets(spark, rows, book=1):
    return spark.createDataFrame(
        [(book, a, t, r) for r, (a, t) in enumerate(rows, start=1)], schemas.TARGET_ALLOCATION
    )


# A made-up one-book ledger for the test; every name and amount is invented.
EDGE_BALANCES = [
    (1, D(2024, 1, 1), "Assets:Bank:Everyday", 1000, "AUD"),
    (2, D(2024, 1, 1), "Assets:Broker:ACME", 10, "ACME"),
    (3, D(2024, 2, 1), "Assets:Bank:Everyday", 900, "AUD"),
    (4, D(2024, 2, 1), "Assets:Bank:Everyday", 800, "AUD"),
    (5, D(2024, 2, 1), "Assets:Broker:FUND", 20, "FUND"),
    (6, D(2024, 2, 1), "Assets:Pension:Main", 1000, "AUD"),
    (7, D(2024, 3, 1), "Assets:Broker:USD", 100, "USD"),
    (8, D(2024, 3, 1), "Liabilities:Card:Main", -200, "AUD"),
    (9, D(2024, 3, 1), "Liabilities:Mortgage:Home", -50000, "AUD"),
    (10, D(2024, 3, 1), "Assets:Broker:NOPX", 550, "NOPX"),
]
EDGE_PRICES = [
    (1, D(2024, 1, 1), "ACME", 100, "USD"),
    (2, D(2024, 1, 15), "USD", 1.5, "AUD"),
    (3, D(2024, 2, 1), "ACME", 110, "USD"),
    (4, D(2024, 2, 1), "FUND", 49, "AUD"),
    (5, D(2024, 2, 1), "FUND", 50, "AUD"),
    (6, D(2024, 3, 1), "USD", 2, "AUD"),
    (7, D(2024, 4, 1), "FUND", 99, "AUD"),
]
EDGE_TARGETS = [("FUND", 0.5), ("ACME", 0.2), ("Cash", 0.2), ("BOND", 0.1)]


@pytest.fixture(scope="module")
def edge_config():
    from holdwise.config import Config

    return Config(
        cash_currencies=("AUD", "USD"),
        account_overrides=(("Assets:Pension:Main", "FUND"),),
        excluded_prefixes=("Liabilities:Mortgage:",),
    )


def test_backdated_entry_changes_only_its_date(spark, edge_config):
    p = prices(spark, EDGE_PRICES)
    before = valuation.valued_balance(balances(spark, EDGE_BALANCES), p, edge_config)
    late = EDGE_BALANCES + [(11, D(2024, 1, 1), "Assets:Bank:Everyday", 1, "AUD")]
    after = valuation.valued_balance(balances(spark, late), p, edge_config)
    changed = after.exceptAll(before).select("date").distinct().collect()
    assert [r.date for r in changed] == [D(2024, 1, 1)]


def test_zero_total_gives_null_ratios(spark, edge_config):
    b = balances(spark, [(1, D(2024, 1, 1), "Assets:Broker:FUND", 0, "FUND")])
    p = prices(spark, [(1, D(2024, 1, 1), "FUND", 50, "AUD")])
    rollup = allocation.asset_rollup(valuation.latest_balance(b, p, edge_config), edge_config)
    r = allocation.rebalance(rollup, targets(spark, [("FUND", 1.0)])).first()
    assert r.actual is None and r.change is None


def test_zero_drift_is_a_sell(spark, edge_config):
    b = balances(spark, [(1, D(2024, 1, 1), "Assets:Broker:FUND", 10, "FUND")])
    p = prices(spark, [(1, D(2024, 1, 1), "FUND", 50, "AUD")])
    rollup = allocation.asset_rollup(valuation.latest_balance(b, p, edge_config), edge_config)
    reb = allocation.rebalance(rollup, targets(spark, [("FUND", 1.0)]))
    assert reports.report_actions(reb, edge_config).first().action == "Sell 0 FUND"


def test_future_price_never_changes_past_value(spark, edge_config):
    b = balances(spark, EDGE_BALANCES)
    base = valuation.valued_balance(b, prices(spark, EDGE_PRICES), edge_config)
    more = EDGE_PRICES + [(8, D(2024, 3, 2), "ACME", 1, "USD"), (9, D(2030, 1, 1), "USD", 9, "AUD")]
    again = valuation.valued_balance(b, prices(spark, more), edge_config)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_display_strings_of_one_book(spark):
    # Holdings, quotes and targets are made up for the test. Values: BTC 45,555.55,
    # FUND 20,727.00, ACME 12 * 51.3 * 1.61 = 991.12, cash 30,123.45; total 97,397.12.
    day = D(2024, 3, 29)
    b = balances(
        spark,
        [
            (1, day, "Assets:Vault:Coins", 0.45, "BTC"),
            (2, day, "Assets:Bank:Everyday", 30123.45, "AUD"),
            (3, day, "Assets:Broker:FUND", 210, "FUND"),
            (4, day, "Assets:Broker:ACME", 12, "ACME"),
        ],
    )
    p = prices(
        spark,
        [
            (1, D(2024, 3, 1), "USD", 1.61, "AUD"),
            (2, D(2024, 3, 4), "ACME", 51.3, "USD"),
            (3, D(2024, 3, 28), "USD", 1.7, "AUD"),
            (4, day, "FUND", 98.7, "AUD"),
            (5, day, "BTC", 101234.56, "AUD"),
        ],
    )
    t = targets(spark, [("BTC", 0.4), ("Cash", 0.31), ("FUND", 0.27), ("ACME", 0.02)])
    reb = allocation.rebalance(allocation.asset_rollup(valuation.latest_balance(b, p)), t)
    assert reports.report_total(reb).first().total_text == "$97,397"
    rows = {r.asset: r for r in reports.report_actions(reb).collect()}
    assert sorted(rows, key=lambda a: rows[a].position) == ["BTC", "FUND", "ACME", "Cash"]
    btc = rows["BTC"]
    assert (btc.amount, btc.target_text, btc.actual_text, btc.change_text, btc.action) == (
        "0.4500", "40 %", "46.8 % ($45,555)", "-6.8 % ($-6,596)", "Sell 0.0652 BTC",
    )
    assert rows["FUND"].amount == "210" and rows["FUND"].action == "Buy 56 FUND"
    assert rows["ACME"].action == "Buy 12 ACME" and rows["Cash"].action == ""
    drift = {r.asset: r for r in reports.report_drift(reb).collect()}
    assert drift["BTC"].label == "-6.8 %" and not drift["BTC"].underweight
    assert drift["FUND"].position == 1
    value = {r.asset: r for r in allocation.trade_value(reb).collect()}
    assert value["BTC"].rounded_quantity == pytest.approx(-0.06516)


def test_change_value_sums_to_zero_when_targets_cover_holdings(spark):
    day = D(2024, 1, 1)
    b = balances(spark, [(1, day, "Assets:A:X", 3, "X"), (2, day, "Assets:A:Y", 7, "Y")])
    p = prices(spark, [(1, day, "X", 10, "AUD"), (2, day, "Y", 5, "AUD")])
    reb = allocation.rebalance(
        allocation.asset_rollup(valuation.latest_balance(b, p)), targets(spark, [("X", 0.5), ("Y", 0.5)])
    )
    assert sum(r.change_value for r in reb.collect()) == pytest.approx(0.0, abs=1e-9)
