"""Queries without reference SQL, checked against plain-Python versions over the small tables."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from holdwise import queries


def _active(body):
    try:
        doc = json.loads(body)
        listed = doc["data"]["portfolios"]
    except (TypeError, ValueError, KeyError):
        return None
    if not isinstance(listed, list):
        return None
    for p in listed:
        status = p.get("tradingStatusId") if isinstance(p, dict) else None
        if status is None:
            continue
        try:
            if float(status) == 0:
                continue
        except (TypeError, ValueError):
            pass
        pid = p.get("portfolioId")
        return None if pid is None else str(pid)
    return None


def _half_away(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _pct(ratio, places):
    if ratio is None:
        return None
    r = _half_away(Decimal(repr(ratio)) * 100, places)
    if r == 0:
        r = abs(r)
    return f"{r:.{places}f} %"


def _money(x):
    if x is None:
        return None
    return "$" + f"{int(Decimal(repr(x)) if isinstance(x, float) else x):,d}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_actions_strings(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    reb = queries.rebalance(spark, data).collect()
    got = {(r.book_id, r.asset): r for r in queries.report_actions(spark, data).collect()}
    assert len(got) == len(reb)
    for r in reb:
        g = got[(r.book_id, r.asset)]
        units = None if not r.price_base else _half_away(r.value / r.price_base, 6)
        if units is None:
            amount = None
        elif r.asset == "BTC":
            amount = f"{_half_away(units, 4):.4f}"
        else:
            amount = f"{int(units):,d}"
        assert g.amount == amount
        assert g.target_text == _pct(r.target, 0)
        actual = None if r.actual is None else f"{_pct(r.actual, 1)} ({_money(r.value)})"
        change = None if r.change is None or r.change_value is None else f"{_pct(r.change, 1)} ({_money(r.change_value)})"
        assert g.actual_text == actual and g.change_text == change
        if r.asset == "Cash":
            action = ""
        elif r.change_amount is None:
            action = None
        else:
            side = "Buy" if r.change is not None and r.change > 0 else "Sell"
            q = Decimal(repr(abs(r.change_amount)))
            qty = f"{_half_away(q, 4):.4f}" if r.asset == "BTC" else f"{int(_half_away(q, 0))}"
            action = f"{side} {qty} {r.asset}"
        assert g.action == action
