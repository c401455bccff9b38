"""Scalar column expressions, all built from Spark's native functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.config import Config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def account_path(prefix: str, name: Column | str) -> Column:
    """Institution prefix followed by the account name, kept exactly as given."""
    return F.concat(F.lit(prefix), _col(name))


def pascal_case(name: Column | str) -> Column:
    """Title-case every run of letters and drop white space: 'low-rate card' -> 'Low-RateCard'.

    Letters directly after any non-letter start a new word, as in Python's str.title().
    """
    tokens = F.regexp_extract_all(_col(name), F.lit(r"(\p{L}+|[^\p{L}\s]+)"), 1)
    return F.array_join(F.transform(tokens, lambda t: F.initcap(t)), "")


def commodity_alias(code: Column | str, aliases: tuple[tuple[str, str], ...]) -> Column:
    """Replace a broker cash code by the currency it stands for."""
    out = _col(code)
    expr = None
    for alias, currency in aliases:
        cond = out == F.lit(alias)
        expr = F.when(cond, F.lit(currency)) if expr is None else expr.when(cond, F.lit(currency))
    return out if expr is None else expr.otherwise(out)


def business_date(ts: Column | str, zone: str) -> Column:
    """Calendar day of an instant in `zone`, whatever the session time zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def is_excluded(account: Column | str, config: Config) -> Column:
    """True when the account sits under an excluded prefix, ASCII case ignored."""
    acc = _col(account)
    cond = F.lit(False)
    for prefix in config.excluded_prefixes:
        head = ascii_lower(F.substring(acc, 1, len(prefix)))
        cond = cond | (head == F.lit(prefix.lower()))
    return cond


def classify_asset(account: Column | str, currency: Column | str, config: Config) -> Column:
    """Asset category: account override first, then cash currencies, else the commodity."""
    acc, cur = _col(account), _col(currency)
    expr = None
    for override_account, asset in config.account_overrides:
        cond = acc == F.lit(override_account)
        expr = F.when(cond, F.lit(asset)) if expr is None else expr.when(cond, F.lit(asset))
    cash = cur.isin(*config.cash_currencies)
    expr = F.when(cash, F.lit(config.cash_asset)) if expr is None else expr.when(cash, F.lit(config.cash_asset))
    return expr.otherwise(cur)


def round_half_away(x: Column | str, places: int) -> Column:
    """Round half away from zero (Spark's round), turning a negative zero into zero."""
    r = F.round(_col(x), places)
    return F.when(r == 0, F.abs(r)).otherwise(r)


def format_money(x: Column | str) -> Column:
    """'$' and the amount truncated toward zero with ',' separators: -1234.9 -> '$-1,234'."""
    c = _col(x)
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_string("%,d", c.cast("long"))))


def format_percent(ratio: Column | str, places: int) -> Column:
    """Ratio times 100 rounded half away from zero to `places`, then ' %': 0.1159 -> '11.6 %'."""
    pct = F.round(_col(ratio).cast("double") * 100, places)
    pct = F.when(pct == 0, F.lit(0.0)).otherwise(pct)
    return F.when(pct.isNotNull(), F.format_string(f"%.{places}f %%", pct))


def exact_amount(text: Column | str) -> Column:
    """A JSON number or numeric string as an exact DECIMAL(20,8); null when not numeric."""
    return _col(text).try_cast("decimal(20,8)")


def format_quantity(quantity: Column | str, asset: Column | str, kind: str, config: Config) -> Column:
    """Units as shown in the action table.

    Fractional assets show `config.fractional_display_places` decimals. Otherwise a
    holding ("holding") is truncated toward zero with ',' separators and a trade ("trade")
    is rounded half away from zero without separators.
    """
    q, places = _col(quantity), config.fractional_display_places
    fractional = _col(asset).isin(*config.fractional_assets)
    if kind == "holding":
        other = F.format_string("%,d", q.cast("long"))
        frac = F.round(q, places).cast("string")
    elif kind == "trade":
        other = F.format_string("%d", F.round(q, 0).cast("long"))
        frac = F.format_string(f"%.{places}f", F.round(q.cast("double"), places))
    else:
        raise ValueError(f"unknown quantity kind {kind!r}")
    return F.when(q.isNull(), F.lit(None).cast("string")).when(fractional, frac).otherwise(other)


def tradable_quantity(quantity: Column | str, asset: Column | str, config: Config) -> Column:
    """Quantity rounded to tradable units: `fractional_trade_places` for fractional assets,
    whole units otherwise, half away from zero."""
    fractional = _col(asset).isin(*config.fractional_assets)
    return F.when(fractional, round_half_away(quantity, config.fractional_trade_places)).otherwise(
        round_half_away(quantity, 0)
    )
