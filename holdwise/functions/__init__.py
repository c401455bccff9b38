"""Column expressions: names, amounts, dates and display formats."""

from holdwise.functions.scalar import (
    account_path,
    ascii_lower,
    business_date,
    classify_asset,
    commodity_alias,
    exact_amount,
    format_money,
    format_percent,
    format_quantity,
    is_excluded,
    pascal_case,
    round_half_away,
    tradable_quantity,
)

__all__ = [
    "account_path",
    "ascii_lower",
    "business_date",
    "classify_asset",
    "commodity_alias",
    "exact_amount",
    "format_money",
    "format_percent",
    "format_quantity",
    "is_excluded",
    "pascal_case",
    "round_half_away",
    "tradable_quantity",
]
