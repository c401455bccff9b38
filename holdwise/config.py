"""Valuation parameters.

Every rule the valuation applies is a field here, so a deployment can change its base
currency, cash currencies, overrides and exclusions without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Currency every holding is converted to.
    base_currency: str = "AUD"
    # Commodities reported together as the asset "Cash".
    cash_currencies: tuple[str, ...] = ("AUD", "USD")
    cash_asset: str = "Cash"
    # Accounts whose balance counts as a given asset whatever their commodity.
    account_overrides: tuple[tuple[str, str], ...] = (("Assets:Vanguard:Super", "VDHG"),)
    # Account prefixes kept out of allocation (compared ignoring ASCII case).
    excluded_prefixes: tuple[str, ...] = ("Liabilities:StateCustodians:",)
    # Broker cash codes and the currency each one stands for.
    code_aliases: tuple[tuple[str, str], ...] = (("CASH", "AUD"), ("US CASH", "USD"))
    # Assets traded in fractions: places shown in reports, places of the traded quantity.
    fractional_assets: tuple[str, ...] = ("BTC",)
    fractional_display_places: int = 4
    fractional_trade_places: int = 5
    # Home time zone of the institutions; a capture's business day is its date there.
    timezone: str = "Australia/Brisbane"
    # Rows of value history shown per book.
    history_limit: int = 1000
    # Account prefix given to balances of each ingest source.
    account_prefixes: tuple[tuple[str, str], ...] = field(
        default=(
            ("bank", "Assets:Up:"),
            ("broker_holdings", "Assets:SelfWealth:"),
            ("card", "Liabilities:Bankwest:"),
            ("linked", "Assets:UBank:"),
        )
    )
    # Width in days of the date buckets that spread range joins over many tasks.
    range_bucket_days: int = 16
    # Most rows of the daily price table sent to every executor. Of a larger table, only the
    # busiest commodities are sent, and holdings in the others are shuffled.
    broadcast_max_rows: int = 2_000_000
    # Consecutive entry ids per block when a running value over an account is split up.
    id_block_width: int = 1 << 16
    # Hash buckets of book_id used to partition streaming stores, so a micro-batch reads
    # back only the buckets of the books it touched.
    book_buckets: int = 64

    def prefix(self, source: str) -> str:
        return dict(self.account_prefixes)[source]


DEFAULT_CONFIG = Config()
