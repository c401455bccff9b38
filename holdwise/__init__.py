"""holdwise: value and rebalance investment holdings for many investors at once on Spark.

Balances are sparse snapshots per account; the engine fills the gaps between them with
as-of joins, converts holdings to a base currency, and derives three published tables
(valued history, latest holdings, rebalancing trades) plus reports, ledger and ingest jobs.
"""

from holdwise.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
__version__ = "0.1.0"
