"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the base tables as `<name>.parquet`. Jobs that write (builds, loads,
ingests, streams) keep their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schemas
from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.functions.scalar import business_date as business_date_expr
from holdwise.plans import allocation, build, checks, formats, ingest, reports, update, valuation
from holdwise.session import job_dir, new_run_id
from holdwise.sources.published import read_published
from holdwise.sources.tables import read_inputs, read_payload, read_table, stream_source
from holdwise.streaming import ledger as ledger_stream
from holdwise.streaming import refresh as refresh_stream


def _balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "balance")


def _price(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price")


# Valuation -------------------------------------------------------------------------------


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.date_spine(_balance(spark, data_dir))


def account_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.account_first_seen(_balance(spark, data_dir))


def account_date_grid(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return valuation.account_date_grid(_balance(spark, data_dir), config)


def forward_fill(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return valuation.forward_fill(_balance(spark, data_dir))


def price_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.price_to_base(_price(spark, data_dir))


def fx_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.fx_daily(_price(spark, data_dir)).select(
        "currency", "date", "price_base", "value_currency", "price_date"
    )


def price_asof(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    balance = _balance(spark, data_dir)
    filled = valuation.forward_fill(balance)
    return valuation.price_asof(filled, _price(spark, data_dir), config, balance).select(
        "book_id", "date", "account", "price_id", "price_date", "price_base", "value_currency"
    )


def classify_asset(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return valuation.classify_asset(_balance(spark, data_dir), config)


def valued_balance(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return valuation.valued_balance(_balance(spark, data_dir), _price(spark, data_dir), config)


def latest_balance(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return valuation.latest_balance(_balance(spark, data_dir), _price(spark, data_dir), config)


# Allocation ------------------------------------------------------------------------------


def _latest(spark: SparkSession, data_dir: str, config: Config) -> DataFrame:
    return valuation.latest_balance(_balance(spark, data_dir), _price(spark, data_dir), config)


def exclude_accounts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return allocation.exclude_accounts(_latest(spark, data_dir, config), config)


def asset_rollup(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return allocation.asset_rollup(_latest(spark, data_dir, config), config)


def total_value(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return allocation.total_value(allocation.asset_rollup(_latest(spark, data_dir, config), config))


def rebalance_from(balance: DataFrame, price: DataFrame, targets: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    latest = valuation.latest_balance(balance, price, config)
    return allocation.rebalance(allocation.asset_rollup(latest, config), targets)


def rebalance(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    return rebalance_from(inputs.balance, inputs.price, inputs.targets, config)


def trade_action(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return allocation.trade_action(rebalance(spark, data_dir, config), config)


def trade_value(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return allocation.trade_value(rebalance(spark, data_dir, config), config)


AS_OF_DEFAULT = dt.date(2023, 6, 30)


def buy_only_plan(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return allocation.buy_only_plan(rebalance(spark, data_dir, config), config)


def holdings_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DEFAULT, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rebalancing as it stood on `as_of`, from entries and quotes dated by then."""
    inputs = read_inputs(spark, data_dir)
    cutoff = F.lit(as_of)
    return rebalance_from(
        inputs.balance.where(F.col("date") <= cutoff),
        inputs.price.where(F.col("date") <= cutoff),
        inputs.targets,
        config,
    )


# History ---------------------------------------------------------------------------------


def _valued(spark: SparkSession, data_dir: str, config: Config) -> DataFrame:
    return valuation.valued_balance(_balance(spark, data_dir), _price(spark, data_dir), config)


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_allocation")


# Reports ---------------------------------------------------------------------------------


def report_total(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return reports.report_total(rebalance(spark, data_dir, config))


def report_drift(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return reports.report_drift(rebalance(spark, data_dir, config))


def report_actions(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return reports.report_actions(rebalance(spark, data_dir, config), config)


def drift_top_books(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return reports.drift_top_books(rebalance(spark, data_dir, config))


def table_counts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Publish the three derived tables and return their row counts, taken while writing them."""
    build_derived_tables(spark, data_dir, config)
    return read_published(spark, job_dir(spark, "published", data_dir), "table_counts")


# Review and data quality -----------------------------------------------------------------


def target_gaps(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.target_gaps(asset_rollup(spark, data_dir, config), _targets(spark, data_dir))


def net_trades_by_asset(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.net_trades_by_asset(rebalance(spark, data_dir, config), config)


def cross_book_exposure(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.cross_book_exposure(asset_rollup(spark, data_dir, config))


def approx_allocation_quantiles(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.approx_allocation_quantiles(rebalance(spark, data_dir, config))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.approx_distinct_accounts(_balance(spark, data_dir))


def book_summary(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.book_summary(
        _balance(spark, data_dir), _targets(spark, data_dir), total_value(spark, data_dir, config)
    )


def currency_exposure(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.currency_exposure(_latest(spark, data_dir, config), config)


def same_day_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.same_day_corrections(_balance(spark, data_dir))


def backdated_entries(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.backdated_entries(_balance(spark, data_dir), config)


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_entries(_balance(spark, data_dir))


def stale_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.stale_accounts(_balance(spark, data_dir))


def unvalued_holdings(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.unvalued_holdings(_latest(spark, data_dir, config))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.price_coverage(_price(spark, data_dir))


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.load_targets(_targets(spark, data_dir))


def target_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.target_weight_check(_targets(spark, data_dir))


# Ledger ----------------------------------------------------------------------------------


# Build -----------------------------------------------------------------------------------


def build_derived_tables(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Publish the three derived tables under the job folder; returns rebalance."""
    inputs = read_inputs(spark, data_dir)
    root = job_dir(spark, "published", data_dir)
    return build.build_derived_tables(
        spark, inputs.balance, inputs.price, inputs.targets, root, new_run_id(), config
    )


# Ingest ----------------------------------------------------------------------------------


def _payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payload(spark, data_dir)


def business_date(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return (
        _payload(spark, data_dir)
        .select("payload_id", "captured_at")
        .dropDuplicates(["payload_id"])
        .withColumn("date", business_date_expr("captured_at", config.timezone))
    )


def ingest_bank_accounts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return ingest.source_balances(_payload(spark, data_dir), "bank", config=config)


def ingest_card_summary(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return ingest.source_balances(_payload(spark, data_dir), "card", config=config)


def ingest_linked_accounts(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return ingest.source_balances(_payload(spark, data_dir), "linked", config=config)


def ingest_payloads(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Whole ingest job; report, quarantine and the lasting balance store are kept in the job folder."""
    return ingest.ingest(spark, _payload(spark, data_dir), job_dir(spark, "ingest", data_dir), new_run_id(), config)


def scheduled_update(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Scheduled run: ingest the responses, add the entries that no earlier run added, also to
    the ledger, rebuild and publish the derived tables; returns the new rebalancing table."""
    run = new_run_id()
    base = job_dir(spark, "scheduled", data_dir)
    inputs = read_inputs(spark, data_dir)
    ingested = ingest.ingest(spark, _payload(spark, data_dir), f"{base}/ingest", run, config)
    entries = ingest.add_entries(spark, inputs.balance, ingested, base, run)
    return build.build_derived_tables(
        spark, inputs.balance.unionByName(entries), inputs.price, inputs.targets, f"{base}/published", run, config
    )


def incremental_update(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Start a store from the balance table, then add the captured responses to it and
    republish the books that they touch; returns what changed in each."""
    inputs = read_inputs(spark, data_dir)
    root = f"{job_dir(spark, 'incremental', data_dir)}/run={new_run_id()}"
    update.start_store(spark, inputs.balance, inputs.price, inputs.targets, root, new_run_id(), config)
    return update.update_store(
        spark, _payload(spark, data_dir), inputs.price, inputs.targets, root, new_run_id(), config
    )


def source_format_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    return formats.source_format_watch(_payload(spark, data_dir))


# Streaming -------------------------------------------------------------------------------


def _stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{job_dir(spark, job, data_dir)}/run={new_run_id()}"


def stream_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger lines through the continuous ledger load; returns the balance rows."""
    root = _stream_root(spark, "stream_ledger", data_dir)
    ledger_stream.run_ledger_stream(spark, stream_source(data_dir, "ledger_line"), root, file_glob="*")
    return ledger_stream.loaded_balances(spark, root)


def stream_refresh(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Stream balance entries through the continuous refresh; returns the published rebalance."""
    root = _stream_root(spark, "stream_refresh", data_dir)
    refresh_stream.run_refresh_stream(
        spark, stream_source(data_dir, "balance"), root, _price(spark, data_dir), _targets(spark, data_dir), config, file_glob="*"
    )
    return refresh_stream.published_table(spark, root, "rebalance")


def price_staleness(spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return checks.price_staleness(_latest(spark, data_dir, config))
