"""Review and data-quality queries: what the valuation keeps, carries, leaves out or
cannot convert, and cross-book summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.operators.asof import latest_by
from holdwise.operators.sequence import count_overtaken, prefix_max_before
from holdwise.plans.valuation import date_spine, price_to_base


def target_gaps(rollup: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets a book does not hold, and holdings it has no target for."""
    held = rollup.select("book_id", "asset", "value")
    wanted = targets.select("book_id", "asset", "target")
    unheld = wanted.join(held, ["book_id", "asset"], "left_anti").select(
        "book_id", "asset", F.lit("unheld_target").alias("gap"), "target", F.lit(None).cast("decimal(38,16)").alias("value")
    )
    untargeted = held.join(wanted, ["book_id", "asset"], "left_anti").select(
        "book_id", "asset", F.lit("untargeted_holding").alias("gap"), F.lit(None).cast("double").alias("target"), "value"
    )
    return unheld.unionByName(untargeted)


def net_trades_by_asset(rebalanced: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """All books' instructions netted per asset and side."""
    trades = rebalanced.where(F.col("asset") != F.lit(config.cash_asset)).select(
        "asset",
        F.when(F.col("change") > 0, "Buy").otherwise("Sell").alias("side"),
        F.abs("change_amount").alias("quantity"),
        F.abs("change_value").alias("abs_change_value"),
    )
    return trades.groupBy("asset", "side").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("abs_change_value").alias("total_change_value"),
    )


def cross_book_exposure(rollup: DataFrame) -> DataFrame:
    """Exposure to each asset across all books at their latest valuation."""
    return rollup.groupBy("asset").agg(
        F.count(F.when(F.col("value") != 0, True)).alias("n_books"),
        F.sum("value").alias("total_value"),
        F.max("value").alias("max_value"),
    )


def approx_allocation_quantiles(rebalanced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of actual weights per asset.

    percentile_approx keeps a bounded sketch per asset and merges partial sketches, so
    an asset held by every book costs no more than one held by a few.
    """
    q = F.percentile_approx("actual", [0.1, 0.5, 0.9], accuracy)
    return (
        rebalanced.where(F.col("actual").isNotNull())
        .groupBy("asset")
        .agg(F.count(F.lit(1)).alias("n_books"), q.alias("_q"))
        .select("asset", "n_books", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_distinct_accounts(balance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (book, account) pairs per institution, the second part of
    the account path, with exact entry counts. HyperLogLog sketches merge map-side."""
    institution = F.try_element_at(F.split("account", ":"), F.lit(2))
    return (
        balance.select(institution.alias("institution"), F.xxhash64("book_id", "account").alias("_pair"))
        .groupBy("institution")
        .agg(F.approx_count_distinct("_pair", rsd).alias("n_accounts"), F.count(F.lit(1)).alias("n_entries"))
    )


def book_summary(balance: DataFrame, targets: DataFrame, totals: DataFrame) -> DataFrame:
    """One line per book: ledger size, active range, targets and allocatable total."""
    per_account = balance.groupBy("book_id", "account").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1")
    )
    entries = per_account.groupBy("book_id").agg(
        F.sum("n").alias("n_entries"),
        F.count(F.lit(1)).alias("n_accounts"),
        F.min("d0").alias("first_date"),
        F.max("d1").alias("last_date"),
    )
    dates = date_spine(balance).groupBy("book_id").agg(F.count(F.lit(1)).alias("n_dates"))
    target_stats = targets.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_targets"), F.sum("target").alias("target_sum")
    )
    return (
        entries.join(dates, "book_id")
        .join(target_stats, "book_id", "left")
        .join(totals.select("book_id", "total"), "book_id", "left")
        .select(
            "book_id",
            F.col("n_entries").cast("long").alias("n_entries"),
            "n_accounts",
            "n_dates",
            "first_date",
            "last_date",
            F.coalesce("n_targets", F.lit(0)).cast("long").alias("n_targets"),
            "target_sum",
            "total",
        )
    )


def currency_exposure(latest: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Latest value of each book split by the currency it is valued in."""
    return latest.groupBy("book_id", "value_currency").agg(
        F.sum("value_number").alias("value"),
        F.count(F.lit(1)).alias("n_accounts"),
    ).withColumn("is_base", F.col("value_currency") == F.lit(config.base_currency))


def same_day_corrections(balance: DataFrame) -> DataFrame:
    """Account-days with several entries, and the entry the valuation keeps."""
    return (
        balance.groupBy("book_id", "account", "date")
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.max("id").alias("kept_id"),
            F.max_by("amount_number", "id").alias("kept_amount"),
            F.min("amount_number").alias("min_amount"),
            F.max("amount_number").alias("max_amount"),
            F.count_distinct("amount_number", "amount_currency").alias("n_distinct_amounts"),
        )
        .where(F.col("n_entries") >= 2)
    )


def backdated_entries(balance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Entries that reached the ledger after a later-dated entry of the same account.

    The greatest earlier-id date is a running max in id order, computed blockwise so a
    busy account is spread over id blocks. Overtaken entries are then counted by spans of
    days, so the work follows the number of entries, not that of pairs.
    """
    entries = balance.select("book_id", "id", "account", "date")
    keys = ["book_id", "account"]
    late = prefix_max_before(entries, keys, "id", "date", config.id_block_width, "newest_prior_date").where(
        F.col("newest_prior_date") > F.col("date")
    )
    columns = [*entries.columns, "newest_prior_date"]
    return count_overtaken(late.select(*columns), entries, keys, "id", "date", "newest_prior_date").select(*columns, "n_overtaken")


def duplicate_entries(balance: DataFrame) -> DataFrame:
    """Entries appended more than once with identical content."""
    keys = ["book_id", "date", "account", "amount_number", "amount_currency"]
    return (
        balance.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("n_copies") >= 2)
    )


def stale_accounts(balance: DataFrame) -> DataFrame:
    """Accounts whose value is carried forward because they stopped reporting."""
    newest = balance.groupBy("book_id", "account").agg(
        F.max(F.struct("date", "id", "amount_number", "amount_currency")).alias("_n")
    )
    book_last = balance.groupBy("book_id").agg(F.max("date").alias("book_last_date"))
    return (
        newest.join(book_last, "book_id")
        .where(F.col("_n.date") < F.col("book_last_date"))
        .select(
            "book_id",
            "account",
            F.col("_n.date").alias("last_date"),
            "book_last_date",
            F.datediff("book_last_date", "_n.date").alias("days_stale"),
            F.col("_n.amount_number").alias("carried_amount"),
            F.col("_n.amount_currency").alias("carried_currency"),
        )
    )


def unvalued_holdings(latest: DataFrame) -> DataFrame:
    """Latest holdings not valued in the base currency, and why."""
    return latest.where(~F.col("is_base")).select(
        "book_id",
        "account",
        "amount_currency",
        "value_currency",
        "value_number",
        F.when(F.col("price_date").isNull(), "no_price").otherwise("not_base").alias("reason"),
    )


def price_coverage(price: DataFrame) -> DataFrame:
    """How far each commodity's quotes reach and whether they convert to the base."""
    per_day = price.groupBy("currency", "date").agg(F.count(F.lit(1)).alias("n"))
    coverage = per_day.groupBy("currency").agg(
        F.sum("n").cast("long").alias("n_quotes"),
        F.count(F.lit(1)).alias("n_quote_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    newest = latest_by(price_to_base(price), ["currency"], ["date", "id"], ["value_currency"])
    return coverage.join(newest, "currency").select(
        "currency",
        "n_quotes",
        "n_quote_days",
        "first_date",
        "last_date",
        (F.col("n_quotes") - F.col("n_quote_days")).alias("n_same_day_extra"),
        F.col("value_currency").alias("latest_value_currency"),
    )


def load_targets(targets: DataFrame) -> DataFrame:
    """Target weights with per-book counts; fails if a (book, asset) pair repeats."""
    per_book = Window.partitionBy("book_id")
    repeats = F.count(F.lit(1)).over(Window.partitionBy("book_id", "asset"))
    failure = F.raise_error(F.lit("target_allocation repeats a (book_id, asset) pair")).cast("boolean")
    # as a filter, the check also runs when no column of the result is used
    return targets.withColumn("repeats", repeats).where(F.when(F.col("repeats") > 1, failure).otherwise(True)).select(
        "book_id",
        "asset",
        "target",
        F.col("rank").cast("int").alias("rank"),
        F.count(F.lit(1)).over(per_book).alias("n_assets"),
        F.sum("target").over(per_book).alias("target_sum"),
    )


def price_staleness(latest: DataFrame) -> DataFrame:
    """Age of the quote behind each latest holding: days between the valuation date and
    the quote's date. Quotes carry forward without limit, so an old quote silently values
    a holding; this lists every latest holding that has a quote."""
    return latest.where(F.col("price_date").isNotNull()).select(
        "book_id",
        "account",
        "amount_currency",
        "date",
        "price_date",
        F.datediff("date", "price_date").alias("days_since_quote"),
        "value_number",
    )


def target_weight_check(targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Books whose target weights do not sum to 1, with the factor that makes them do so."""
    total = F.col("target_sum")
    finite = total.isNotNull() & ~F.isnan(total) & (F.abs(total) != float("inf"))
    return (
        targets.groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("n_assets"),
            F.count_if(F.col("target").isNull()).alias("n_null"),
            F.sum("target").alias("target_sum"),
        )
        .where(~finite | (F.abs(total - 1) > tolerance))
        .withColumn("factor", F.when(finite & (F.abs(total) > tolerance), F.try_divide(F.lit(1.0), total)))
    )
