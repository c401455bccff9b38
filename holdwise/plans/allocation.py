"""From latest holdings to the rebalancing table (third published table) and trades.

Exclusions apply to allocation only: excluded accounts still appear in the valued
history and the latest holdings. The total is taken over every held asset, targeted or
not, before targets are joined, so an untargeted holding dilutes every actual weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.functions.scalar import is_excluded, tradable_quantity


def exclude_accounts(latest: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Flag latest holdings kept out of allocation by an excluded account prefix."""
    return latest.select(
        "book_id", "account", "asset", "value_number", is_excluded("account", config).alias("excluded")
    )


def asset_rollup(latest: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Value per book and asset over non-excluded latest holdings.

    The unit price kept for an asset comes from one representative row: a row whose
    commodity is the asset itself, else one held in the base currency, else any; ties go
    to the smallest account name. Cash mixes currencies and an overridden account may
    hold cash, so without this preference a trade could come out in the wrong unit.
    """
    kept = latest.where(~is_excluded("account", config))
    preference = (
        F.when(F.col("amount_currency") == F.col("asset"), 0)
        .when(F.col("amount_currency") == F.lit(config.base_currency), 1)
        .otherwise(2)
    )
    return kept.groupBy("book_id", "asset").agg(
        F.max("date").alias("date"),
        F.sum("value_number").alias("value"),
        F.count(F.lit(1)).alias("n_accounts"),
        F.min(F.struct(preference.alias("p"), F.col("account"), F.col("price_base"))).alias("_rep"),
    ).select("book_id", "asset", "date", "value", "n_accounts", F.col("_rep.price_base").alias("price_base"))


def total_value(rollup: DataFrame) -> DataFrame:
    """Allocatable total of each book over all its held assets."""
    return rollup.groupBy("book_id").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_assets"))


def attach_total(rollup: DataFrame) -> DataFrame:
    """Add each book's total over all its held assets to every asset row."""
    return rollup.join(total_value(rollup).select("book_id", "total"), "book_id")


def join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep rows whose (book_id, asset) has a target, adding target and rank; assets
    compare as exact text, and targets nobody holds give no row."""
    return df.join(targets.select("book_id", "asset", "target", "rank"), ["book_id", "asset"])


def rebalance(rollup: DataFrame, targets: DataFrame) -> DataFrame:
    """Drift from target and the value and units to trade, per book and targeted held asset.

    The total is attached before targets are joined, so untargeted holdings count in it.
    Ratios are doubles; a zero divisor gives null rather than an error or infinity.
    """
    joined = join_targets(attach_total(rollup), targets)
    total = F.col("total").cast("double")
    value = F.col("value").cast("double")
    target_value = F.col("target") * total
    actual = F.try_divide(value, total)
    change_value = target_value - value
    return joined.select(
        "book_id",
        "asset",
        "date",
        "price_base",
        "value",
        "target",
        "rank",
        "total",
        target_value.alias("target_value"),
        actual.alias("actual"),
        (F.col("target") - actual).alias("change"),
        change_value.alias("change_value"),
        F.try_divide(change_value, F.col("price_base").cast("double")).alias("change_amount"),
    )


def trade_action(rebalanced: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Buy or sell instruction per rebalancing row; cash gets none.

    Zero or unknown drift is a Sell, so every non-cash row carries a side.
    """
    is_cash = F.col("asset") == F.lit(config.cash_asset)
    side = F.when(is_cash, F.lit(None).cast("string")).when(F.col("change") > 0, "Buy").otherwise("Sell")
    quantity = F.when(is_cash, F.lit(None).cast("double")).otherwise(F.abs("change_amount"))
    return rebalanced.select("book_id", "asset", side.alias("side"), quantity.alias("quantity"))


def trade_value(rebalanced: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Absolute base-currency cost of each non-cash trade once rounded to tradable units."""
    rounded = tradable_quantity("change_amount", "asset", config)
    return rebalanced.where(F.col("asset") != F.lit(config.cash_asset)).select(
        "book_id",
        "asset",
        rounded.alias("rounded_quantity"),
        F.abs(rounded * F.col("price_base").cast("double")).alias("trade_value"),
    )


def buy_only_plan(rebalanced: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """How to spend each book's spare cash on assets below target, without selling any.

    Money goes to the largest shortfalls until all that still get some are level, which keeps
    the largest remaining shortfall as small as can be. With k assets bought, what each of them
    still lacks is (the k largest shortfalls - cash) / k; the right k is where that is greatest.
    A window holds the targeted assets of one book.
    """
    wanted = F.col("change_value")
    finite = F.abs(wanted) < float("inf")
    cash = rebalanced.where((F.col("asset") == config.cash_asset) & finite & (wanted < 0)).select("book_id", (-wanted).alias("cash"))
    short = rebalanced.where((F.col("asset") != config.cash_asset) & finite & (wanted > 0)).join(cash, "book_id")
    largest_first = Window.partitionBy("book_id").orderBy(F.desc("change_value"), "asset")
    so_far = F.sum("change_value").over(largest_first.rowsBetween(Window.unboundedPreceding, 0))
    left = (so_far - F.col("cash")) / F.row_number().over(largest_first)
    level = F.greatest(F.lit(0.0), F.max("_left").over(Window.partitionBy("book_id")))
    buy = F.greatest(F.lit(0.0), wanted - F.col("_level"))
    return (
        short.withColumn("_left", left)
        .withColumn("_level", level)
        .select(
            "book_id",
            "asset",
            wanted.alias("shortfall"),
            buy.alias("buy_value"),
            F.try_divide(buy, F.col("price_base").cast("double")).alias("buy_amount"),
        )
    )
