"""Dashboard reports over the published tables: headline total, drift chart, action
table and value history, plus review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.functions.scalar import format_money, format_percent, format_quantity


def report_total(rebalanced: DataFrame) -> DataFrame:
    """Headline figure per book: the allocatable total as a dollar string."""
    return rebalanced.select("book_id", "total").distinct().select(
        "book_id", format_money("total").alias("total_text")
    )


def report_drift(rebalanced: DataFrame) -> DataFrame:
    """Drift chart rows, most underweight first, with a flag and a one-place label."""
    w = Window.partitionBy("book_id").orderBy(F.col("change").desc_nulls_last(), F.col("asset"))
    return rebalanced.select(
        "book_id",
        "asset",
        "change",
        F.row_number().over(w).cast("int").alias("position"),
        F.coalesce(F.col("change") > 0, F.lit(False)).alias("underweight"),
        format_percent("change", 1).alias("label"),
    )


def report_actions(rebalanced: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rebalancing table: six display strings per targeted holding, largest drift first."""
    units = F.round(F.try_divide(F.col("value"), F.col("price_base")), 6)
    amount = format_quantity(units, "asset", "holding", config)
    qty_text = format_quantity(F.abs(F.col("change_amount")), "asset", "trade", config)
    side = F.when(F.col("change") > 0, "Buy").otherwise("Sell")
    action = F.when(F.col("asset") == F.lit(config.cash_asset), F.lit("")).when(
        qty_text.isNotNull(), F.concat_ws(" ", side, qty_text, F.col("asset"))
    )
    w = Window.partitionBy("book_id").orderBy(F.abs("change").desc_nulls_last(), F.col("asset"))
    return rebalanced.select(
        "book_id",
        "asset",
        amount.alias("amount"),
        format_percent("target", 0).alias("target_text"),
        F.concat(format_percent("actual", 1), F.lit(" ("), format_money("value"), F.lit(")")).alias("actual_text"),
        F.concat(format_percent("change", 1), F.lit(" ("), format_money("change_value"), F.lit(")")).alias(
            "change_text"
        ),
        action.alias("action"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def report_history(history: DataFrame, limit: int) -> DataFrame:
    """Newest `limit` asset history rows of each book.

    A rank-limit over a window plans as a per-partition group limit before the shuffle,
    so a book with a long history sends only its newest rows to the final window.
    """
    w = Window.partitionBy("book_id").orderBy(F.col("date").desc(), F.col("rank").asc(), F.col("asset"))
    return (
        history.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= limit)
        .select("book_id", "date", "asset", "value", "rank", "position")
    )


def drift_top_books(rebalanced: DataFrame, n: int = 100) -> DataFrame:
    """The `n` book-asset pairs furthest from target (a top-k report)."""
    order = [F.abs("change").desc(), F.col("book_id").asc(), F.col("asset").asc()]
    top = rebalanced.where(F.col("change").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "book_id",
        "asset",
        "change",
        "change_value",
    )
