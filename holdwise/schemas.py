"""Declared schemas of every table the engine reads or publishes.

Tables are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

QUANTITY = T.DecimalType(20, 8)
PRICE = T.DecimalType(17, 8)
VALUE = T.DecimalType(38, 16)

BALANCE = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("amount_number", QUANTITY),
        T.StructField("amount_currency", T.StringType()),
    ]
)

PRICE_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_number", PRICE),
        T.StructField("amount_currency", T.StringType()),
    ]
)

TARGET_ALLOCATION = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("portfolio_ref", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LEDGER_LINE = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLES = {
    "balance": BALANCE,
    "price": PRICE_TABLE,
    "target_allocation": TARGET_ALLOCATION,
    "payload": PAYLOAD,
    "ledger_line": LEDGER_LINE,
}

# Columns of the three published tables, in order.
VALUED_BALANCE_COLUMNS = [
    "book_id", "date", "account", "amount_number", "amount_currency", "price_base",
    "value_number", "value_currency", "asset", "price_date", "is_base",
]
REBALANCE_COLUMNS = [
    "book_id", "asset", "date", "price_base", "value", "target", "rank", "total",
    "target_value", "actual", "change", "change_value", "change_amount",
]
INGESTED_BALANCE_COLUMNS = [
    "payload_id", "position", "book_id", "source", "date", "account", "amount_number",
    "amount_currency",
]
