"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLE_NAMES = ("balance", "price", "target_allocation", "payload", "ledger_line")

#: Column names and types of each query, in order, one line per query.
COLUMNS = dict(line.split(": ", 1) for line in (Path(__file__).parent / "query_columns.txt").read_text().splitlines())

EXACT = decimal.Context(prec=40)


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return v.normalize(EXACT)  # equal numbers compare equal whatever their trailing zeros
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck_rows, places: int = 6, show: int = 5) -> str:
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in duckdb: {only_b}"
    )


def compare(spark_df, con, sql: str, places: int = 6) -> str:
    cols = spark_df.columns
    srows = [tuple(r) for r in spark_df.collect()]
    drel = con.sql(sql)
    dcols = drel.columns
    missing = [c for c in cols if c not in dcols]
    if missing:
        return f"reference SQL lacks columns {missing}"
    drows = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    return diff(srows, drows, places)


def columns_of(spark_df) -> str:
    """Names and types as `COLUMNS` states them."""
    return ", ".join(f"{name} {kind}" for name, kind in spark_df.dtypes)
