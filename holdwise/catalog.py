"""Read-only SQL over the base tables and the published tables.

Dashboards and analysts query the same tables the jobs produce: `register_views` names
them as temporary views and `run_sql` runs one query with named parameters
(`:book_id` style), for example

    register_views(spark, "/data/holdings", published_root)
    run_sql(spark, "SELECT * FROM rebalance WHERE book_id = :book", {"book": 7})

Only queries are accepted (statements starting with SELECT, WITH, VALUES, TABLE or FROM
and containing no data-changing keyword); Spark runs commands as soon as they are
submitted, so the check happens before the text reaches the session.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdwise.sources.published import read_published
from holdwise.sources.tables import read_table

BASE_TABLES = ("balance", "price", "target_allocation", "payload", "ledger_line")
PUBLISHED_TABLES = ("valued_balance", "latest_balance", "rebalance", "table_counts")

_QUERY_START = re.compile(r"^\s*(SELECT|WITH|VALUES|TABLE|FROM)\b", re.IGNORECASE)
_CHANGES_DATA = re.compile(
    r"\b(INSERT|UPDATE|DELETE|MERGE|CREATE|DROP|ALTER|TRUNCATE|REFRESH|CACHE|SET|ADD|LOAD)\b", re.IGNORECASE
)
_STRING = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`")
_COMMENT = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)


def register_views(
    spark: SparkSession, data_dir: str | None = None, published_root: str | None = None
) -> list[str]:
    """Register the base tables of `data_dir` and the current published tables under
    `published_root` as temporary views; returns the view names."""
    names = []
    if data_dir:
        for name in BASE_TABLES:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            names.append(name)
    if published_root:
        for name in PUBLISHED_TABLES:
            read_published(spark, published_root, name).createOrReplaceTempView(name)
            names.append(name)
    return names


def is_query(sql: str) -> bool:
    """True for a single read-only query."""
    bare = _STRING.sub("''", _COMMENT.sub(" ", sql)).strip().rstrip(";")
    return bool(_QUERY_START.match(bare)) and ";" not in bare and not _CHANGES_DATA.search(bare)


def run_sql(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run one read-only query over the registered views."""
    if not is_query(sql):
        raise ValueError("only read-only queries are accepted")
    return spark.sql(sql, args=dict(args or {}))
