"""Ingest jobs: captured responses to balance entries, the ingest report, and the
scheduled run that appends new balances and rebuilds the published tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.operators.sequence import dense_sequence
from holdwise.plans.ledger import append_to_ledger
from holdwise.sources.payloads import balances_of, parse_responses, report_of

PER_SOURCE_COLUMNS = ["payload_id", "position", "book_id", "date", "account", "amount_number", "amount_currency"]


def source_balances(payload: DataFrame, *sources: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Balances given by the successful responses of some sources."""
    responses = parse_responses(payload.where(F.col("source").isin(*sources)), config)
    return balances_of(responses).select(*PER_SOURCE_COLUMNS)


def stored_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """What a table holds that every run adds a part to; None before the first run."""
    try:
        return spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def not_stored(ingested: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The balances of responses of which `stored` has none."""
    return ingested if stored is None else ingested.join(stored.select("payload_id").distinct(), "payload_id", "left_anti")


def ingest(
    spark: SparkSession, payload: DataFrame, out: str, run: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Whole ingest job over landed responses (redelivered copies count once).

    Every run adds its own part to the tables under `out`: `responses` (every decoded
    response, the lineage cut), `report` (outcome per response) and `quarantine` (failed
    responses with their reason and body). `balance_store` lasts across runs and gets only the
    balances of responses that it doesn't hold yet. Returns the balances of all responses.
    """
    parse_responses(payload, config).write.parquet(f"{out}/responses/run={run}")
    responses = spark.read.parquet(f"{out}/responses/run={run}")
    report_of(responses).write.parquet(f"{out}/report/run={run}")
    failed = responses.where(F.col("status") == "failed").select("payload_id", "reason")
    bodies = (
        payload.join(failed.select("payload_id"), "payload_id", "left_semi")
        .select("payload_id", "source", "body")
        .dropDuplicates(["payload_id"])
    )
    bodies.join(failed, "payload_id").write.parquet(f"{out}/quarantine/run={run}")
    balances = balances_of(responses)
    not_stored(balances, stored_rows(spark, f"{out}/balance_store")).write.parquet(f"{out}/balance_store/run={run}")
    return balances


def new_entries(max_id: int, ingested: DataFrame, *kept: str) -> DataFrame:
    """Ingested rows as balance entries, with ids after `max_id`, and the columns `kept`.

    New ids follow (payload_id, position). They are numbered from row counts per payload,
    then per 4,096 and per 16,777,216 payload ids, so no task sorts all new rows or blocks.
    """
    numbered = dense_sequence(
        ingested.withColumn("_range", F.shiftright("payload_id", 24)).withColumn("_block", F.shiftright("payload_id", 12)),
        [],
        [["_range"], ["_block"], ["payload_id"]],
        ["position"],
        name="_n",
    )
    return numbered.select(
        "book_id",
        (F.col("_n") + max_id).alias("id"),
        "date",
        "account",
        "amount_number",
        "amount_currency",
        *kept,
    )


def add_entries(spark: SparkSession, balance: DataFrame, ingested: DataFrame, out: str, run: str) -> DataFrame:
    """Give the ingested rows that no earlier run added entry ids, append them to the ledger under
    `<out>/ledger`, and keep them under `<out>/entries`; returns the entries of all runs.

    The entries are kept last. A run that fails before that is repeated whole, which can
    write its ledger lines twice; repeated lines change no valuation.
    """
    earlier = stored_rows(spark, f"{out}/entries")
    ids = [table.agg(F.max("id")).first()[0] or 0 for table in (balance, earlier) if table is not None]
    new_entries(max(ids), not_stored(ingested, earlier), "payload_id").write.parquet(f"{out}/numbered/run={run}")
    added = spark.read.parquet(f"{out}/numbered/run={run}")
    append_to_ledger(added, f"{out}/ledger", run, by_book=False)
    added.write.parquet(f"{out}/entries/run={run}")
    return spark.read.parquet(f"{out}/entries").select(*balance.columns)
