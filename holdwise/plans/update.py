"""Keep the published tables of a lasting store current, book by book."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schemas
from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.plans import allocation, valuation
from holdwise.operators.sequence import dense_sequence
from holdwise.plans.ingest import new_entries
from holdwise.sources.book_store import BASE_LEVEL, BY_BOOK, BookStore, Snapshot, book_bucket
from holdwise.sources.payloads import balances_of, parse_responses, report_of


def open_store(spark: SparkSession, root: str, config: Config = DEFAULT_CONFIG) -> BookStore:
    return BookStore(spark, root, config.book_buckets)


def touched_buckets(books: DataFrame, config: Config) -> list[int]:
    """The buckets of some books: at most `book_buckets` small integers."""
    return [row[0] for row in books.select(book_bucket(config.book_buckets)).distinct().collect()]


def publish_books(
    store: BookStore,
    before: Snapshot,
    version: str,
    added: DataFrame,
    price: DataFrame,
    targets: DataFrame,
    config: Config = DEFAULT_CONFIG,
    level: int = 0,
    books: DataFrame | None = None,
) -> Snapshot:
    """Add entries to the store and publish the books that they touch, or those in `books`, and
    no others.

    `before` is the store as it was. Reads only the buckets of those books. Returns the new
    snapshot, which is current from then on.
    """
    part = f"{version}-{level}"
    # entries are written where they were read: dealing them would move all of them once more
    now, _ = store.write(replace(before, version=version), "balance", added, part, dealt=True)
    new = store.rows(now, "balance", [part]).drop("part")
    now, _ = store.write(now, "books", (new if books is None else books).select("book_id").distinct(), part)
    books = store.rows(now, "books", [part]).select("book_id")
    buckets = touched_buckets(books, config) if before.parts else None
    entries = store.rows(now, "balance", before.parts, buckets).drop("part").join(books, "book_id", "left_semi").unionByName(new)

    written = {}
    now, written["valued_balance"] = store.write(
        now, "valued_balance", valuation.valued_balance(entries, price, config, store.dealing()), part, dealt=True
    )
    now, written["latest_balance"] = store.write(now, "latest_balance", valuation.latest_balance(entries, price, config), part)
    latest = store.rows(now, "latest_balance", [part]).drop("part")
    rebalanced = allocation.rebalance(allocation.asset_rollup(latest, config), targets)
    now, written["rebalance"] = store.write(now, "rebalance", rebalanced, part)

    counts = dict(written)
    if before.parts:
        for name in BY_BOOK:
            replaced = store.current(before, name, buckets).join(books, "book_id", "left_semi").count()
            counts[name] += before.counts[name] - replaced
    max_id = max(before.max_id, new.agg(F.max("id")).first()[0] or 0)
    now = store.merged(replace(now, parts=(*before.parts, part), counts=counts, max_id=max_id))
    store.commit(now)
    return now


def start_store(
    spark: SparkSession,
    balance: DataFrame,
    price: DataFrame,
    targets: DataFrame,
    root: str,
    version: str,
    config: Config = DEFAULT_CONFIG,
) -> None:
    """A store that holds `balance`, with the tables of all its books published."""
    entries = balance.select(*schemas.BALANCE.fieldNames(), F.lit(None).cast("long").alias("payload_id"))
    publish_books(open_store(spark, root, config), Snapshot(), version, entries, price, targets, config, BASE_LEVEL)


def _size_and_total(valued: DataFrame, latest: DataFrame, when: str, config: Config) -> DataFrame:
    """Each book's rows in valued_balance and its total."""
    sizes = valued.groupBy("book_id").agg(F.count(F.lit(1)).alias(f"n_valued_{when}"))
    totals = allocation.total_value(allocation.asset_rollup(latest, config))
    return sizes.join(totals.select("book_id", F.col("total").alias(f"total_{when}")), "book_id", "left")


def update_store(
    spark: SparkSession,
    payload: DataFrame,
    price: DataFrame,
    targets: DataFrame,
    root: str,
    version: str,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Append the balances of responses that the store doesn't hold yet, and republish the
    books that they touch and no others.

    Returns one row per such book: its new entries, their earliest date, and its valued rows
    and total before and after. Without new entries the store stays as it is.
    """
    store = open_store(spark, root, config)
    before = store.snapshot(version)
    parse_responses(payload, config).write.mode("overwrite").parquet(f"{root}/responses/v={version}")
    responses = spark.read.parquet(f"{root}/responses/v={version}")
    report_of(responses).write.mode("overwrite").parquet(f"{root}/report/v={version}")
    ingested = balances_of(responses)
    landed = touched_buckets(ingested, config)
    held = store.rows(before, "balance", before.parts, landed).where("payload_id IS NOT NULL").select("payload_id").distinct()
    added = new_entries(before.max_id, ingested.join(held, "payload_id", "left_anti"), "payload_id")
    added.write.mode("overwrite").parquet(f"{root}/added/v={version}")
    added = spark.read.schema(added.schema).parquet(f"{root}/added/v={version}")

    changes = added.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_new_entries"), F.min("date").alias("first_new_date")
    )
    after = before if added.isEmpty() else publish_books(store, before, version, added, price, targets, config)
    books, buckets = added.select("book_id").distinct(), touched_buckets(added, config)
    sizes = [
        _size_and_total(
            *[store.current(snapshot, name, buckets).join(books, "book_id", "left_semi") for name in ("valued_balance", "latest_balance")],
            when,
            config,
        )
        for when, snapshot in (("before", before), ("after", after))
    ]
    return changes.join(sizes[0], "book_id", "left").join(sizes[1], "book_id", "left").select(
        "book_id",
        "n_new_entries",
        "first_new_date",
        F.coalesce("n_valued_before", F.lit(0)).alias("n_valued_before"),
        F.coalesce("n_valued_after", F.lit(0)).alias("n_valued_after"),
        "total_before",
        "total_after",
    )


PRICE_CHANGES = (
    "book_id long, n_changed long, first_changed_date date, total_before decimal(38,16), total_after decimal(38,16)"
)


def new_quotes(price: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows for the price table: the quotes that it lacks, once each, with ids after its own
    in the order of theirs."""
    same = ["date", "currency", "amount_currency", "amount_number"]
    missing = quotes.groupBy(*same).agg(F.min("id").alias("id")).join(price.select(*same).distinct(), same, "left_anti")
    max_id = price.agg(F.max("id")).first()[0] or 0
    numbered = dense_sequence(missing.withColumn("_block", F.shiftright("id", 12)), [], [["_block"]], ["id"], "_n")
    return numbered.withColumn("id", F.col("_n") + max_id).select(*schemas.PRICE_TABLE.fieldNames())


def update_prices(
    spark: SparkSession,
    quotes: DataFrame,
    price: DataFrame,
    targets: DataFrame,
    root: str,
    version: str,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Add the quotes that the store's price table lacks, and republish the books of which they
    change a valuation, and no others. `price` is the table that the store was started with.

    Changed rows are found from the published ones and the days whose quotes changed, so only
    changed books are valued again. Returns one row per changed book: its changed valued rows,
    the earliest of their dates, and its total before and after.
    """
    store = open_store(spark, root, config)
    before = store.snapshot(version)
    known = store.spark.read.schema(schemas.PRICE_TABLE).parquet(before.prices) if before.prices else price
    added = new_quotes(known, quotes)
    if added.isEmpty():
        return spark.createDataFrame([], PRICE_CHANGES)
    # a new table under a new name, which the snapshot makes the current one
    prices = f"{root}/price/v={version}"
    known.unionByName(added).write.mode("overwrite").parquet(prices)
    before = replace(before, prices=prices)
    prices = spark.read.schema(schemas.PRICE_TABLE).parquet(prices)

    rows = valuation.revalued(store.current(before, "valued_balance"), known, prices)
    changes = rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_changed"), F.min("date").alias("first_changed_date"))
    changes.write.mode("overwrite").parquet(f"{root}/price_changes/v={version}")
    changes = spark.read.schema(changes.schema).parquet(f"{root}/price_changes/v={version}")

    nothing = store.rows(before, "balance", []).drop("part")
    after = publish_books(store, before, version, nothing, prices, targets, config, books=changes)
    buckets = touched_buckets(changes, config)
    totals = [
        allocation.total_value(
            allocation.asset_rollup(store.current(snapshot, "latest_balance", buckets).join(changes, "book_id", "left_semi"), config)
        ).select("book_id", F.col("total").alias(f"total_{when}"))
        for when, snapshot in (("before", before), ("after", after))
    ]
    return changes.join(totals[0], "book_id", "left").join(totals[1], "book_id", "left")
