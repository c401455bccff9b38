"""From sparse balance snapshots and price quotes to valued holdings.

Pipeline per book (everything is keyed by book_id; prices are shared by all books):

    balance -> date_spine, account_first_seen -> account_date_grid
    balance -> forward_fill (newest entry on or before each grid date)
    price   -> price_to_base (one-hop conversion) -> fx_daily (quote in force per day)
    forward_fill + fx_daily -> valued_balance (first published table)
    balance + fx_daily -> latest_balance (second published table)

A balance is a level, not a movement: the newest entry wins and nothing is summed.
"Newest" means the greatest (date, id), so a late, back-dated entry never hides an entry
with a later date, and a same-day correction (higher id) replaces the earlier entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise import schemas
from holdwise.config import DEFAULT_CONFIG, Config
from holdwise.functions.scalar import classify_asset as classify_asset_expr
from holdwise.operators.asof import coverage_days, latest_by, range_join


def date_spine(balance: DataFrame) -> DataFrame:
    """Valuation dates: every (book_id, date) with a balance entry."""
    return balance.select("book_id", "date").distinct()


def account_first_seen(balance: DataFrame) -> DataFrame:
    """First balance date of each account of each book."""
    return balance.groupBy("book_id", "account").agg(F.min("date").alias("first_balance_date"))


def book_last_date(spine: DataFrame) -> DataFrame:
    return spine.groupBy("book_id").agg(F.max("date").alias("last_date"))


def _past_last_balance(balance: DataFrame) -> Column:
    """The day after the newest balance date of the whole table: an exclusive end no
    valuation date reaches, so open-ended intervals need no per-book lookup."""
    return F.date_add(balance.select(F.max("date")).scalar(), 1)


def account_date_grid(balance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every account paired with every valuation date of its book from its first balance on."""
    spine = date_spine(balance)
    intervals = account_first_seen(balance).select(
        "book_id",
        "account",
        F.col("first_balance_date").alias("_start"),
        _past_last_balance(balance).alias("_end"),
    )
    pairs = range_join(intervals, spine, ["book_id"], "_start", "_end", "date", config.range_bucket_days)
    return pairs.select("book_id", "date", "account")


def daily_balance(balance: DataFrame) -> DataFrame:
    """The entry kept for each account and day: the one with the highest id."""
    return latest_by(
        balance, ["book_id", "account", "date"], ["id"], ["id", "amount_number", "amount_currency"]
    ).withColumnRenamed("id", "entry_id")


def carried_forward(entries: DataFrame, spine: DataFrame, day: str = "date", dealt: dict[str, Column] | None = None) -> DataFrame:
    """What each account held on every valuation date of its book from its first entry on: the
    newest (date, id) among its entries that took effect by then.

    `day` names when an entry takes effect, which must be a valuation date of its book. Each
    account gets the list of its book's dates once, so only entries and these lists are
    moved, not the far more rows that come of them. Accounts are dealt in order of their books,
    so a book's accounts lie together, but a busy book is spread over several tasks.

    Columns `dealt`, made from book_id, come before the book in that order.
    """
    dates = spine.groupBy("book_id").agg(F.sort_array(F.collect_list("date")).alias("_dates"))
    lists = entries.select("book_id", "account").distinct().join(dates, "book_id")
    entry = ["date", "id", "amount_number", "amount_currency"]
    rows = entries.select("book_id", "account", *dict.fromkeys([day, *entry])).unionByName(lists, allowMissingColumns=True)
    key = [*(dealt or {}), "book_id", "account"]
    account = Window.partitionBy(*key).orderBy(day)
    whole = account.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = rows.withColumns(dealt or {}).repartitionByRange(*key).select(
        "book_id",
        "account",
        F.col(day).alias("_day"),
        F.max(F.struct(*entry)).over(account).alias("_held"),
        F.lead(day).over(account).alias("_next"),
        F.first("_dates", ignorenulls=True).over(whole).alias("_dates"),
    ).where("_day IS NOT NULL AND NOT (_day <=> _next)")
    start = F.array_position("_dates", F.col("_day"))
    end = F.coalesce(F.array_position("_dates", F.col("_next")), F.size("_dates") + 1)
    return held.select(
        "book_id",
        F.explode(F.slice("_dates", start.cast("int"), (end - start).cast("int"))).alias("date"),
        "account",
        "_held.amount_number",
        "_held.amount_currency",
        F.col("_held.id").alias("entry_id"),
    )


def forward_fill(balance: DataFrame, dealt: dict[str, Column] | None = None) -> DataFrame:
    """Each account's newest entry carried to every valuation date of its book."""
    return carried_forward(balance, date_spine(balance), dealt=dealt)


def _last_price_date(price: DataFrame) -> Column:
    return price.select(F.max("date")).scalar()


def price_to_base(price: DataFrame) -> DataFrame:
    """Each quote converted one hop at the rate of its quote currency valid on the quote's date.

    The rate of quote q is the newest (date, id) quote of q's quote currency dated on or
    before q's date. Without a rate the quote passes through unchanged. A rate quoted in
    yet another currency is not converted further.
    """
    until = _last_price_date(price)
    quote_currencies = price.select(F.col("amount_currency").alias("currency")).distinct()
    rates = price.join(quote_currencies, "currency", "left_semi")
    rate_days = coverage_days(
        rates.select(
            "currency",
            "date",
            F.col("id").alias("rate_id"),
            F.col("amount_number").alias("rate_number"),
            F.col("amount_currency").alias("rate_currency"),
        ),
        ["currency"],
        "date",
        ["rate_id"],
        ["rate_id", "rate_number", "rate_currency"],
        until,
    ).select(F.col("currency").alias("_rate_of"), "day", "rate_id", "rate_number", "rate_currency")
    q = price.join(
        rate_days,
        (price["amount_currency"] == rate_days["_rate_of"]) & (price["date"] == rate_days["day"]),
        "left",
    )
    converted = F.round(F.col("amount_number") * F.col("rate_number"), 8).cast(schemas.PRICE)
    has_rate = F.col("rate_id").isNotNull()
    return q.select(
        "id",
        "date",
        "currency",
        F.when(has_rate, converted).otherwise(F.col("amount_number")).alias("price_base"),
        F.when(has_rate, F.col("rate_currency")).otherwise(F.col("amount_currency")).alias("value_currency"),
        "rate_id",
    )


def fx_daily(price: DataFrame, until: Column | None = None) -> DataFrame:
    """Converted quote in force for each commodity on each day from its first quote
    through `until`, by default the last quote date of the table: (currency, date, price_id,
    price_base, value_currency, price_date)."""
    converted = price_to_base(price).select(
        "currency", "date", F.col("id").alias("price_id"), "price_base", "value_currency"
    )
    return coverage_days(
        converted,
        ["currency"],
        "date",
        ["price_id"],
        ["price_id", "price_base", "value_currency"],
        _last_price_date(price) if until is None else until,
    ).select(
        "currency",
        F.col("day").alias("date"),
        "price_id",
        "price_base",
        "value_currency",
        F.col("date").alias("price_date"),
    )


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The days on which the price of a commodity differs between two price tables, of which
    `after` has all quotes of `before`: one row per commodity, with its list of `days`."""

    def quotes(price: DataFrame, name: str) -> DataFrame:
        known = F.coalesce("price_base", F.lit(1).cast(schemas.PRICE)), F.coalesce("value_currency", "currency"), "price_date"
        return fx_daily(price, _last_price_date(after)).select("currency", "date", F.struct(*known).alias(name))

    both = quotes(after, "_new").join(quotes(before, "_old"), ["currency", "date"], "left")
    return both.where("NOT (_new <=> _old)").groupBy("currency").agg(F.collect_list("date").alias("days"))


def revalued(valued: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of a valued history that change when the price table `before` becomes `after`.

    The balances stay, so a row changes exactly if the quote in force for it does. The days
    of these changes go to every executor, at four bytes each, and no valued row is moved.
    """
    changed = F.broadcast(changed_days(before, after).withColumnRenamed("currency", "amount_currency"))
    day = F.least("date", _last_price_date(after))
    return valued.withColumn("_day", day).join(changed, "amount_currency").where("array_contains(days, _day)").drop("days", "_day")


def quoted_span(price: DataFrame) -> tuple[int, int]:
    """Commodities quoted, and calendar days from the first quote to the last. Their product
    bounds the rows of the daily price table."""
    stats = price.agg(
        F.count_distinct("currency").alias("n"),
        F.coalesce(F.datediff(F.max("date"), F.min("date")) + 1, F.lit(0)).alias("days"),
    ).first()
    return int(stats["n"]), int(stats["days"])


def busiest_commodities(rows: DataFrame, n: int) -> list[str]:
    """The `n` commodities that most rows are held in."""
    counts = rows.where("amount_currency IS NOT NULL").groupBy("amount_currency").count()
    return [r["amount_currency"] for r in counts.orderBy(F.desc("count"), "amount_currency").limit(n).collect()] if n else []


def price_asof(
    rows: DataFrame,
    price: DataFrame,
    config: Config = DEFAULT_CONFIG,
    entries: DataFrame | None = None,
    dealt: dict[str, Column] | None = None,
) -> DataFrame:
    """Attach to each (book_id, date, account, amount_currency) row the newest converted
    quote of its commodity dated on or before the row's date, with no staleness limit.

    Quotes are looked up in the daily table; dates past the last quote date use that
    date's entry, which is the newest quote there is. The daily table has at most one row
    per commodity and calendar day of the quote range; when that bound, taken from one
    aggregate over the quotes, fits `config.broadcast_max_rows`, the table is broadcast
    and the holdings are never shuffled for the lookup.

    A larger table is divided. Most holdings are in a few commodities, which a shuffle would
    send to a few tasks, so the busiest ones that fit the same bound are broadcast, and only
    holdings in the others are shuffled. `entries`, by default `rows`, is what commodities are
    counted in: pass the balances when `rows` is a large table computed from them. If rows are
    `dealt` by some columns, those that were shuffled are dealt by them again.
    """
    fx = fx_daily(price).withColumnRenamed("currency", "_fx_currency").withColumnRenamed("date", "_fx_date")
    keyed = rows.withColumn("_lookup_date", F.least(F.col("date"), _last_price_date(price)))

    def look_up(held: DataFrame, quotes: DataFrame) -> DataFrame:
        same = (held["amount_currency"] == quotes["_fx_currency"]) & (held["_lookup_date"] == quotes["_fx_date"])
        return held.join(quotes, same, "left").drop("_fx_currency", "_fx_date", "_lookup_date")

    commodities, days = quoted_span(price)
    if commodities * days <= config.broadcast_max_rows:
        return look_up(keyed, F.broadcast(fx))
    busy = busiest_commodities(rows if entries is None else entries, config.broadcast_max_rows // days)
    if not busy:
        return look_up(keyed, fx)
    is_busy = F.coalesce(F.col("amount_currency").isin(busy), F.lit(False))
    in_busy = look_up(keyed.where(is_busy), F.broadcast(fx.where(F.col("_fx_currency").isin(busy))))
    others = look_up(keyed.where(~is_busy), fx.where(~F.col("_fx_currency").isin(busy)))
    return in_busy.unionByName(others.hint("rebalance", *dealt.values()) if dealt else others)


def value_rows(
    rows: DataFrame,
    price: DataFrame,
    config: Config,
    entries: DataFrame | None = None,
    dealt: dict[str, Column] | None = None,
) -> DataFrame:
    """Price rows of book_id, date, account, amount_number and amount_currency, computed from
    the balance `entries`."""
    quoted = price_asof(rows, price, config, entries, dealt)
    price_base = F.coalesce(F.col("price_base"), F.lit(1).cast(schemas.PRICE))
    value_currency = F.coalesce(F.col("value_currency"), F.col("amount_currency"))
    return quoted.select(
        "book_id",
        "date",
        "account",
        "amount_number",
        "amount_currency",
        price_base.alias("price_base"),
        (F.col("amount_number") * price_base).cast(schemas.VALUE).alias("value_number"),
        value_currency.alias("value_currency"),
        classify_asset_expr("account", "amount_currency", config).alias("asset"),
        "price_date",
        (value_currency == F.lit(config.base_currency)).alias("is_base"),
    )


def classify_asset(balance: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Asset category of each distinct (account, commodity)."""
    return (
        balance.select("account", "amount_currency")
        .distinct()
        .withColumn("asset", classify_asset_expr("account", "amount_currency", config))
    )


def valued_balance(
    balance: DataFrame, price: DataFrame, config: Config = DEFAULT_CONFIG, dealt: dict[str, Column] | None = None
) -> DataFrame:
    """Every account on every valuation date of its book, valued in the base currency.

    Unpriced commodities count at 1 per unit in their own currency (is_base false). Rows come
    dealt by the columns `dealt`, if given (see `carried_forward`).
    """
    return value_rows(forward_fill(balance, dealt), price, config, balance, dealt)


def latest_balance(balance: DataFrame, price: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each account's newest valued row.

    Balances carry forward, so that row is always on the book's last valuation date and
    holds the account's newest (date, id) entry; it is computed from those two facts
    directly instead of from the whole grid.
    """
    newest = latest_by(balance, ["book_id", "account"], ["date", "id"], ["amount_number", "amount_currency"])
    rows = newest.join(book_last_date(date_spine(balance)), "book_id").select(
        "book_id", F.col("last_date").alias("date"), "account", "amount_number", "amount_currency"
    )
    return value_rows(rows, price, config, balance)
