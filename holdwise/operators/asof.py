"""As-of building blocks.

Spark has no public as-of join. Every as-of lookup here is built from three pieces that
each scale out:

* `latest_by`: one row per key holding the row with the greatest ordering, computed as
  a partial (map-side) aggregate, so a hot key is reduced before it is shuffled;
* `coverage_days`: turns the newest row of each (key, day) into the run of days it stays
  current, so a lookup "newest on or before day d" becomes an equi-join on (key, d);
* `range_join`: joins intervals to points by key and containment through date buckets,
  so one key with many points is spread over many (key, bucket) tasks rather than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per `keys`: the `values` of the row with the greatest `order`.

    `order` must be unique within a key (for example an entry id), so the choice is exact.
    """
    packed = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        *[F.col(v) for v in values],
    )
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(
        *keys, *[F.col(f"_latest.{v}").alias(v) for v in values]
    )


def coverage_days(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    order: Sequence[str],
    values: Sequence[str],
    until: Column,
    day_col: str = "day",
) -> DataFrame:
    """One row per key and calendar day from the key's first date through `until`.

    Each day carries the `values` of the row with the greatest (`date_col`, `order`) dated
    on or before it. Rows are first reduced to the newest per (key, date); the window that
    finds the next date then holds at most one row per calendar day of a key.
    """
    daily = latest_by(df, [*keys, date_col], order, values)
    nxt = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    last_day = F.coalesce(F.date_sub(nxt, 1), until)
    return (
        daily.withColumn("_last_day", last_day)
        .where(F.col(date_col) <= F.col("_last_day"))
        .select(
            *keys,
            F.col(date_col),
            *values,
            F.explode(F.sequence(F.col(date_col), F.col("_last_day"))).alias(day_col),
        )
    )


def in_buckets(intervals: DataFrame, start: str, end: str, widths: Sequence[int]) -> DataFrame:
    """Copy each interval into the date buckets that it overlaps, of one of the `widths`.

    A longer interval goes into wider buckets, each 8 times as wide as the last, so it has
    few copies however long it is, and most points of its buckets lie in it.
    """
    length = F.datediff(end, start)
    width = F.coalesce(*[F.when(length <= 2 * w, F.lit(w)) for w in widths[:-1]], F.lit(widths[-1]))
    first, last = [F.floor(F.unix_date(day) / F.col("_width")) for day in (F.col(start), F.date_sub(F.col(end), 1))]
    return intervals.where(F.col(start) < F.col(end)).withColumn("_width", width).withColumn("_bucket", F.explode(F.sequence(first, last)))


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    point: str,
    bucket_days: int,
) -> DataFrame:
    """Pairs of an interval and a point with equal `keys` and start <= point < end.

    `end` is exclusive and must not be null. Intervals are copied into date buckets of
    `bucket_days` or more, and points fall in exactly one of each width, so the equi-join on
    (keys, width, bucket) spreads a key with many points over many tasks while emitting only
    true pairs.
    """
    widths = [bucket_days * 8**n for n in range(4)]
    iv = in_buckets(intervals, start, end, widths)
    pt = points.withColumn("_width", F.explode(F.array(*map(F.lit, widths)))).withColumn(
        "_bucket", F.floor(F.unix_date(point) / F.col("_width"))
    )
    joined = iv.join(pt, [*keys, "_width", "_bucket"])
    return joined.where((F.col(point) >= F.col(start)) & (F.col(point) < F.col(end))).drop("_width", "_bucket")
