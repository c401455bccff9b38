"""Judge URLs by a list of host and path rules.

A rule `host` + `path` fits its host and all subdomains when the URL's path starts with
`path`; the longest fitting rule decides. Every URL's possible rules (host suffixes times
path prefixes) are canonical text keys. A blocked Bloom filter of the listed keys passes
the few possible hits, and an exact hash join with the list removes the false ones. Only
native functions run, and only URLs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def _filter_word(key: Column, words: int) -> Column:
    """The one 64-bit word of the filter that holds all bits of `key`."""
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _filter_bits(key: Column) -> Column:
    """The bits that `key` sets in its word, from six bits of a second hash each."""
    bits = F.lit(0).cast("long")
    for n in range(BITS_PER_KEY):
        position = F.shiftright(F.xxhash64(key, F.lit("bits")), 6 * n).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return bits


def blocked_bloom_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row holding the filter of column `key` as an array of `words` 64-bit words."""
    filled = keys.groupBy(_filter_word(F.col("key"), words).alias("word")).agg(
        F.bit_or(_filter_bits(F.col("key"))).alias("bits")
    )
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
    return every.join(filled, "word", "left").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))),
            lambda x: x["bits"],
        ).alias("bloom")
    )


def _possible_rules(host: Column, path: Column, longest_host: int, path_lengths: list[int]) -> Column:
    """Keys of all rules that could fit: every host suffix at a dot that is no longer than
    the longest listed host, with every path prefix of a listed length."""
    # of a longer host, the end with one more character, whose first label is cut off or empty
    whole = F.length(host) <= longest_host
    labels = F.split(F.when(whole, host).otherwise(F.right(host, F.lit(longest_host + 1))), r"\.")
    labels = F.when(whole, labels).otherwise(F.slice(labels, 2, F.size(labels)))
    hosts = F.transform(labels, lambda _, n: F.array_join(F.slice(labels, n + 1, F.size(labels)), "."))
    prefixes = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
        lambda prefix: prefix.isNotNull(),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", filter_words: int = 1024) -> DataFrame:
    """The verdict on every page's URL.

    `pages` has page_id and url; other columns are ignored. `rules` has host, path and
    verdict, once per (host, path). Returns one row per page: page_id, host, path, rule
    (host + path of the deciding rule, else null) and verdict (`default` where no rule
    fits). Of equally long rules the one with the longer host decides. A null URL, or one
    without `://`, has an empty host and path, which no rule fits. Repeated rows are kept.

    `filter_words` sizes the Bloom filter: a small one for the list lets more false hits
    reach the exact join, and never changes a verdict.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict")
    # one value per distinct length, so no more than the longest listed path
    path_lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    longest_host = rules.agg(F.max(F.length("host"))).first()[0] or 0
    bloom = blocked_bloom_filter(listed, filter_words)
    judged = ["page_id", "url", "copies"]

    def possibly_listed(key: Column) -> Column:
        bits = _filter_bits(key)
        return F.element_at("bloom", _filter_word(key, filter_words) + 1).bitwiseAND(bits) == bits

    hits = (
        pages.groupBy("page_id", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("bloom", bloom.scalar())
        .withColumn("keys", _possible_rules(url_host(F.col("url")), url_path(F.col("url")), longest_host, path_lengths))
        .select(*judged, F.explode_outer(F.filter("keys", possibly_listed)).alias("key"))
    )
    strongest = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("key"), "host_length", "key", "verdict")))
    return (
        hits.join(listed, "key", "left")
        .groupBy(*judged)
        .agg(strongest.alias("best"))
        .select(
            "page_id",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            F.col("best.key").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1).cast("long"), "copies")),
        )
        .drop("col")
    )
