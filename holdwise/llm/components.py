"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.frames import staged


def _relink(links: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours to the smallest node around each node: its greater neighbours if
    `upward`, else itself and its smaller ones. This keeps components as they are."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(back) if upward else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = around.join(least, "a")
    if upward:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach (columns node, component).

    `links` has a and b. Alternating the two ways of relinking turns every component into a
    star around its smallest node, in a number of rounds that grows with the logarithm of
    its longest path.
    """
    state = None
    links = staged(links.select("a", "b").where("a != b").distinct(), "links")
    while True:
        links = staged(_relink(_relink(links, upward=True), upward=False), "links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = seen
