"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish
time is the number of words its source has served up to and including it, divided by the
source's target. Serving all queues in order of finish time and stopping at the total
budget gives each source its target, to within a document.

Only native functions run here. Running sums are taken in hash blocks with offsets, and
finish times are uniform by construction, so fixed slices of them hold equal shares of the
words: no source, however large, is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.frames import staged

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """`sizes` (source, source_size; one row per source) with each source's `target`.

    Sources by code point, null last, weigh `weights` in turn and share `share` times all
    words. No target exceeds `max_repeats` times its source; the excess goes to the others
    by weight. With sources in order of cap / weight, the first row whose level (what is
    left per unit of weight) stays within its own cap sets the level for all later ones.
    """
    everywhere = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * float(max_repeats)
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    capped_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
        .withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - capped_before) / weight_left)
        .withColumn("level", F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level")))
        .withColumn("level", F.min("level").over(everywhere)["level"])
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _place(seed: int) -> Column:
    """Where a document stands in the shuffled queue of its source."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def _queue() -> list[Column]:
    """The source as two columns that are never null."""
    return [F.coalesce("source", F.lit("")).alias("queue"), F.col("source").isNull().alias("unnamed")]


def serve_queues(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 11,
    blocks: int = 4096,
) -> DataFrame:
    """Every document's queue and place, size, source_size, target, and copies: how often it
    is served. A queue that reaches its end starts again, up to `max_repeats` times."""
    place = _place(seed)
    columns = ["doc_id", "source", *_queue(), word_count(F.col("text")).alias("size"), place.alias("place")]
    sized = staged(documents.select(*columns, F.pmod(place, F.lit(blocks)).alias("block")), "mix-sizes")
    block_sizes = sized.groupBy("queue", "unnamed", "source", "block").agg(F.sum("size").alias("block_size"))
    source_sizes = block_sizes.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    targets = source_targets(source_sizes, weights, share, max_repeats).select(*_queue(), "source_size", "target")
    earlier = Window.partitionBy("queue", "unnamed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        block_sizes.withColumn("served_before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
        .drop("source", "block_size")
        .join(targets, ["queue", "unnamed"])
    )
    within = Window.partitionBy("queue", "unnamed", "block").orderBy("place", "doc_id")
    served = F.col("served_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    queued = staged(
        sized.join(offsets, ["queue", "unnamed", "block"])
        .withColumn("finish", F.try_divide(served, "target"))
        .drop("source", "served_before"),
        "mix-finish",
    )
    turns = F.array(
        *[F.col("finish") + F.try_divide(F.col("source_size") * n, F.col("target")) for n in range(max_repeats)]
    )
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last_slice, last_finish = _truncate(queued.select("size", F.explode(turns).alias("finish")), budget, blocks)
    in_time = F.filter(turns, lambda turn: _in_time(turn, last_slice, last_finish, blocks))
    return queued.withColumn("copies", F.size(in_time))


def mix_sources(documents: DataFrame, **rules) -> DataFrame:
    """How much of every document the mix takes; `rules` are those of `serve_queues`.

    Reads doc_id, text and source; other columns are ignored. Returns one row per document:
    doc_id, size (words), source_size, target (its source's) and taken (words the mix takes:
    size times its copies). Documents are taken whole. Reruns agree. A null text has size 0,
    a null source is a source of its own, equal rows are separate documents, and an empty
    table gives an empty result.
    """
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return serve_queues(documents, **rules).select("doc_id", "size", "source_size", "target", taken)


def mix_documents(documents: DataFrame, seed: int = 11, blocks: int = 4096, max_repeats: int = 2, **rules) -> DataFrame:
    """The documents that the mix takes, with all their columns, each as often as it is taken.

    A queue is served from its start, so each round of it ends at one place, and these few
    places tell for every document how often it is taken: texts aren't shuffled. Documents
    without words are left out.
    """
    served = serve_queues(documents, seed=seed, blocks=blocks, max_repeats=max_repeats, **rules)
    at = F.struct("block", "place", "doc_id")
    ends = [F.max(F.when(F.col("copies") > n, at)).alias(f"end{n}") for n in range(max_repeats)]
    # a row per source; written, so that Spark knows its size and broadcasts it only if it is small
    ends = staged(served.where("size > 0").groupBy("queue", "unnamed").agg(*ends), "mix-ends")
    place = _place(seed)
    row = documents.where(F.col("text").rlike(WORD)).select(
        F.struct("*").alias("document"), *_queue(), F.struct(F.pmod(place, F.lit(blocks)), place, "doc_id").alias("at")
    )
    copies = sum((F.coalesce(F.col("at") <= F.col(f"end{n}"), F.lit(False)).cast("int") for n in range(max_repeats)), F.lit(0))
    return (
        row.join(ends, ["queue", "unnamed"])
        .select("document", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("document.*")
    )


def _slice_of(finish: Column, blocks: int) -> Column:
    """The fixed-width slice of virtual time that holds `finish`; very late ones share one."""
    return F.floor(F.least(finish, F.lit(4.0)) * blocks)


def _in_time(finish: Column, last_slice: int, last_finish: float, blocks: int) -> Column:
    at = _slice_of(finish, blocks)
    return F.coalesce((at < last_slice) | ((at == last_slice) & (finish <= last_finish)), F.lit(False))


def _truncate(turns: DataFrame, budget: float, blocks: int) -> tuple[int, float]:
    """Where serving stops: the slice in which the running total passes `budget`, and the
    last finish time inside it that the budget still covers (-1 if none)."""
    turns = turns.where("size > 0 AND finish IS NOT NULL").withColumn("slice", _slice_of(F.col("finish"), blocks))
    before = F.coalesce(
        F.sum("words").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    edge = (
        turns.groupBy("slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", before)
        .where(F.col("before") <= budget)
        .orderBy(F.desc("slice"))
        .first()
    )
    if edge is None:
        return 0, -1.0
    running = F.sum("size").over(Window.partitionBy("slice").orderBy("finish"))
    covered = (
        turns.where(F.col("slice") == edge["slice"])
        .withColumn("running", running + edge["before"])
        .where(F.col("running") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return edge["slice"], -1.0 if covered is None else covered
