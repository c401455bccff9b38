"""Group documents whose word shingle sets are nearly the same.

Documents with equal sets form one class, and one document stands for it. Bands of SetSketch
registers bring similar ones into common buckets. In each bucket the others are compared with
its most central member: first by the likelihood of their sketches, then exactly. Buckets
whose members are then still apart are compared exactly, in blocks, after a bound has ruled
out all members that have too much text of their own to be similar to any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from holdwise.llm.components import connected_components
from holdwise.llm.frames import staged, with_text_scores
from holdwise.llm.set_sketch import REGISTERS, estimate_similarity, registers, shingle_set

BAND = 5  # registers in a band: sets of similarity 0.8 share one of 28 with probability 0.99998
BANDS = REGISTERS // BAND
ESTIMATE_SLACK = 0.14  # four standard errors of an estimate
SHINGLES_PER_BLOCK, MEMBERS_PER_BLOCK = 1 << 16, 256  # a longer set is a block of its own
COLUMNS_AT_ONCE = 4_096


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the shingle set, and its sketch."""

    def sketch(texts: Iterable[str | None]) -> list[pa.Array]:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), registers(shingles).tobytes()))
        sizes, fingerprints, sketches = zip(*rows, strict=True) if rows else ((), (), ())
        return [pa.array(sizes, pa.int64()), pa.array(fingerprints, pa.binary()), pa.array(sketches, pa.binary())]

    return with_text_scores(documents.select("doc_id", "text"), sketch, "n_shingles long, fingerprint binary, sketch binary")


def buckets() -> Column:
    """The bucket of every band of registers, in order."""
    bands = (F.substring("sketch", 1 + 2 * BAND * n, 2 * BAND) for n in range(BANDS))
    return F.array(*[F.xxhash64(band, F.lit(n)) for n, band in enumerate(bands)])


def bucket_members(classes: DataFrame) -> DataFrame:
    """The members of all buckets that hold several classes (columns bucket, node, size)."""
    entries = classes.select("node", F.explode(buckets()).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return entries.join(shared, "bucket")


def central_pairs(members: DataFrame) -> DataFrame:
    """Each member with the bucket's most central one, which shares most places with others."""
    central = members.groupBy("node").agg(F.sum("size").alias("company"))
    ranked = members.join(central, "node").select("bucket", "node", F.struct("company", F.negative("node")).alias("rank"))
    leaders = ranked.groupBy("bucket").agg(F.max("rank").alias("rank")).select("bucket", F.negative("rank.col2").alias("leader"))
    return members.join(leaders, "bucket").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))


def similar_pairs(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have a similarity of `percent` or more."""
    least = percent / 100 - ESTIMATE_SLACK

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("a_sketch", "b_sketch")
            )
            sizes = [batch[c].to_numpy() for c in ("a_size", "b_size")]
            yield batch.select(["a", "b"]).filter(pa.array(estimate_similarity(left, right, *sizes) >= least))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["a_set"], batch["b_set"], strict=True):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(table: DataFrame, name: str, **columns: str) -> DataFrame:
        return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{new}") for new, c in columns.items()])

    pairs = pairs.where("a != b").distinct()
    for name in ("a", "b"):
        pairs = pairs.join(side(classes, name, sketch="sketch", size="n_shingles"), name)
    pairs = pairs.mapInArrow(likely, "a long, b long")
    for name in ("a", "b"):
        pairs = pairs.join(side(sets, name, set="shingles"), name)
    return pairs.mapInArrow(exact, "a long, b long")


def remaining_links(members: DataFrame, classes: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links between different components in the same bucket, at least one for any two that
    have any.

    Shingles that no other set in such a bucket has can't be shared. So a set of n shingles,
    s of them not its own, is similar only to sets of at most s * (100 + percent) / percent - n
    shingles. The sets that this leaves in a bucket are compared exactly, block by block.
    """
    placed = members.select("bucket", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = staged(placed.join(apart.select("bucket"), "bucket"), "apart")

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch["node"].to_pylist(), batch["shingles"], strict=True):
                values = np.frombuffer(shingles.as_py(), np.int64)
                columns = [pa.array(np.full(len(values), node)), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "shingle"])

    own = (
        sets.join(placed.select("node").distinct(), "node")
        .select("node", "shingles")
        .mapInArrow(numbers, "node long, shingle long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n"))
        .where("n = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    bounded = classes.join(own, "node", "left").select("node", "n_shingles", common.alias("common"))
    ratio = (100 + percent) / percent
    placed = placed.join(bounded, "node").withColumn("largest", F.col("common") * ratio - F.col("n_shingles") + 1e-6)
    smallest = placed.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    open_ = placed.join(smallest, "bucket").where("largest >= smallest").drop("smallest")
    # a bucket matters only while members of different components are left in it
    apart = open_.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_ = staged(open_.join(apart.select("bucket"), "bucket"), "open")
    # every two blocks of a bucket's members meet in one cell
    weight = F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // MEMBERS_PER_BLOCK))
    running = F.sum(weight).over(Window.partitionBy("bucket").orderBy("node"))
    blocks = open_.withColumn("block", F.floor(running / SHINGLES_PER_BLOCK))
    last = blocks.groupBy("bucket").agg(F.max("block").alias("last"))
    cells = (
        blocks.join(last, "bucket")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .select("bucket", "node", "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )

    def compare(cell: pa.Table) -> pa.Table:
        nodes, components = cell["node"].to_numpy(), cell["component"].to_numpy()
        left, right = linked_sets([np.frombuffer(s.as_py(), np.uint64) for s in cell["shingles"]], percent)
        apart = components[left] < components[right]
        left, right = left[apart], right[apart]
        # one link joins two components for good
        _, first = np.unique(np.stack([components[left], components[right]]), axis=1, return_index=True)
        return pa.table({"a": nodes[left[first]], "b": nodes[right[first]]})

    return cells.join(sets, "node").groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of `sets`, as two arrays of places, with a similarity of `percent` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[column] > 1
    owner, column = owner[common], (np.cumsum(uses > 1) - 1)[column[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
        here = (column >= start) & (column < start + COLUMNS_AT_ONCE)
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[owner[here], column[here] - start] = 1
        shared += holds @ holds.T
    return np.nonzero(100 * shared >= percent * (sizes[:, None] + sizes - shared))


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a shingle set similarity of `percent` or more.

    Reads doc_id and text; other columns are ignored. Returns one row per document: doc_id,
    n_shingles (distinct runs of `words` words), component_id (the smallest doc_id it can
    reach by links, itself included) and kept (whether that is its own). Documents without
    words, null texts included, have no shingles and no links; shorter ones are one shingle
    as a whole. Repeated rows are kept.
    """
    sketched = staged(sketch_documents(documents, words), "sketches")
    classes = staged(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    members = staged(bucket_members(classes), "members")
    compared = staged(members.select(F.col("node").alias("doc_id")).distinct(), "compared")

    def shingles(texts: Iterable[str | None]) -> list[pa.Array]:
        return [pa.array([shingle_set(text, words).tobytes() for text in texts], pa.binary())]

    texts = documents.select("doc_id", "text").join(compared, "doc_id")
    sets = staged(
        with_text_scores(texts, shingles, "shingles binary").withColumnRenamed("doc_id", "node").dropDuplicates(["node"]), "sets"
    )
    links = staged(similar_pairs(central_pairs(members), classes, sets, percent), "similar")
    found = connected_components(links)
    more = staged(remaining_links(members, classes, sets, found, percent), "similar")
    if not more.isEmpty():
        found = connected_components(links.union(more))
    copies = classes.where("copies > 1").select("fingerprint", F.col("node").alias("first"))
    return (
        sketched.join(copies, "fingerprint", "left")
        .withColumn("node", F.coalesce("first", "doc_id"))
        .join(found, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without those that a smaller doc_id stands for.

    Of rows with the same doc_id and text, one stays. Rows without a doc_id are compared like
    all others, by a large number made from their text, so that documents with an id stand for
    them and one of equal rows stays. Different texts under one doc_id stay or go together.
    """
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    rows = documents.select(F.struct("*").alias("document"), F.coalesce("doc_id", made).alias("doc_id"), "text")
    groups = staged(group_near_duplicates(rows, words, percent).select("doc_id", "kept"), "groups")
    # written, so that Spark knows its size and broadcasts it only if it is small
    dropped = staged(groups.where("NOT kept").select("doc_id"), "dropped")
    kept = rows.join(dropped, "doc_id", "left_anti")
    repeated = staged(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").withColumn("digest", F.sha2("text", 256))
        kept = kept.join(repeated, "doc_id", "left_anti").select("document").union(
            once.dropDuplicates(["doc_id", "digest"]).select("document")
        )
    return kept.select("document.*")
