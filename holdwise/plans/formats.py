"""Watch the shape of institution responses, so that a changed format is noticed."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHAPE = "source string, payload_id long, captured_at timestamp, shape array<string>"
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
MARK = "\n"  # between type and path; a type never holds it
INVALID = f"invalid{MARK}$"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _number(_: str) -> float:
    return 0.0  # only the type counts, and some numbers are too long to convert


def body_shape(body: str | None) -> list[str]:
    """The type and path of every value of a body, once each and in order."""
    try:
        whole = json.loads(body or "", parse_constant=_refuse, parse_int=_number, parse_float=_number, object_pairs_hook=_Members)
    except (ValueError, RecursionError):
        return [INVALID]
    found, waiting = set(), [("$", whole)]
    while waiting:
        path, value = waiting.pop()
        found.add(("object" if isinstance(value, _Members) else TYPES[type(value)]) + MARK + path)
        if isinstance(value, _Members):
            waiting += [(f"{path}.{name}", member) for name, member in value.pairs]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", element) for element in value]
    return sorted(found)


class _Members:
    """An object with all its members, repeated names too."""

    def __init__(self, pairs: list[tuple[str, object]]):
        self.pairs = pairs


def source_format_watch(payload: DataFrame) -> DataFrame:
    """Every field that each source ever sent, with its type, how many responses had it, and
    when it was first and last seen.

    A response becomes the list of its paths and types, because Spark has no function that
    walks JSON of unknown shape. Most responses of a source share one list, so they are counted
    by list first, and only distinct lists are taken apart. Bodies nested so deeply that
    Python's parser gives up count as invalid.
    """

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([body_shape(body.as_py()) for body in batch["body"]], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["source"], batch["payload_id"], batch["captured_at"], found], names=["source", "payload_id", "captured_at", "shape"])

    responses = payload.select("source", "payload_id", "captured_at", "body").mapInArrow(shapes, SHAPE)
    once = responses.groupBy("payload_id", "source").agg(F.min("captured_at").alias("captured_at"), F.min("shape").alias("shape"))
    alike = once.groupBy("source", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen")
    )
    fields = alike.select("*", F.explode("shape").alias("field")).groupBy("source", "field").agg(
        F.sum("n").alias("n_payloads"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    # every response has exactly one type at the path `$`
    is_whole = F.substring_index("field", MARK, -1) == "$"
    every = fields.where(is_whole).groupBy("source").agg(F.sum("n_payloads").alias("every"))
    return fields.join(every, "source").select(
        "source",
        F.expr(f"substring(field, locate('{MARK}', field) + 1)").alias("path"),
        F.substring_index("field", MARK, 1).alias("type"),
        "n_payloads",
        (F.col("n_payloads") / F.col("every")).alias("share"),
        "first_seen",
        "last_seen",
    )
