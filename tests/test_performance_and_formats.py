"""Returns, buying plans and response formats on made-up rows, against plain calculations."""

import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pytest

from holdwise import queries, schemas
from holdwise.plans import allocation
from holdwise.plans.formats import body_shape, source_format_watch


def test_buying_levels_the_largest_shortfalls(spark):
    def row(book, asset, change, price=2):
        return (book, asset, change, Decimal(price))

    rows = [row(1, "Cash", -50.0), row(1, "A", 60.0), row(1, "B", 40.0), row(1, "C", 5.0, 0), row(1, "D", -9.0)]
    rows += [row(2, "Cash", -500.0), row(2, "A", 60.0), row(2, "B", None), row(3, "Cash", 5.0), row(3, "A", 60.0)]
    rows += [row(4, "A", 60.0), row(5, "Cash", float("-inf")), row(5, "A", 1.0), row(6, "Cash", -8.0), row(6, "A", 8.0), row(6, "B", 8.0)]
    table = spark.createDataFrame(rows, "book_id long, asset string, change_value double, price_base decimal(17,8)")
    found = {(r.book_id, r.asset): (r.buy_value, r.buy_amount) for r in allocation.buy_only_plan(table).collect()}
    assert found == {
        (1, "A"): (35.0, 17.5), (1, "B"): (15.0, 7.5), (1, "C"): (0.0, None),
        (2, "A"): (60.0, 30.0), (6, "A"): (4.0, 2.0), (6, "B"): (4.0, 2.0),
    }


def test_shapes_of_bodies():
    def fields(body):
        return {tuple(reversed(field.split("\n", 1))) for field in body_shape(body)}

    assert fields(' {"a": [1, {"b.c": null}], "a": "x", "": true}\n') == {
        ("$", "object"), ("$.a", "array"), ("$.a", "string"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[].b.c", "null"), ("$.", "boolean"),
    }
    assert fields("9" * 10_000) == {("$", "number")} and fields(json.dumps({"line\nend": 1})) == {("$", "object"), ("$.line\nend", "number")}
    for body in (None, "", "NaN", "[1] 2", "{", "'a'", "[" * 200_000):
        assert fields(body) == {("$", "invalid")}


def test_renamed_fields_show_as_two_paths(spark):
    days = [dt.datetime(2024, 1, n) for n in range(1, 5)]
    bodies = ['{"old": 1}', '{"old": 2}', '{"new": 1}', None]
    rows = [(n, 1, "bank", day, None, body) for n, (day, body) in enumerate(zip(days, bodies, strict=True))]
    found = source_format_watch(spark.createDataFrame([*rows, rows[0]], schemas.PAYLOAD)).collect()
    assert sorted((r.path, r.type, r.n_payloads, r.share, r.first_seen.day, r.last_seen.day) for r in found) == [
        ("$", "invalid", 1, 0.25, 4, 4),
        ("$", "object", 3, 0.75, 1, 3),
        ("$.new", "number", 1, 0.25, 3, 3),
        ("$.old", "number", 2, 0.5, 1, 2),
    ]
