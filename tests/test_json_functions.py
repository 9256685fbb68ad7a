"""Variant helpers: one-object parsing, key text of numbers, member states."""

import pytest
from pyspark.sql import functions as F

from ratelake.functions.json import get, key_state, number_text, with_parsed_object


@pytest.mark.parametrize(
    "line, ok",
    [
        ('{"a": 1}', True),
        ('  {"a": [1, {"b": "x"}]}  ', True),
        ('{"a": 1} junk', False),
        ('{"a": 1}{"b": 2}', False),
        ('{"a": 1},{"b": 2}', False),
        ('{"a": 1', False),
        ("[1, 2]", False),
        ('"text"', False),
        ("", False),
    ],
)
def test_one_object(spark, line, ok):
    df = with_parsed_object(spark.createDataFrame([(line,)], "line string"), "line", "v")
    assert (df.first().v is not None) == ok


def test_number_key_text(spark):
    literals = ["5", "5.0", "5.00", "1e3", "12345678.5", "71.0001234560", "492089", "62.0004808658", "-3", "0.5"]
    body = "[" + ",".join(literals) + "]"
    df = spark.createDataFrame([(body,)], "t string").select(
        F.expr(f"transform(try_variant_get(parse_json(t), '$', 'array<variant>'), x -> {number_text('x')})").alias("k")
    )
    assert df.first().k == ["5", "5", "5", "1000", "12345678.5", "71.000123456", "492089", "62.0004808658", "-3", "0.5"]


def test_key_state(spark):
    df = spark.createDataFrame([('{"a": null, "b": []}',)], "t string").select(F.expr("parse_json(t)").alias("v"))
    row = df.select(
        F.expr(key_state(get("v", "a"))).alias("a"),
        F.expr(key_state(get("v", "b"))).alias("b"),
        F.expr(key_state(get("v", "c"))).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == ("null", "present", "absent")
