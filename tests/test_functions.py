"""Column functions on small rows built here, odd ones included.

All payloads and timestamps below are made up for the test, some deliberately
corrupted (control characters, non-ASCII letters, stray quotes and backslashes).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tributary.functions.payload import apply_replacements, canonical_json, clean_payload, repair_payload
from tributary.functions.timestamps import parse_compact_ts


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_repair_quotes_bare_keys(spark):
    assert _one(spark, repair_payload, '{NAME: "Ann", CITY: "Oslo"}') == '{"NAME": "Ann", "CITY": "Oslo"}'


def test_repair_strips_non_printable_and_non_ascii(spark):
    assert _one(spark, repair_payload, '{A: "Müller\t\x01"}') == '{"A": "Mller"}'


def test_clean_payload_rules(spark):
    assert _one(spark, clean_payload, '{"A": "x\\\\y", "B": "q " r"}é') == '{"A": "xy", "B": "q \\" r"}'


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"b": 1, "a": {"d": [3, 1], "c": true}}', '{"a":{"c":true,"d":[3,1]},"b":1}'),
        ('  {"a" : "x/y"}  ', '{"a":"x/y"}'),
        ('{"a": 1, "a": 2}', None),
        ('{"a": 1} junk', None),
        ('{"a": 1}{"b": 2}', None),
        ("{a: 1}", None),
        ("", None),
        ("{}", "{}"),
    ],
)
def test_canonical_json(spark, text, expected):
    assert _one(spark, canonical_json, text) == expected


def test_canonical_form_is_stable(spark):
    once = _one(spark, canonical_json, '{"z": [1, {"y": null, "x": "\\u00e9"}], "a": -0.5}')
    assert once is not None and _one(spark, canonical_json, once) == once


def test_replacements_are_literal_and_ordered(spark):
    rules = [("a.b", "X"), ("X", "YY"), ("", "never"), ("Q", "")]
    assert _one(spark, lambda c: apply_replacements(c, rules), "a.b axb Q a.ba.b") == "YY axb  YYYY"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20260315123456", dt.datetime(2026, 3, 15, 12, 34, 56)),
        ("20260315123456123", dt.datetime(2026, 3, 15, 12, 34, 56, 123000)),
        ("20260315123456123456789", dt.datetime(2026, 3, 15, 12, 34, 56, 123456)),
        ("20240229000000", dt.datetime(2024, 2, 29)),
        ("20260229000000", None),
        ("20261301000000", None),
        ("20260101240000", None),
        ("20260101235960", None),
        ("20260101", None),
        (" 20260101000000", None),
        ("2026-01-01 00:00:00", None),
        ("", None),
        ("abcdefghijklmn", None),
    ],
)
def test_parse_compact_ts(spark, text, expected):
    assert _one(spark, parse_compact_ts, text) == expected


def test_a_timestamp_followed_by_a_line_end_is_null(spark):
    from tributary.functions.timestamps import parse_compact_ts, parse_exact14_ts

    # Made up for the test: fourteen digits and a stray carriage return or line feed.
    df = spark.createDataFrame([("20260102030405\r",), ("20260102030405\n",)], "t string")
    assert [tuple(r) for r in df.select(parse_compact_ts(df.t), parse_exact14_ts(df.t)).collect()] == [(None, None)] * 2
