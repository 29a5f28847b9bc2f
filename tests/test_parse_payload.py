"""parse_payload against a brute-force canonicalizer written with Python's json module."""

import decimal
import json

import pytest
from pyspark.sql import functions as F

from tributary.functions.payload import canonical_json
from tributary.jobs import landing_jobs


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def _number(d: decimal.Decimal) -> str:
    text = format(d.normalize(decimal.Context(prec=1000)), "f")
    return "0" if text in ("-0", "0") else text


def _serialize(o) -> str:
    if isinstance(o, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _serialize(o[k]) for k in sorted(o)) + "}"
    if isinstance(o, list):
        return "[" + ",".join(_serialize(v) for v in o) + "]"
    if o is True:
        return "true"
    if o is False:
        return "false"
    if o is None:
        return "null"
    if isinstance(o, int):
        return str(o)
    if isinstance(o, decimal.Decimal):
        return _number(o)
    return json.dumps(o, ensure_ascii=False)


def canonical(text: str):
    try:
        value = json.loads(
            text, object_pairs_hook=_no_duplicates, parse_float=decimal.Decimal, parse_constant=_reject_constant
        )
    except ValueError:
        return None
    return _serialize(value)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_parse_payload_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    texts = {(r["file_path"], r["line_number"]): r["payload_text"] for r in landing_jobs.apply_replacements(spark, d).collect()}
    got = {(r["file_path"], r["line_number"]): r["payload_json"] for r in landing_jobs.parse_payload(spark, d).collect()}
    assert set(got) == set(texts)
    bad = [(k, texts[k], got[k]) for k in texts if got[k] != canonical(texts[k])]
    assert not bad, bad[:3]


NUMBERS = [
    "0", "-0", "1.50", "1e2", "1E+2", "-1.25e1", "1e-3", "12.5e-1", "0e5", "-0.0e-9", "100e-2", "1E400", "1e-400", "9" * 50, "-" + "9" * 40 + ".50",
    "0." + "0" * 45 + "1", "123456789012345678901234567890.123456789", "1." + "0" * 60, "1.5e38", "18446744073709551616",
]
INVALID = ["01e2", "1e", "1e2e3", "{1e2:3}", "{1e2 :3}", "1e2 3", '"a"1e2', "+1e2", ".5e3", "1.e3", "[1e2,]", "1e2x", "0x1e2", "-e2", "9" * 50 + "a", "1 e2"]


def test_numbers_keep_their_exact_value(spark):
    texts = NUMBERS + INVALID
    texts += [f'{{"b":[{n}, {{"x":{n}}}],"a":"{n}"}}' for n in NUMBERS] + ['{"k":"say \\"1e5\\" or 1e5","n":1e5}', '["1e5\\\\",1e5]', '{"1e2":1e2,"1e2":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", canonical_json(F.col("t")).alias("c"))
    rows = df.select("t", "c", canonical_json(F.col("c")).alias("again")).collect()
    bad = [(r["t"], r["c"]) for r in rows if r["c"] != canonical(r["t"]) or r["again"] != r["c"]]
    assert not bad, bad[:5]


def test_numbers_of_very_many_digits_keep_an_exponent(spark):
    df = spark.createDataFrame([("[1.20E5000,-3e-5000,1e" + "9" * 30 + "]",)], "t string").select(canonical_json(F.col("t")).alias("c"))
    assert df.first()["c"] == "[12e4999,-3e-5000,1e" + "9" * 30 + "]"
    assert df.select(canonical_json(F.col("c")).alias("again")).first()["again"] == df.first()["c"]
