"""Bucket bounds and slices checked against brute force on rows built here."""

import random

import pytest

from tributary.operators import slicing
from tributary.tables import read_table


def _brute_ntile(values, n):
    vals = sorted(v for v in values if v is not None)
    q, r = divmod(len(vals), n)
    out, start = {}, 0
    for b in range(n):
        size = q + (1 if b < r else 0)
        chunk = vals[start : start + size]
        start += size
        if chunk:
            out[b + 1] = (chunk[0], chunk[-1], len(chunk))
    return out


def _brute_rank(values, n):
    vals = sorted(v for v in values if v is not None)
    out = {}
    for v in vals:
        rank = 1 + sum(1 for w in vals if w < v)
        b = ((rank - 1) * n) // len(vals)
        lo, hi, c = out.get(b, (v, v, 0))
        out[b] = (min(lo, v), max(hi, v), c + 1)
    return out


CASES = [
    [1, 2, 3, 3, 3, 4, 5, 6, 7],
    [5, 5, 5, 5, 5, 5],
    [None, 1, None, 2],
    [7],
    [3, 1, 2],
    [random.Random(s).randint(0, 9) for s in range(200)] + [None] * 5,
]


def _df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, q int")


@pytest.mark.parametrize("values", CASES)
@pytest.mark.parametrize("n", [1, 3, 5])
def test_ntile_bounds(spark, values, n):
    got = {r["bucket"]: (r["min_value"], r["max_value"], r["rows"]) for r in slicing.ntile_bounds(_df(spark, values), "q", n).collect()}
    assert got == _brute_ntile(values, n)


@pytest.mark.parametrize("values", CASES)
@pytest.mark.parametrize("n", [1, 3, 5])
def test_rank_bounds(spark, values, n):
    got = {r["bucket"]: (r["min_value"], r["max_value"], r["rows"]) for r in slicing.rank_bounds(_df(spark, values), "q", n).collect()}
    assert got == _brute_rank(values, n)


def test_disjoint_ranges_example(spark):
    ranges = slicing.disjoint_ranges(slicing.ntile_bounds(_df(spark, CASES[0]), "q", 3))
    assert [tuple(r) for r in ranges.orderBy("slice_id").collect()] == [(1, None, 3), (2, 3, 4), (3, 4, None)]


@pytest.mark.parametrize("values", CASES)
def test_every_row_in_exactly_one_slice(spark, values):
    df = _df(spark, values)
    ranges = slicing.collect_ranges(slicing.disjoint_ranges(slicing.ntile_bounds(df, "q", 4)))
    got = {r["id"]: r["slice_id"] for r in slicing.assign_slices(df, "q", ranges).collect()}
    for i, v in enumerate(values):
        holding = [s.slice_id for s in ranges if v is not None and (s.lower is None or v > s.lower) and (s.upper is None or v <= s.upper)]
        assert got[i] == (holding[0] if v is not None else 0)
        assert v is None or len(holding) == 1


def test_choose_split_column_ranks(spark):
    df = spark.createDataFrame(
        [(1, "a", None, 1.0), (2, "a", 1, 1.0), (3, "b", 2, 2.0)], "id bigint, t string, n int, d double"
    )
    got = {r["column_name"]: (r["nulls"], r["distinct_values"], r["eligible"], r["rank"]) for r in slicing.choose_split_column(df).collect()}
    assert got == {"id": (0, 3, True, 1), "t": (0, 2, True, 2), "n": (1, 2, False, None), "d": (0, 2, True, 3)}


@pytest.mark.parametrize("kind", ["bigint", "double", "decimal(20,2)", "date", "timestamp_ntz", "string"])
def test_bounds_of_many_values_are_exact(spark, kind):
    expr = {"date": "date_add(date'2026-01-01', cast(id % 3000 as int))", "timestamp_ntz": "timestampadd(MICROSECOND, id, timestamp_ntz'2026-01-01')"}
    rows = spark.range(30_001).selectExpr("(id * 7919) % 30001 as id").selectExpr(f"cast({expr.get(kind, 'id')} as {kind}) as q")
    values = [r["q"] for r in rows.collect()]
    got = {r["bucket"]: (r["min_value"], r["max_value"], r["rows"]) for r in slicing.ntile_bounds(rows, "q", 7).collect()}
    assert got == _brute_ntile(values, 7)
    ranked = {r["bucket"]: r["rows"] for r in slicing.rank_bounds(rows, "q", 7).collect()}
    assert sum(ranked.values()) == len(values) and len(ranked) == 7
    if kind != "string":
        assert slicing.value_histogram(rows, "q", slicing.edge_brackets(rows, "q", 7)).count() < 200


def test_bounds_stay_exact_where_the_sketch_misses(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("id as q")
    monkeypatch.setattr(slicing, "edge_brackets", lambda *_: [(10, 20), (900, 901)])
    got = {r["bucket"]: (r["min_value"], r["max_value"], r["rows"]) for r in slicing.ntile_bounds(rows, "q", 3).collect()}
    assert got == _brute_ntile(list(range(1000)), 3)
    got = {r["bucket"]: (r["min_value"], r["max_value"], r["rows"]) for r in slicing.rank_bounds(rows, "q", 3).collect()}
    assert got == _brute_rank(list(range(1000)), 3)


def test_best_split_column_is_the_exactly_ranked_first(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "ledger_entries")
    close = spark.range(20_000).selectExpr("id % 19990 as a", "cast(id % 19995 as string) as b", "id % 19995 as c", "nullif(id, 7) as d", "id % 9 as e")
    for rows in (ledger, close, close.limit(0)):
        first = slicing.choose_split_column(rows).where("rank = 1").first()["column_name"]
        assert slicing.best_split_column(rows) == first
    assert slicing.best_split_column(close) == "b"
    with pytest.raises(ValueError):
        slicing.best_split_column(close.select("d"))
