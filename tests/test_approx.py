"""Approximate bounds and profiles stay within their stated error against exact counts."""

from pyspark.sql import functions as F

from tributary.jobs import replication_jobs
from tributary.jobs.common import tables


def test_approx_ntile_bounds_error(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    amounts = sorted(float(r["amount"]) for r in src.select("amount").where(F.col("amount").isNotNull()).collect())
    n, total = 5, len(amounts)
    rows = replication_jobs.approx_ntile_bounds(spark, small_dir).orderBy("bucket").collect()
    assert [r["bucket"] for r in rows] == [1, 2, 3, 4]
    previous = None
    for r in rows:
        v = float(r["upper_value"])
        below = sum(1 for a in amounts if a < v)
        at_or_below = sum(1 for a in amounts if a <= v)
        assert below <= r["bucket"] * total / n + 0.01 * total
        assert at_or_below >= r["bucket"] * total / n - 0.01 * total
        assert previous is None or v >= previous
        previous = v


def test_approx_profile_error(spark, small_dir):
    exact = {r["column_name"]: r for r in replication_jobs.choose_split_column(spark, small_dir).collect()}
    for r in replication_jobs.approx_split_profile(spark, small_dir).collect():
        e = exact[r["column_name"]]
        assert r["nulls"] == e["nulls"] and r["position"] == e["position"]
        if e["distinct_values"] == 0:
            assert r["approx_distinct"] == 0
        else:
            assert abs(r["approx_distinct"] - e["distinct_values"]) <= 0.05 * e["distinct_values"]
