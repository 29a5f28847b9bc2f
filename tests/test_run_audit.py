"""Per-run audit tables checked against pandas computations over verified building blocks."""

from collections import Counter

from pyspark.sql import functions as F

from tributary.jobs import cdc_jobs, landing_jobs
from tributary.jobs.common import DEFAULT_RUN_TS, tables
from tributary.operators.parsing import classify_lines, loaded_rows, replacement_rules
from tributary.sources import landing


def _run_frames(spark, d):
    pre, repl = tables(spark, d, "prestage_log", "text_replacements")
    lines = landing.run_lines(landing_jobs._lines(spark, d), pre, "CUSTOMER")
    loaded = loaded_rows(classify_lines(lines, replacement_rules(repl, "CUSTOMER"), "CUSTOMER")).toPandas()
    env = landing_jobs.split_envelope(spark, d).select("file_path", "line_number", "table_name")
    run = lines.join(env, ["file_path", "line_number"], "left").toPandas()
    return pre, run, loaded


def test_file_log(spark, odd_dir):
    _, run, loaded = _run_frames(spark, odd_dir)
    seen = Counter(zip(run["file_name"], run["table_name"].where(run["table_name"].notna(), None)))
    got_loaded = Counter(zip(loaded["file_name"], loaded["table_name"]))
    expected = {
        (f, t): (n, got_loaded.get((f, t)) if t is not None and got_loaded.get((f, t)) else None) for (f, t), n in seen.items()
    }
    rows = landing_jobs.file_log(spark, odd_dir).collect()
    got = {(r["file_name"], r["table_name"]): (r["lines_seen"], r["rows_loaded"]) for r in rows}
    assert got == expected
    assert all(r["txn_id"] == 1_000_000_000 and r["object_name"] == "CUSTOMER" for r in rows)


def test_lineage_and_object_counts(spark, odd_dir):
    pre, _, loaded = _run_frames(spark, odd_dir)
    pending = pre.where(
        (F.col("object_name") == "CUSTOMER") & ((F.lower("status") == "unprocessed") | (F.col("status") == "Deferred"))
    ).toPandas()
    expected = Counter(
        [(r.object_name, r.object_id, r.table_name, r.table_key, r.file_name, DEFAULT_RUN_TS) for r in loaded.itertuples()]
        + [(r.object_name, r.object_id, r.table_name, r.table_key, r.file_name, r.created_ts.to_pydatetime()) for r in pending.itertuples()]
    )
    lineage = cdc_jobs.record_lineage(spark, odd_dir).collect()
    got = Counter((r["object_name"], r["object_id"], r["table_name"], r["table_key"], r["file_name"], r["created_ts"]) for r in lineage)
    assert got == expected
    counts = {(r["object_name"], r["object_id"], r["file_name"]): r["records"] for r in cdc_jobs.object_counts(spark, odd_dir).collect()}
    per_object = Counter((k[0], k[1], k[4]) for k in expected.elements())
    assert counts == dict(per_object)
