"""Laws of the load and the CDC run, checked on the odd-rows tables and the smallest generated tables."""

import pytest
from pyspark.sql import functions as F

from tributary.jobs import cdc_jobs, landing_jobs
from tributary.jobs.common import DEFAULT_RUN_TS, DEFAULT_TXN_ID, tables
from tributary.operators import cdc
from tributary.plans.cdc_run import RunSettings, run_cdc
from tributary.sources.landing import read_landing_lines, run_lines

STAGE_KEY_COLUMNS = ["source", "object_name", "object_id", "table_name", "table_key", "source_ts", "payload_json", "status", "deleted", "created_ts", "last_updated"]


def test_every_run_line_is_loaded_or_rejected(spark, odd_dir):
    counts = landing_jobs.landing_counts(spark, odd_dir).first()
    passes = landing_jobs.pass_counts(spark, odd_dir).first()
    rejected = landing_jobs.rejected_records(spark, odd_dir).count()
    assert passes["pass1"] + passes["pass2"] + rejected == counts["lines"]
    assert passes["leftover"] == counts["lines"] - passes["pass1"]


def test_rejects_have_reasons_and_key_parts_only_for_the_object(spark, odd_dir):
    rej = landing_jobs.rejected_records(spark, odd_dir)
    assert rej.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    wrong = rej.where(F.col("src").isNotNull() & ~F.col("full_string").startswith("CUSTOMER|"))
    assert wrong.count() == 0


def test_sequence_ids_follow_file_and_line_order(spark, odd_dir):
    (pre,) = tables(spark, odd_dir, "prestage_log")
    top = pre.agg(F.max("record_sequence_id")).first()[0]
    ids = landing_jobs.assign_sequence(spark, odd_dir)
    loaded = landing_jobs.load_two_pass(spark, odd_dir).select("file_path", "line_number", "file_name")
    rows = ids.join(loaded, ["file_path", "line_number"]).collect()
    assert len(rows) == loaded.count() and all(r["record_sequence_id"] > top for r in rows)
    ordered = sorted(rows, key=lambda r: (r["file_name"], r["line_number"], r["file_path"]))
    seqs = [r["record_sequence_id"] for r in ordered]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)


def test_summary_outcomes_add_up(spark, odd_dir):
    s = cdc_jobs.run_summary(spark, odd_dir).first()
    assert s["deferred"] + s["passed"] + s["passed_dup_prestg"] + s["passed_dup_stg"] + s["merged"] == s["in_batch"]
    loaded = landing_jobs.load_two_pass(spark, odd_dir).count()
    assert s["loaded"] == loaded


def test_second_replay_writes_nothing(spark, small_dir):
    wh = cdc_jobs.warehouse(spark, small_dir, "replay-twice")
    run_cdc(spark, wh, RunSettings("CUSTOMER", DEFAULT_TXN_ID, DEFAULT_RUN_TS), None, None)
    run_cdc(spark, wh, RunSettings("CUSTOMER", DEFAULT_TXN_ID + 1, DEFAULT_RUN_TS), None, None)
    first, second = wh.read("stage", DEFAULT_TXN_ID), wh.read("stage", DEFAULT_TXN_ID + 1)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert wh.read("outcomes", DEFAULT_TXN_ID + 1).where(F.col("status") == "Completed").count() == 0


def test_upsert_is_idempotent(spark, odd_dir):
    pre, stage = tables(spark, odd_dir, "prestage_log", "stage_rows")
    changes = cdc.latest_change_per_key(cdc.pending_batch(pre, "CUSTOMER"))
    once = cdc.upsert_stage(stage, changes, "CUSTOMER", 1, DEFAULT_RUN_TS)
    twice = cdc.upsert_stage(once, changes, "CUSTOMER", 1, DEFAULT_RUN_TS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() >= stage.count()


def test_multi_object_rows_equal_single_object_runs(spark, small_dir):
    multi = cdc_jobs.cdc_multi_object_load(spark, small_dir).where(F.col("object_name") == "CUSTOMER")
    single = cdc_jobs.cdc_load_object(spark, small_dir).where(F.col("object_name") == "CUSTOMER")
    a, b = multi.select(*STAGE_KEY_COLUMNS), single.select(*STAGE_KEY_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_files_already_loaded_are_skipped(spark, odd_dir):
    raw, pre = tables(spark, odd_dir, "landing_lines", "prestage_log")
    lines = run_lines(read_landing_lines(raw), pre, "CUSTOMER")
    loaded_names = pre.select("file_name").distinct()
    assert lines.join(loaded_names, "file_name", "left_semi").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_run_equals_replay_sql_over_the_extended_log(spark, data_root, folder):
    import os

    odd_dir = os.path.join(data_root, folder)
    import duckdb

    from compare import mismatch
    from tributary.jobs.common import reference_sql

    wh = cdc_jobs.load_object_run(spark, odd_dir)
    log_dir = wh.path("log", DEFAULT_TXN_ID)
    stage = wh.read("stage", DEFAULT_TXN_ID)
    con = duckdb.connect()
    base = os.path.join(odd_dir, "prestage_log.parquet")
    extended = con.execute(
        f"SELECT * FROM read_parquet('{base}') UNION ALL BY NAME SELECT * FROM read_parquet('{log_dir}/*.parquet')"
    ).df()
    work = os.path.join(wh.root, "extended")
    os.makedirs(work, exist_ok=True)
    con.register("ext", extended)
    con.execute(f"COPY (SELECT * FROM ext) TO '{work}/prestage_log.parquet' (FORMAT PARQUET)")
    con.execute(f"COPY (SELECT * FROM read_parquet('{odd_dir}/stage_rows.parquet')) TO '{work}/stage_rows.parquet' (FORMAT PARQUET)")
    assert mismatch(stage, work, reference_sql()["cdc_replay_deferred"]) is None
