"""A run writes only the stage buckets it changes."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tributary.jobs import cdc_jobs
from tributary.jobs.common import tables
from tributary.plans.cdc_run import RunSettings, run_cdc
from tributary.plans.warehouse import CdcWarehouse
from tributary.session import new_work_dir

TIME = datetime(2026, 7, 1)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def written(wh, txn_id):
    return sorted(f for f in os.listdir(wh.path("stage", txn_id).removeprefix("file:")) if f.startswith("bucket="))


@pytest.fixture
def one_change(spark, small_dir):
    """A change log with one pending change, made up for the test from a stage row."""
    pre, stage = tables(spark, small_dir, "prestage_log", "stage_rows")
    row = stage.where("status = 'Completed' and object_name = 'CUSTOMER' and source_ts is not null").orderBy("table_key").limit(1)
    change = pre.limit(1).drop(*set(row.columns) & set(pre.columns)).crossJoin(row).withColumns({
        "payload_json": F.lit('{"NAME":"changed"}'), "status": F.lit("UnProcessed"), "source_ts": F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz"),
    })
    return CdcWarehouse(spark, new_work_dir(spark, "buckets"), change.select(pre.columns), stage, stage_buckets=16), row.first()


def test_one_changed_key_writes_one_bucket(spark, one_change):
    wh, row = one_change
    before = wh.current_stage()
    run_cdc(spark, wh, RunSettings("CUSTOMER", 1, TIME), None, None)
    assert len(written(wh, 1)) == 1
    after = wh.current_stage()
    assert after.count() == before.count()
    changed = after.exceptAll(before).collect()
    assert [(r["table_key"], r["payload_json"], r["txn_id"]) for r in changed] == [(row["table_key"], '{"NAME":"changed"}', 1)]
    run_cdc(spark, wh, RunSettings("CUSTOMER", 2, TIME), None, None)
    assert same(wh.read("stage", 2), after) and not os.path.exists(wh.path("stage", 2).removeprefix("file:"))


def test_a_later_version_counts_whatever_the_clock_says(spark, one_change):
    wh, _ = one_change
    for version, status in ((-5, "first"), (-9, "second"), (-7, "third")):
        wh.commit_external_stage(version, wh.current_stage().withColumn("status", F.lit(status)), "consumer")
    assert wh.finished_runs() == [-5, -9, -7]
    assert [r[0] for r in wh.current_stage().select("status").distinct().collect()] == ["third"]
    assert [r[0] for r in wh.read("stage", -9).select("status").distinct().collect()] == ["second"]


def test_number_of_buckets_does_not_change_stage(spark, small_dir):
    pre, stage = tables(spark, small_dir, "prestage_log", "stage_rows")
    results = []
    for buckets in (1, 7):
        wh = CdcWarehouse(spark, new_work_dir(spark, "buckets"), pre, stage, buckets)
        for txn, name in enumerate(("CUSTOMER", "PRODUCT"), 1):
            run_cdc(spark, wh, RunSettings(name, txn, TIME, refresh_tables=("PROD_BOM", "PROD_CLASS")), None, None)
        results.append(wh.current_stage())
    assert same(*results) and same(results[0].where("object_name = 'CUSTOMER'"), cdc_jobs.cdc_replay_deferred(spark, small_dir, txn_id=1).where("object_name = 'CUSTOMER'"))
