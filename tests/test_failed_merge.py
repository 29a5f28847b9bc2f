"""A merge that fails closes its run and keeps stage."""

import pytest
from pyspark.sql import functions as F

from tributary.jobs import cdc_jobs
from tributary.jobs.common import DEFAULT_RUN_TS, DEFAULT_TXN_ID
from tributary.plans import cdc_run


def test_a_failed_merge_marks_survivors_and_keeps_stage(spark, small_dir, monkeypatch):
    def broken(*args):
        raise OSError("no space left")

    wh = cdc_jobs.warehouse(spark, small_dir, "failed-merge")
    before = wh.current_stage()
    monkeypatch.setattr(cdc_run, "upsert_stage", broken)
    with pytest.raises(OSError):
        cdc_run.run_cdc(spark, wh, cdc_run.RunSettings("CUSTOMER", DEFAULT_TXN_ID, DEFAULT_RUN_TS), None, None)
    statuses = {r["status"] for r in wh.read("outcomes", DEFAULT_TXN_ID).select("status").distinct().collect()}
    assert "Error" in statuses and "Completed" not in statuses
    assert wh.read("execution_log", DEFAULT_TXN_ID).count() == 1 and wh.is_finished(DEFAULT_TXN_ID)
    after = wh.current_stage().select(before.columns)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
