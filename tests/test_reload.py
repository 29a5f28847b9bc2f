"""Reloading all jobs of a table, on a small source and control rows made up for the test."""

import os

from tributary.jobs import replication_jobs
from tributary.plans.replication import ReplicationTarget


def test_reload_goes_on_past_a_failing_job_and_replaces_earlier_targets(spark, small_dir, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "targets")
    for name in ("ledger_entries", "table_stats", "catalog_columns", "view_map", "repl_jobs"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "repl_jobs":
            first = rows.where("source_table = 'LEDGER_ENTRIES'").limit(1).drop("job_id", "where_clause", "incremental_column", "split_count")
            cases = [(1, None, "ENTRY_ID", 2), (2, "no_such_column = 1", None, None), (3, "quantity = 1 or quantity = 2", " ", None), (4, "1 = 0", None, None), (5, "company_code / 0 = 1", None, None)]
            rows = first.crossJoin(spark.createDataFrame(cases, "job_id bigint, where_clause string, incremental_column string, split_count int"))
        rows.write.parquet(f"{folder}/{name}.parquet")
    source = spark.read.parquet(f"{folder}/ledger_entries.parquet")
    expected = {1: source, 3: source.where("quantity in (1, 2)"), 4: source.limit(0)}
    for _ in range(2):
        report = {r["job_id"]: r for r in replication_jobs.replicate_reload_ledger(spark, folder, root).collect()}
        assert {j: r["status"] for j, r in report.items()} == {1: "SUCCESS", 2: "ERROR", 3: "SUCCESS", 4: "SUCCESS", 5: "ERROR"}
        assert report[1]["slice_count"] == 2 and report[2]["counted"] is None and report[3]["counted"]
        for job, rows in expected.items():
            target = ReplicationTarget(spark, f"{root}/{job}")
            got = target.read_current()
            assert report[job]["source_rows"] == report[job]["target_rows"] == rows.count()
            assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()
            assert target.read_watermark().count() == (job == 1)
