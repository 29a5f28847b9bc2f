"""Sliced full loads and incremental loads: published rows, count checks and watermarks."""

import os

from pyspark.sql import functions as F

from tributary.jobs import replication_jobs as rj
from tributary.jobs.common import tables
from tributary.operators import watermarks
from tributary.plans.replication import ReplicationTarget, incremental_load
from tributary.session import new_work_dir


def test_full_load_publishes_the_table_and_marks_it(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    root = new_work_dir(spark, "full-test")
    target = rj.run_full_load(spark, src, root, 700000, "entry_id", 5, mark_column="entry_id")
    out = target.read_current()
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    top = src.agg(F.max("entry_id")).first()[0]
    mark = target.read_watermark().first()
    assert (mark["extract_type"], mark["from_id"], mark["to_id"], mark["prev_from_id"], mark["prev_to_id"]) == ("ID", top, top, None, None)
    # The landed slices are the published version; nothing is written twice.
    assert target.current_version() == target.load_dir(1) and os.listdir(os.path.join(root, "slices")) == ["load=1"]


def test_plain_full_load_keeps_no_watermark(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    target = rj.run_full_load(spark, src, new_work_dir(spark, "plain-test"), 1, "quantity", 3)
    assert target.read_current().count() == src.count()
    assert target.read_watermark().isEmpty()


def test_incremental_load_then_nothing_new(spark, small_dir):
    src, spec, new_max = rj.job_spec(spark, small_dir, 700001)
    target = ReplicationTarget(spark, new_work_dir(spark, "inc-test"))
    report, appended = incremental_load(spark, target, src, spec, new_max, watermarks.extract_rows(src, spec, new_max))
    expected = src.where((F.col("company_code") == "1000") & (F.col("updated_at") > F.lit(spec.mark_ts)) & (F.col("updated_at") <= F.lit(new_max)))
    assert appended.exceptAll(expected).count() == 0 and expected.exceptAll(appended).count() == 0
    assert report.status == "SUCCESS" and report.source_rows == report.target_rows
    mark = target.read_watermark().first()
    assert (mark["from_ts"], mark["to_ts"], mark["prev_to_ts"]) == (spec.mark_ts, new_max, spec.mark_ts)
    moved_on = watermarks.JobSpec(spec.job_id, spec.column, spec.kind, spec.where_clause, True, new_max, None,
                                  {**spec.old, "from_ts": spec.mark_ts, "to_ts": new_max})
    assert watermarks.extract_rows(src, moved_on, new_max).count() == 0


def test_failed_count_check_keeps_the_backup_published(spark, small_dir, monkeypatch):
    from tributary.operators import slicing
    from tributary.plans import replication

    (src,) = tables(spark, small_dir, "ledger_entries")
    target = ReplicationTarget(spark, new_work_dir(spark, "backup-test"))
    ranges = slicing.collect_ranges(slicing.disjoint_ranges(slicing.rank_bounds(src, "entry_id", 3)))
    first = replication.full_load(spark, target, src, None, 1, "entry_id", ranges)
    assert first.status == "SUCCESS"
    published = target.current_version()

    def short_target(spark_, job_id, source, target_df):
        # Stands for a target that lost rows while it was written.
        return watermarks.reconcile_counts(spark_, job_id, source, target_df.limit(1))

    monkeypatch.setattr(replication, "reconcile_counts", short_target)
    second = replication.full_load(spark, target, src, None, 1, "entry_id", ranges)
    assert second.status == "WARNING"
    assert target.current_version() == published
    assert os.path.exists(target.slices_dir)
    assert target.read_current().count() == src.count()
