"""Loads over what earlier loads left behind."""

import pytest
from pyspark.sql import functions as F

from tributary.jobs import replication_jobs as rj
from tributary.jobs.common import tables
from tributary.operators import slicing, watermarks
from tributary.plans.replication import ReplicationTarget, full_load, incremental_load
from tributary.session import new_work_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landed_only(spark, src, n):
    """A load that stopped after landing its slices."""
    target = ReplicationTarget(spark, new_work_dir(spark, "stopped"))
    target.land_slices(src, "entry_id", slicing.collect_ranges(slicing.disjoint_ranges(slicing.rank_bounds(src, "entry_id", n))))
    return target


def test_a_load_over_leftovers_publishes_only_its_own_slices(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    target = landed_only(spark, src, 5)
    assert same(rj.run_full_load(spark, src, target.root, 1, "entry_id", 2).read_current(), src)


def test_a_resume_takes_values_changed_since_the_stop(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    target = landed_only(spark, src, 5)
    for quantity in (1, 2):
        changed = src.withColumn("quantity", F.lit(quantity))
        assert same(rj.run_full_load(spark, changed, target.root, 1, "entry_id", 5, resume=True).read_current(), changed)


def test_one_full_and_two_incremental_loads_equal_one_full_load(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    cuts = src.select(F.percentile("entry_id", F.array(F.lit(0.4), F.lit(0.7)))).first()[0]
    root = new_work_dir(spark, "kept")
    target = rj.run_full_load(spark, src.where(F.col("entry_id") <= cuts[0]), root, 1, "entry_id", 3, mark_column="entry_id")
    for read in (src.where(F.col("entry_id") <= cuts[1]), src, src.where("false")):
        spec = watermarks.continued(rj._full_job_spec(src, 1, "entry_id"), target.read_watermark())
        top = watermarks.high_watermarks(read, ["entry_id"])["entry_id"]
        incremental_load(spark, target, read, spec, top, watermarks.extract_rows(read, spec, top))
    assert same(target.read_current(), src)
    assert target.read_watermark().first()["to_id"] == src.agg(F.max("entry_id")).first()[0]


def test_a_job_that_starts_with_an_empty_source_loads_later_rows(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    root = new_work_dir(spark, "empty-first")
    unmarked = src.limit(20).withColumn("updated_at", F.lit(None).cast(src.schema["updated_at"].dataType))
    for read in (src.where("false"), src.where("false"), unmarked, src, src):
        target = rj.keep_current(spark, read, root, 1, "updated_at", "entry_id")
    assert same(target.read_current(), src)


def test_a_stop_before_publishing_repeats_no_row(spark, small_dir, monkeypatch):
    (src,) = tables(spark, small_dir, "ledger_entries")
    root = new_work_dir(spark, "stop-test")
    cut = src.agg(F.percentile("entry_id", F.lit(0.5))).first()[0]
    publish = ReplicationTarget.record

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    # Data is written and the load stops; the next one goes on from the last published state.
    for read in (src.where(F.col("entry_id") <= cut), src):
        monkeypatch.setattr(ReplicationTarget, "record", stopped)
        with pytest.raises(KeyboardInterrupt):
            rj.keep_current(spark, read, root, 1, "entry_id", "entry_id")
        monkeypatch.setattr(ReplicationTarget, "record", publish)
        assert same(rj.keep_current(spark, read, root, 1, "entry_id", "entry_id").read_current(), read)


def test_a_resume_after_a_published_load_keeps_landed_slices(spark, small_dir):
    (src,) = tables(spark, small_dir, "ledger_entries")
    target = rj.run_full_load(spark, src, new_work_dir(spark, "resume-test"), 1, "entry_id", 5)
    first = target.current_version()
    ranges = slicing.collect_ranges(slicing.disjoint_ranges(slicing.rank_bounds(src, "entry_id", 5)))
    target.land_slices(src, "entry_id", ranges, only=[1, 2, 4])
    assert target.current_version() == first and same(target.read_current(), src)
    report = full_load(spark, target, src, None, 1, "entry_id", ranges, resume=True)
    assert report.reextracted == [3, 5] and report.published != first and same(target.read_current(), src)
