"""Jobs whose joins turn into broadcasts while they run, as happens on tables too large to broadcast at once."""

import pytest

from tributary.jobs import cdc_jobs, landing_jobs

JOBS = [
    cdc_jobs.cdc_load_object,
    landing_jobs.file_log,
    cdc_jobs.execution_log,
    landing_jobs.landing_counts,
    cdc_jobs.object_counts,
    landing_jobs.pass_counts,
    cdc_jobs.record_lineage,
    landing_jobs.rejected_records,
    cdc_jobs.run_summary,
    cdc_jobs.cdc_multi_object_load,
]


@pytest.fixture
def broadcasts_while_running(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_unions_are_joined_where_joins_become_broadcasts(spark, small_dir, broadcasts_while_running, job):
    assert job(spark, small_dir).count() > 0
