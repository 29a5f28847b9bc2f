"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from compare import mismatch
from tributary.jobs import cdc_jobs, landing_jobs, replication_jobs
from tributary.jobs.common import reference_sql

MODULES = (landing_jobs, cdc_jobs, replication_jobs)
SQL = reference_sql()


def _job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert mismatch(_job(name)(spark, odd_dir), odd_dir, SQL[name]) is None
