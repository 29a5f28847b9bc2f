"""Shared parameters and table loading for the ready-made jobs."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tributary.session import apply_recommended_conf
from tributary.tables import read_table

# Defaults of a scheduled run: the object, the run id and the run time.
DEFAULT_OBJECT = "CUSTOMER"
DEFAULT_TXN_ID = 1_000_000_000
DEFAULT_RUN_TS = datetime(2026, 7, 1, 0, 0, 0)


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables of a folder, after applying the recommended session settings."""
    apply_recommended_conf(spark)
    return [read_table(spark, tables_dir, n) for n in names]


SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what a job returns, by job name."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
