"""Query-log lineage jobs over a folder holding ``query_log`` and the replication metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.jobs.common import tables
from tributary.operators import catalog, lineage


def table_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables each logged query reads, in text order."""
    (log,) = tables(spark, tables_dir, "query_log")
    return lineage.table_references(log)


def table_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries and references per table name."""
    return lineage.table_usage(table_references(spark, tables_dir))


def replication_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source tables that are read but not replicated, and replicated ones that nobody reads."""
    columns, jobs, views = tables(spark, tables_dir, "catalog_columns", "repl_jobs", "view_map")
    return catalog.replication_gaps(table_references(spark, tables_dir), columns, jobs, views)
