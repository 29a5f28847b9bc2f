"""Planning replication jobs from source catalog metadata.

Jobs name a source table, possibly through a view schema; the catalog describes
columns per environment and the statistics table holds collected row counts.
All three are small metadata tables, so every report is a couple of joins and a
per-job aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tiers of the slice count by row count; T and C are the split and chunk thresholds.
SPLIT_THRESHOLD = 1_000_000
CHUNK_THRESHOLD = 1_000_000_000
TERADATA_TIERS = ((SPLIT_THRESHOLD, 1), (100 * SPLIT_THRESHOLD, 2), (500 * SPLIT_THRESHOLD, 3))
TERADATA_TOP = 5
ORACLE_TIERS = (
    (SPLIT_THRESHOLD, 1),
    (5 * SPLIT_THRESHOLD, 2),
    (10 * SPLIT_THRESHOLD, 3),
    (50 * SPLIT_THRESHOLD, 5),
    (CHUNK_THRESHOLD, 10),
    (2 * CHUNK_THRESHOLD, 20),
    (3 * CHUNK_THRESHOLD, 30),
    (5 * CHUNK_THRESHOLD, 50),
)
ORACLE_TOP = 100
STALE_AFTER_DAYS = 30

# Catalog types a table can be split on, by prefix; the last two are text.
SPLIT_TYPE_PREFIXES = ("NUMBER", "INTEGER", "BIGINT", "DECIMAL", "DATE", "TIMESTAMP", "VARCHAR", "CHAR")
TEXT_TYPE_PREFIXES = ("VARCHAR", "CHAR")


def with_base_schema(jobs: DataFrame, view_map: DataFrame) -> DataFrame:
    """Jobs with ``base_schema``: the schema behind a view schema, else the job's own."""
    views = view_map.select(F.col("view_schema_name").alias("_view"), F.col("db_schema_name").alias("_base"))
    return jobs.join(views, jobs["source_schema"] == views["_view"], "left").select(
        jobs["*"], F.coalesce(F.col("_base"), F.col("source_schema")).alias("base_schema")
    )


def job_catalog_columns(jobs: DataFrame, catalog: DataFrame, view_map: DataFrame) -> DataFrame:
    """Each job's typed catalog columns: same environment, instance, base schema and table."""
    j = with_base_schema(jobs, view_map).select("job_id", "env", "source_db", "base_schema", "source_table", "source_db_type", "split_column")
    c = catalog.where(F.col("data_type").isNotNull())
    cond = (
        (j["env"] == c["environment"])
        & (j["source_db"] == c["db_instance"])
        & (j["base_schema"] == c["schema_name"])
        & (j["source_table"] == c["table_name"])
    )
    return j.join(c, cond, "inner").select(
        "job_id", "source_db_type", "column_name", "data_type", "nullable", "num_distinct", "column_id"
    )


def catalog_coverage(jobs: DataFrame, catalog: DataFrame, view_map: DataFrame) -> DataFrame:
    """Typed catalog columns per job, and whether the job's table is described at all."""
    counts = job_catalog_columns(jobs, catalog, view_map).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("typed_columns")
    )
    base = with_base_schema(jobs, view_map).select("job_id", "base_schema")
    return base.join(counts, "job_id", "left").select(
        "job_id",
        "base_schema",
        F.coalesce(F.col("typed_columns"), F.lit(0)).cast("bigint").alias("typed_columns"),
        (F.coalesce(F.col("typed_columns"), F.lit(0)) > 0).alias("covered"),
    )


def _starts_with_any(col: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def split_column_from_catalog(jobs: DataFrame, catalog: DataFrame, view_map: DataFrame) -> DataFrame:
    """Each job's split column: the override, else the best non-nullable splittable catalog column.

    ORACLE: most distinct values (NULL lowest), ties by lower column id.
    TERADATA: lowest column id among non-text candidates, else the lowest text one.
    """
    cand = job_catalog_columns(jobs, catalog, view_map).where(
        (F.col("nullable") == "N") & _starts_with_any(F.col("data_type"), SPLIT_TYPE_PREFIXES)
    )
    is_text = _starts_with_any(F.col("data_type"), TEXT_TYPE_PREFIXES)
    oracle = F.col("source_db_type") == "ORACLE"
    order = Window.partitionBy("job_id").orderBy(
        F.when(oracle, F.lit(0)).otherwise(is_text.cast("int")),
        F.when(oracle, F.col("num_distinct")).desc_nulls_last(),
        F.col("column_id"),
        F.col("column_name"),
    )
    best = cand.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).select(
        "job_id", F.col("column_name").alias("_catalog_column")
    )
    override = F.col("split_column").isNotNull() & (F.trim(F.col("split_column")) != "")
    return jobs.select("job_id", "split_column").join(best, "job_id", "left").select(
        "job_id",
        F.when(override, F.col("split_column")).otherwise(F.col("_catalog_column")).alias("split_column"),
        F.when(override, F.lit("OVERRIDE")).when(F.col("_catalog_column").isNotNull(), F.lit("CATALOG")).alias("chosen_by"),
    )


def _tiered(rows: Column, tiers, top: int) -> Column:
    out = None
    for bound, count in tiers:
        out = F.when(rows < bound, F.lit(count)) if out is None else out.when(rows < bound, F.lit(count))
    return out.otherwise(F.lit(top))


def table_load_plan(jobs: DataFrame, stats: DataFrame, view_map: DataFrame, as_of: datetime) -> DataFrame:
    """Newest statistics per job, whether they need a recount, and the slice count.

    The newest statistic has the latest non-NULL ``collected_at`` (ties: larger
    row count). A recount is needed without one, with a NULL row count, or when
    it is older than 30 days at ``as_of`` (rounded for ORACLE, truncated for
    TERADATA). The slice count is the job's own ``split_count`` when set.
    """
    j = with_base_schema(jobs, view_map).select(
        "job_id", "source_db_type", "split_count", "source_db", F.concat_ws(".", "base_schema", "source_table").alias("_qualified")
    )
    s = stats.where(F.col("collected_at").isNotNull()).select(
        F.upper("database_name").alias("_db"),
        F.col("table_name").alias("_tbl"),
        F.struct("collected_at", "row_count", "bytes").alias("_stat"),
    )
    newest = (
        j.join(s, (j["source_db"] == s["_db"]) & (j["_qualified"] == s["_tbl"]), "inner")
        .groupBy("job_id")
        .agg(F.max("_stat").alias("_newest"))
    )
    planned = j.join(newest, "job_id", "left")
    ref = F.lit(as_of).cast("timestamp_ntz")
    age_days = F.timestamp_diff("MICROSECOND", F.col("_newest.collected_at"), ref) / F.lit(86_400_000_000.0)
    age = F.when(F.col("source_db_type") == "TERADATA", F.floor(age_days)).otherwise(F.round(age_days))
    recount = F.col("_newest").isNull() | F.col("_newest.row_count").isNull() | (age > STALE_AFTER_DAYS)
    rows = F.col("_newest.row_count")
    tier = F.when(F.col("source_db_type") == "TERADATA", _tiered(rows, TERADATA_TIERS, TERADATA_TOP)).otherwise(
        _tiered(rows, ORACLE_TIERS, ORACLE_TOP)
    )
    return planned.select(
        "job_id",
        F.col("_newest.row_count").cast("bigint").alias("row_count"),
        F.col("_newest.bytes").cast("bigint").alias("bytes"),
        F.col("_newest.collected_at").cast("timestamp_ntz").alias("collected_at"),
        F.coalesce(recount, F.lit(True)).alias("needs_recount"),
        F.when(F.col("split_count").isNotNull(), F.col("split_count"))
        .when(F.coalesce(recount, F.lit(True)), F.lit(None))
        .otherwise(tier)
        .cast("int")
        .alias("slice_count"),
    )


def slice_count_for(rows: int, source_db_type: str) -> int:
    """Slices of a load of so many rows."""
    tiers, top = (TERADATA_TIERS, TERADATA_TOP) if source_db_type == "TERADATA" else (ORACLE_TIERS, ORACLE_TOP)
    return next((count for bound, count in tiers if rows < bound), top)


def replication_gaps(references: DataFrame, catalog: DataFrame, jobs: DataFrame, view_map: DataFrame, environment: str = "PROD") -> DataFrame:
    """Catalog tables that queries read but no job replicates (NOT_REPLICATED), and the reverse (NOT_READ).

    ``references`` are table_references rows. A name qualified with a schema, or with a view schema
    in front of it, means that schema's table; an unqualified one means the table in every schema.
    Each catalog table gets one row per way to name it, so references find it by a plain equi-join.
    """
    table = ["db_instance", "schema_name", "table_name"]
    known = catalog.where(F.col("environment") == environment).select(*table).distinct()
    views = view_map.select(F.col("view_schema_name").alias("qualifier"), F.col("db_schema_name").alias("schema_name"))
    own = known.withColumn("qualifier", F.explode(F.array(F.lit(None), F.col("schema_name"))))
    names = own.unionByName(known.join(views, "schema_name").select(*table, "qualifier"))
    parts = F.split("table_name", r"\.")
    read = references.select(
        "query_id", F.try_element_at(parts, F.lit(-2)).alias("read_schema"), F.element_at(parts, -1).alias("read_table")
    ).distinct()
    found = names.join(read, (names["table_name"] == read["read_table"]) & names["qualifier"].eqNullSafe(read["read_schema"]))
    queries = found.groupBy(*table).agg(F.count_distinct("query_id").alias("queries"))
    replicated = (
        with_base_schema(jobs.where(F.col("env") == environment), view_map)
        .groupBy(F.col("source_db").alias("db_instance"), F.col("base_schema").alias("schema_name"), F.col("source_table").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    counted = known.join(queries, table, "left").join(replicated, table, "left").fillna(0, ["queries", "jobs"])
    return counted.where((F.col("queries") == 0) != (F.col("jobs") == 0)).select(
        *table, "queries", "jobs", F.when(F.col("jobs") == 0, "NOT_REPLICATED").otherwise("NOT_READ").alias("gap")
    )
