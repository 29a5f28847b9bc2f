"""Incremental extraction state: job plans, high watermarks, source counts and reconciliation.

A replication job copies a source table either whole or incrementally. An
incremental job keeps a watermark: the kind (``DATE`` or ``ID``), the current
range ``(from, to]`` and the previous one. A run extracts rows strictly above
the stored ``to`` and at most the column's maximum read before extraction, so
rows arriving during the copy are left for the next run and no row is read
twice. The mark advances only after the count check passes.

Job definitions and watermarks are configuration tables (one row per job); the
jobs of one source are read to the driver to build one filter expression each,
and all of a table's counts are then taken in a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATERMARK_COLUMNS = [
    "job_id",
    "extract_type",
    "from_ts",
    "to_ts",
    "prev_from_ts",
    "prev_to_ts",
    "from_id",
    "to_id",
    "prev_from_id",
    "prev_to_id",
]
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
ID_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def job_run_plan(jobs: DataFrame, watermarks: DataFrame) -> DataFrame:
    """FULL, INITIAL or INCREMENTAL for every job, with extract type, current marks and filter."""
    w = watermarks.select(
        "job_id",
        F.col("extract_type").alias("_wm_type"),
        F.col("to_ts").alias("_to_ts"),
        F.col("to_id").alias("_to_id"),
        F.lit(True).alias("_has_wm"),
    )
    j = jobs.join(w, "job_id", "left")
    kind = (
        F.when(_blank(F.col("incremental_column")), F.lit("FULL"))
        .when(F.col("_has_wm").isNull() | (F.col("_wm_type") == "ALL_DATA"), F.lit("INITIAL"))
        .otherwise(F.lit("INCREMENTAL"))
    )
    planned = j.withColumn("load_kind", kind)
    inc = F.col("load_kind") == "INCREMENTAL"
    return planned.select(
        "job_id",
        "load_kind",
        F.when(F.col("load_kind") == "FULL", F.lit("ALL_DATA")).when(inc, F.col("_wm_type")).alias("extract_type"),
        F.when(inc, F.col("_to_ts")).cast("timestamp_ntz").alias("mark_ts"),
        F.when(inc, F.col("_to_id")).cast("bigint").alias("mark_id"),
        F.when(_blank(F.col("where_clause")), F.lit(None).cast("string"))
        .otherwise(F.trim(F.col("where_clause")))
        .alias("filter"),
    )


def incremental_jobs(jobs: DataFrame, source_table: str) -> DataFrame:
    """Jobs of one source table that name an incremental column."""
    return jobs.where((F.col("source_table") == source_table) & ~_blank(F.col("incremental_column")))


def resolve_column(df: DataFrame, name: str) -> T.StructField | None:
    """The table's field named ``name``, compared without regard to case."""
    for f in df.schema.fields:
        if f.name.lower() == name.strip().lower():
            return f
    return None


def mark_kind(field: T.StructField | None) -> str:
    """``DATE`` for date and timestamp columns, ``ID`` for integer columns, else ``INVALID``."""
    if field is None:
        return "INVALID"
    if isinstance(field.dataType, DATE_TYPES):
        return "DATE"
    if isinstance(field.dataType, ID_TYPES):
        return "ID"
    return "INVALID"


@dataclass(frozen=True)
class JobSpec:
    """What one job needs to build its predicates: config values, not data."""

    job_id: int
    column: str | None
    kind: str
    where_clause: str | None
    has_mark: bool
    mark_ts: datetime | None
    mark_id: int | None
    old: dict


def job_specs(source: DataFrame, jobs: DataFrame, watermarks: DataFrame, source_table: str) -> list[JobSpec]:
    """The source table's incremental jobs with their watermark rows (a handful of config rows)."""
    rows = (
        incremental_jobs(jobs, source_table)
        .join(watermarks.select(*WATERMARK_COLUMNS, F.lit(True).alias("_has")).withColumnRenamed("extract_type", "_wm_type"), "job_id", "left")
        .orderBy("job_id")
        .collect()
    )
    specs = []
    for r in rows:
        field = resolve_column(source, r["incremental_column"])
        kind = mark_kind(field)
        where = r["where_clause"]
        specs.append(
            JobSpec(
                job_id=int(r["job_id"]),
                column=field.name if field else None,
                kind=kind,
                where_clause=where.strip() if where and where.strip() else None,
                has_mark=bool(r["_has"]),
                mark_ts=r["to_ts"],
                mark_id=r["to_id"],
                old={c: r[c] for c in WATERMARK_COLUMNS if c not in ("job_id", "extract_type")},
            )
        )
    return specs


def continued(spec: JobSpec, stored: DataFrame) -> JobSpec:
    """The job with its stored watermark (one row, or none before the first load)."""
    row = stored.first()
    if row is None:
        return spec
    old = {c: row[c] for c in WATERMARK_COLUMNS if c not in ("job_id", "extract_type")}
    return replace(spec, has_mark=True, mark_ts=row["to_ts"], mark_id=row["to_id"], old=old)


def high_watermarks(source: DataFrame, columns: list[str]) -> dict[str, object]:
    """Maximum of each named column over the whole, unfiltered source, in one scan."""
    if not columns:
        return {}
    row = source.agg(*[F.max(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def high_watermark(source: DataFrame, jobs: DataFrame, source_table: str) -> DataFrame:
    """Per incremental job of the source: its mark kind and the column's current maximum.

    Every distinct incremental column's maximum comes from one aggregate over the
    table; the small job list then picks its own.
    """
    specs = job_specs(source, jobs, jobs.sparkSession.createDataFrame([], _empty_wm_schema()), source_table)
    cols = sorted({s.column for s in specs if s.kind != "INVALID" and s.column})
    maxima = high_watermarks(source, cols)
    rows = []
    for s in specs:
        value = maxima.get(s.column) if s.kind != "INVALID" else None
        if s.kind == "DATE" and value is not None and not isinstance(value, datetime):
            value = datetime(value.year, value.month, value.day)
        rows.append((s.job_id, s.kind, value if s.kind == "DATE" else None, int(value) if s.kind == "ID" and value is not None else None))
    return source.sparkSession.createDataFrame(
        rows, "job_id bigint, extract_type string, max_ts timestamp_ntz, max_id bigint"
    )


def _empty_wm_schema() -> str:
    return (
        "job_id bigint, extract_type string, from_ts timestamp_ntz, to_ts timestamp_ntz, "
        "prev_from_ts timestamp_ntz, prev_to_ts timestamp_ntz, from_id bigint, to_id bigint, "
        "prev_from_id bigint, prev_to_id bigint"
    )


def next_watermark(spec: JobSpec, new_max) -> tuple:
    """The watermark row after a successful load: previous = old, from = old to, to = new max."""
    ts = spec.kind == "DATE"
    if ts and new_max is not None and not isinstance(new_max, datetime):
        new_max = datetime(new_max.year, new_max.month, new_max.day)
    if spec.kind not in ("DATE", "ID"):
        raise ValueError(f"job {spec.job_id}: incremental column is neither a date nor an id")
    if not spec.has_mark:
        frm, to, pfrom, pto = new_max, new_max, None, None
    elif ts:
        frm, to, pfrom, pto = spec.old["to_ts"], new_max, spec.old["from_ts"], spec.old["to_ts"]
    else:
        frm, to, pfrom, pto = spec.old["to_id"], new_max, spec.old["from_id"], spec.old["to_id"]
    if ts:
        return (spec.job_id, "DATE", frm, to, pfrom, pto, None, None, None, None)
    return (spec.job_id, "ID", None, None, None, None, _as_int(frm), _as_int(to), _as_int(pfrom), _as_int(pto))


def _as_int(value) -> int | None:
    return None if value is None else int(value)


def advance_watermark(source: DataFrame, jobs: DataFrame, watermarks: DataFrame, source_table: str) -> DataFrame:
    """Every incremental job's next watermark state, from its marks and the new maxima."""
    specs = job_specs(source, jobs, watermarks, source_table)
    maxima = high_watermarks(source, sorted({s.column for s in specs if s.kind != "INVALID"}))
    rows = [next_watermark(s, maxima.get(s.column)) for s in specs]
    return source.sparkSession.createDataFrame(rows, _empty_wm_schema())


def extract_predicate(spec: JobSpec, new_max, require_mark: bool = False) -> Column:
    """Rows a job moves: inside its filter (ANDed whole) and, with a mark, in ``(mark, new_max]``.

    A job without a watermark row takes every row inside its filter; a row
    whose mark is NULL takes none. With ``require_mark`` a missing mark is an
    error.
    """
    cond = F.lit(True)
    if spec.where_clause:
        # Left bare (a NULL drops the row in a filter and is not counted by
        # count_if) so that the filter is pushed into the source scan.
        cond = cond & F.expr(f"({spec.where_clause})")
    mark = spec.mark_ts if spec.kind == "DATE" else spec.mark_id
    if spec.has_mark and mark is not None:
        col = F.col(spec.column)
        cond = cond & col.isNotNull() & (col > F.lit(mark))
        if new_max is not None:
            cond = cond & (col <= F.lit(new_max))
        else:
            cond = cond & F.lit(False)
    elif require_mark:
        raise ValueError(f"job {spec.job_id}: incremental job has no watermark to extract from")
    elif spec.has_mark:
        # A watermark row without a mark: "above NULL" never holds.
        cond = cond & F.lit(False)
    return cond


def source_count(source: DataFrame, jobs: DataFrame, watermarks: DataFrame, source_table: str) -> DataFrame:
    """Exact 64-bit counts of the rows each incremental job would move, all in one scan."""
    specs = job_specs(source, jobs, watermarks, source_table)
    maxima = high_watermarks(source, sorted({s.column for s in specs if s.kind != "INVALID"}))
    spark = source.sparkSession
    if not specs:
        return spark.createDataFrame([], "job_id bigint, source_rows bigint")
    counts = source.agg(
        *[F.count_if(extract_predicate(s, maxima.get(s.column))).alias(f"j{s.job_id}") for s in specs]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(s.job_id).cast("bigint").alias("job_id"), F.col(f"j{s.job_id}").cast("bigint").alias("source_rows")) for s in specs])
    )
    return counts.select(stacked.alias("_c")).select("_c.*")


def extract_rows(source: DataFrame, spec: JobSpec, new_max) -> DataFrame:
    """The rows an incremental job moves; fails when the job has no mark."""
    mark = spec.mark_ts if spec.kind == "DATE" else spec.mark_id
    if not spec.has_mark or mark is None:
        raise ValueError(f"job {spec.job_id}: incremental job has no watermark to extract from")
    return source.where(extract_predicate(spec, new_max, require_mark=True))


def reconcile_counts(spark: SparkSession, job_id: int, source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target row counts of a load and their difference, exactly, in one job.

    SUCCESS when the target holds at least the source's rows, else WARNING.
    """
    tagged = source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t")).unionByName(
        target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    )
    sums = tagged.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"),
    )
    return sums.select(
        F.lit(int(job_id)).cast("bigint").alias("job_id"),
        "source_rows",
        "target_rows",
        (F.col("target_rows") - F.col("source_rows")).alias("difference"),
        F.when(F.col("target_rows") >= F.col("source_rows"), F.lit("SUCCESS")).otherwise(F.lit("WARNING")).alias("status"),
    )
