"""Replication jobs over a folder of tables: slicing reports, watermarks, catalog plans and loads.

Each job takes ``(spark, tables_dir)``; ``tables_dir`` holds the source table
(``ledger_entries``) and the replication metadata (``repl_jobs``,
``watermarks``, ``catalog_columns``, ``table_stats``, ``view_map``,
``run_events``). Parameters default to the ledger table's jobs and can be
overridden. Loads write under a fresh folder of the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.jobs.common import tables
from tributary.operators import audit, catalog, slicing, watermarks
from tributary.plans.replication import LoadReport, ReplicationTarget, full_load, incremental_load
from tributary.session import new_work_dir

SOURCE = "ledger_entries"
SOURCE_TABLE = "LEDGER_ENTRIES"
FULL_JOB = 700_000
DATE_JOB = 700_001
PLAN_AS_OF = datetime(2026, 7, 1, 0, 0, 0)


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    (src,) = tables(spark, tables_dir, SOURCE)
    return src


# ---------------------------------------------------------------------------
# Slicing
# ---------------------------------------------------------------------------


def ntile_bounds(spark: SparkSession, tables_dir: str, column: str = "quantity", n: int = 5) -> DataFrame:
    """Equal-count bucket bounds of a column (a value may span buckets)."""
    return slicing.ntile_bounds(_source(spark, tables_dir), column, n)


def rank_bounds(spark: SparkSession, tables_dir: str, column: str = "quantity", n: int = 5) -> DataFrame:
    """Rank-based bucket bounds that keep equal values together."""
    return slicing.rank_bounds(_source(spark, tables_dir), column, n)


def _ranges(src: DataFrame, column: str, n: int) -> DataFrame:
    return slicing.disjoint_ranges(slicing.ntile_bounds(src, column, n))


def disjoint_ranges(spark: SparkSession, tables_dir: str, column: str = "quantity", n: int = 5) -> DataFrame:
    """Disjoint half-open ranges from the equal-count bucket bounds."""
    return _ranges(_source(spark, tables_dir), column, n)


def assign_slices(spark: SparkSession, tables_dir: str, column: str = "quantity", n: int = 5, key: str = "entry_id") -> DataFrame:
    """Every row's slice: the range holding its value, 0 for NULL."""
    src = _source(spark, tables_dir)
    ranges = slicing.collect_ranges(_ranges(src, column, n))
    return slicing.assign_slices(src.select(key, column), column, ranges).select(key, "slice_id")


def slice_counts(spark: SparkSession, tables_dir: str, column: str = "quantity", n: int = 5) -> DataFrame:
    """Bounds and row count of every slice of a sliced load."""
    src = _source(spark, tables_dir)
    return slicing.slice_counts(src, column, _ranges(src, column, n), SOURCE_TABLE, column.upper())


def approx_ntile_bounds(spark: SparkSession, tables_dir: str, column: str = "amount", n: int = 5) -> DataFrame:
    """Approximate equal-count cut points from a quantile sketch."""
    return slicing.approx_ntile_bounds(_source(spark, tables_dir), column, n)


def choose_split_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column profile and ranking of the columns fit to split the table."""
    return slicing.choose_split_column(_source(spark, tables_dir))


def approx_split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact NULL counts and approximate distinct counts per column, for very large tables."""
    return slicing.approx_split_profile(_source(spark, tables_dir))


def split_plan(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Split column, rank-bucket ranges and row counts of a full slicing plan."""
    return slicing.split_plan(_source(spark, tables_dir), n)


def slice_skew_report(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[str, ...] = ("entry_id", "quantity", "account_no"),
    slice_counts: tuple[int, ...] = (2, 5, 10, 20),
) -> DataFrame:
    """Balance of rank-bucket slices per candidate split column and slice count."""
    src = _source(spark, tables_dir)
    out = None
    for column in columns:
        part = slicing.slice_skew(src, column, list(slice_counts))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Watermarks and counts
# ---------------------------------------------------------------------------


def job_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FULL, INITIAL or INCREMENTAL for every job, with marks and filter."""
    jobs, wm = tables(spark, tables_dir, "repl_jobs", "watermarks")
    return watermarks.job_run_plan(jobs, wm)


def high_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark kind and current maximum of each ledger job's incremental column."""
    src, jobs = tables(spark, tables_dir, SOURCE, "repl_jobs")
    return watermarks.high_watermark(src, jobs, SOURCE_TABLE)


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger job's next watermark state after a successful load."""
    src, jobs, wm = tables(spark, tables_dir, SOURCE, "repl_jobs", "watermarks")
    return watermarks.advance_watermark(src, jobs, wm, SOURCE_TABLE)


def source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of the rows each ledger job is about to move."""
    src, jobs, wm = tables(spark, tables_dir, SOURCE, "repl_jobs", "watermarks")
    return watermarks.source_count(src, jobs, wm, SOURCE_TABLE)


def job_spec(spark: SparkSession, tables_dir: str, job_id: int) -> tuple[DataFrame, watermarks.JobSpec, object]:
    """The source, one job's spec and its column's current maximum (read before extraction)."""
    src, jobs, wm = tables(spark, tables_dir, SOURCE, "repl_jobs", "watermarks")
    specs = [s for s in watermarks.job_specs(src, jobs, wm, SOURCE_TABLE) if s.job_id == job_id]
    if not specs:
        raise ValueError(f"job {job_id} is not an incremental job of {SOURCE_TABLE}")
    spec = specs[0]
    new_max = watermarks.high_watermarks(src, [spec.column])[spec.column]
    return src, spec, new_max


def extract_rows(spark: SparkSession, tables_dir: str, job_id: int = FULL_JOB) -> DataFrame:
    """Rows an incremental job moves: above its stored mark, up to the current maximum."""
    src, spec, new_max = job_spec(spark, tables_dir, job_id)
    return watermarks.extract_rows(src, spec, new_max)


def phase_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of each step of each replication run."""
    (events,) = tables(spark, tables_dir, "run_events")
    return audit.phase_durations(events)


# ---------------------------------------------------------------------------
# Catalog plans
# ---------------------------------------------------------------------------


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog columns per job, flagging jobs whose table the catalog lacks."""
    jobs, cat, vm = tables(spark, tables_dir, "repl_jobs", "catalog_columns", "view_map")
    return catalog.catalog_coverage(jobs, cat, vm)


def split_column_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's split column from catalog metadata, or its override."""
    jobs, cat, vm = tables(spark, tables_dir, "repl_jobs", "catalog_columns", "view_map")
    return catalog.split_column_from_catalog(jobs, cat, vm)


def table_load_plan(spark: SparkSession, tables_dir: str, as_of: datetime = PLAN_AS_OF) -> DataFrame:
    """Newest statistics, recount need and slice count per job."""
    jobs, stats, vm = tables(spark, tables_dir, "repl_jobs", "table_stats", "view_map")
    return catalog.table_load_plan(jobs, stats, vm, as_of)


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def _full_job_spec(src: DataFrame, job_id: int, column: str) -> watermarks.JobSpec:
    field = watermarks.resolve_column(src, column)
    return watermarks.JobSpec(job_id, field.name, watermarks.mark_kind(field), None, False, None, None, {})


# Without fresh statistics a table is counted and gets a slice for so many rows.
ROWS_PER_SLICE = 5_000_000


def sliced_load(
    target: ReplicationTarget,
    src: DataFrame,
    job_id: int,
    column: str,
    n: int,
    resume: bool = False,
    mark_column: str | None = None,
    where: str | None = None,
) -> LoadReport:
    """Sliced full load of ``src`` into ``target`` with rank-bucket ranges on ``column``.

    With ``mark_column`` (an incremental job's first load) the job's watermark
    is written afterwards from that column's maximum read before extraction;
    a plain full load keeps no watermark. ``where`` is the job's filter; the
    mark is taken from unfiltered rows.
    """
    spec, new_max = None, None
    if mark_column is not None:
        spec = _full_job_spec(src, job_id, mark_column)
        new_max = watermarks.high_watermarks(src, [spec.column])[spec.column]
    if where:
        src = src.where(F.expr(f"({where})"))
    ranges = slicing.collect_ranges(slicing.disjoint_ranges(slicing.rank_bounds(src, column, n)))
    return full_load(target.spark, target, src, spec, job_id, column, ranges, new_max, resume=resume)


def run_full_load(spark: SparkSession, src: DataFrame, root: str, job_id: int, column: str, n: int, **options) -> ReplicationTarget:
    """``sliced_load`` into the target under ``root``; an error where the count check fails."""
    target = ReplicationTarget(spark, root)
    if sliced_load(target, src, job_id, column, n, **options).status != "SUCCESS":
        raise RuntimeError(f"job {job_id}: count check failed, the backup stays published")
    return target


def keep_current(
    spark: SparkSession, src: DataFrame, root: str, job_id: int, mark_column: str, key: str, where: str | None = None, n: int = 5
) -> ReplicationTarget:
    """One scheduled load of a target that lasts under ``root``: a full load the first time,
    then the rows changed since the stored watermark. ``read_current(key)`` gives the target.

    While no load has met a row with a mark, as in an empty source, each load is a full one."""
    target = ReplicationTarget(spark, root)
    if target.current_version() is None or target.read_watermark().isEmpty():
        return run_full_load(spark, src, root, job_id, key, n, mark_column=mark_column, where=where)
    spec = replace(watermarks.continued(_full_job_spec(src, job_id, mark_column), target.read_watermark()), where_clause=where)
    new_max = watermarks.high_watermarks(src, [spec.column])[spec.column]
    if new_max is not None:
        incremental_load(spark, target, src, spec, new_max, watermarks.extract_rows(src, spec, new_max))
    return target


def replicate_table_full(
    spark: SparkSession, tables_dir: str, job_id: int = FULL_JOB, column: str = "entry_id", n: int = 5
) -> DataFrame:
    """Full load in balanced range slices, published after a count check; returns the target."""
    src = _source(spark, tables_dir)
    target = run_full_load(
        spark, src, new_work_dir(spark, f"replicate-{job_id}"), job_id, column, n, mark_column=column
    )
    return target.read_current()


def publish_slices(spark: SparkSession, tables_dir: str, column: str = "quantity", n: int = 5) -> DataFrame:
    """Land the table as separate slices on ``column`` and publish their union as the target."""
    src = _source(spark, tables_dir)
    ranges = slicing.collect_ranges(_ranges(src, column, n))
    target = ReplicationTarget(spark, new_work_dir(spark, "publish"))
    report = full_load(spark, target, src, None, FULL_JOB, column, ranges)
    if report.status != "SUCCESS":
        raise RuntimeError("count check failed, the backup stays published")
    return target.read_current()


def replicate_table_incremental(spark: SparkSession, tables_dir: str, job_id: int = DATE_JOB) -> DataFrame:
    """Incremental load since the job's watermark, inside its filter; returns the appended rows."""
    src, spec, new_max = job_spec(spark, tables_dir, job_id)
    target = ReplicationTarget(spark, new_work_dir(spark, f"replicate-{job_id}"))
    _, appended = incremental_load(spark, target, src, spec, new_max, watermarks.extract_rows(src, spec, new_max))
    return appended


def _split_column(src: DataFrame, planned: str | None) -> str:
    """The planned split column where the source has it, else the best one by its values."""
    field = watermarks.resolve_column(src, planned) if planned else None
    return field.name if field is not None else slicing.best_split_column(src)


def replicate_job_group(
    spark: SparkSession,
    tables_dir: str,
    job_group: str = "JG_ERPPRD_0",
    sources: dict[str, str] | None = None,
) -> DataFrame:
    """Run every job of a job group as its plan says: full, initial or incremental.

    ``sources`` maps a source table name to the table it is read from in
    ``tables_dir``; jobs whose source is not available are reported as skipped.
    Full and initial loads are sliced: the slice count comes from the job's
    statistics (or its override), the split column from the catalog (or its
    override), falling back to profiling the data. Returns one report row per job.
    """
    sources = sources or {SOURCE_TABLE: SOURCE}
    jobs, wm, cat, stats, vm = tables(spark, tables_dir, "repl_jobs", "watermarks", "catalog_columns", "table_stats", "view_map")
    group = jobs.where(F.col("job_group") == job_group)
    plan = (
        watermarks.job_run_plan(group, wm)
        .join(catalog.table_load_plan(group, stats, vm, PLAN_AS_OF).select("job_id", "slice_count"), "job_id")
        .join(catalog.split_column_from_catalog(group, cat, vm), "job_id")
        .join(group.select("job_id", "source_table", F.nullif(F.trim("where_clause"), F.lit("")).alias("filter")), "job_id")
        .orderBy("job_id")
        .collect()
    )
    work = new_work_dir(spark, f"group-{job_group}")
    report = []
    for p in plan:
        job_id = int(p["job_id"])
        source_name = sources.get(p["source_table"])
        if source_name is None:
            report.append((job_id, p["load_kind"], None, None, None, None, "SKIPPED: source not available"))
            continue
        src = tables(spark, tables_dir, source_name)[0]
        group_specs = {s.job_id: s for s in watermarks.job_specs(src, group, wm, p["source_table"])}
        if p["load_kind"] == "INCREMENTAL":
            spec = group_specs[job_id]
            new_max = watermarks.high_watermarks(src, [spec.column])[spec.column]
            rep, _ = incremental_load(
                spark, ReplicationTarget(spark, f"{work}/{job_id}"), src, spec, new_max, watermarks.extract_rows(src, spec, new_max)
            )
            report.append((job_id, "INCREMENTAL", spec.column, None, rep.source_rows, rep.target_rows, rep.status))
            continue
        column = _split_column(src, p["split_column"])
        n = int(p["slice_count"] or -(-src.count() // ROWS_PER_SLICE) or 1)
        incremental = group_specs.get(job_id)
        mark = incremental.column if incremental is not None and p["load_kind"] == "INITIAL" else None
        target = run_full_load(spark, src, f"{work}/{job_id}", job_id, column, n, mark_column=mark, where=p["filter"])
        published = target.published()[-1]
        report.append((job_id, p["load_kind"], column, n, published["source_rows"], published["target_rows"], published["status"]))
    return spark.createDataFrame(
        report,
        "job_id bigint, load_kind string, split_column string, slice_count int, source_rows bigint, target_rows bigint, status string",
    )


def replicate_reload_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reload every job of the ledger table from scratch, whatever its watermark; one report row per job.

    A load is sized by an exact count of the rows inside the job's filter or, without a filter, by
    the catalog's statistics where they are fresh. A job that fails, say for a filter that the source
    can't apply, is reported as ERROR, keeps its earlier target and doesn't stop the others. Targets
    lie under ``root``, each in a folder named for its job.
    """
    src, jobs, stats, cat, vm = tables(spark, tables_dir, SOURCE, "repl_jobs", "table_stats", "catalog_columns", "view_map")
    jobs = jobs.where(F.col("source_table") == SOURCE_TABLE)
    plan = (
        jobs.select("job_id", "source_db_type", "split_count", "incremental_column", "where_clause")
        .join(catalog.table_load_plan(jobs, stats, vm, PLAN_AS_OF).select("job_id", "row_count", "needs_recount"), "job_id")
        .join(catalog.split_column_from_catalog(jobs, cat, vm).select("job_id", "split_column"), "job_id")
        .orderBy("job_id")
        .collect()
    )
    root = root or new_work_dir(spark, "reload-ledger")
    report = []
    for p in plan:
        where = (p["where_clause"] or "").strip() or None
        counted = where is not None or p["needs_recount"]
        try:
            rows = src.where(F.expr(f"({where})")) if where else src
            planned = rows.count() if counted else p["row_count"]
            n = p["split_count"] or catalog.slice_count_for(planned, p["source_db_type"])
            mark = (p["incremental_column"] or "").strip() or None
            target = ReplicationTarget(spark, f"{root}/{p['job_id']}")
            load = sliced_load(target, src, p["job_id"], _split_column(src, p["split_column"]), n, mark_column=mark, where=where)
            report.append((p["job_id"], counted, planned, n, load.source_rows, load.target_rows, load.status))
        except (PySparkException, Py4JJavaError):
            report.append((p["job_id"], None, None, None, None, None, "ERROR"))
    return spark.createDataFrame(
        report,
        "job_id bigint, counted boolean, planned_rows bigint, slice_count int, source_rows bigint, target_rows bigint, status string",
    )
