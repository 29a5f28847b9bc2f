"""Audit tables of a CDC run and monitoring reports over the change log and stage.

Each report is one aggregate (``count_if`` columns instead of separate count
queries), so a run's audit costs a few small scans of data it already holds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.cdc import COMPLETED, DEFERRED, DUP_PRESTG, DUP_STG, KEY, PASSED
from tributary.sources.envelope import envelope_columns, envelope_is_plausible


def _ts(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def landing_counts(lines: DataFrame, object_name: str, sep: str = "|") -> DataFrame:
    """All lines, lines with a plausible envelope for the object, and distinct files."""
    env = envelope_columns(F.col("full_string"), sep)
    plausible = envelope_is_plausible(env["prefix"], env["payload_text"], env["suffix"], object_name)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(plausible).alias("envelope_lines"),
        F.count_distinct("file_name").alias("files"),
    )


def pass_counts(classified: DataFrame) -> DataFrame:
    """Rows taken by pass 1, lines it left over, and rows taken by pass 2."""
    return classified.agg(
        F.count_if(F.col("load_pass") == 1).alias("pass1"),
        (F.count(F.lit(1)) - F.count_if(F.col("load_pass") == 1)).alias("leftover"),
        F.count_if(F.col("load_pass") == 2).alias("pass2"),
    )


def file_log(classified: DataFrame, object_name: str, txn_id: int, sep: str = "|") -> DataFrame:
    """Lines seen per (file name, envelope table) and rows loaded per (file name, loaded table).

    Both counts come from one aggregate over the lines, each line contributing
    to its envelope group and, when loaded, to its loaded group.
    """
    env_table = F.split_part(envelope_columns(F.col("full_string"), sep)["prefix"], F.lit(sep), F.lit(4))
    seen = classified.select("file_name", env_table.alias("table_name"), F.lit(1).alias("_seen"), F.lit(0).alias("_loaded"))
    loaded = classified.where(F.col("load_pass").isNotNull()).select(
        "file_name", "table_name", F.lit(0).alias("_seen"), F.lit(1).alias("_loaded")
    )
    sums = seen.unionByName(loaded).groupBy("file_name", "table_name").agg(
        F.sum("_seen").cast("bigint").alias("lines_seen"), F.sum("_loaded").cast("bigint").alias("rows_loaded")
    )
    return sums.where(F.col("lines_seen") > 0).select(
        F.lit(object_name).alias("object_name"),
        F.lit(txn_id).cast("bigint").alias("txn_id"),
        "file_name",
        "table_name",
        "lines_seen",
        F.when(F.col("table_name").isNotNull() & (F.col("rows_loaded") > 0), F.col("rows_loaded")).alias("rows_loaded"),
    )


def rejected_records(rejects: DataFrame, object_name: str, txn_id: int, run_ts: datetime) -> DataFrame:
    """Quarantine rows: the rejected line, where it came from and why."""
    return rejects.select(
        F.lit(object_name).alias("object_name"),
        F.lit(txn_id).cast("bigint").alias("txn_id"),
        _ts(run_ts).alias("logged_at"),
        "src",
        "tbl_name",
        "tbl_key",
        "full_string",
        "line_number",
        "file_name",
        "file_path",
        "reason",
    )


def record_lineage(records: DataFrame, txn_id: int) -> DataFrame:
    """One row per change record a run handled."""
    return records.select(
        "object_name",
        "object_id",
        F.lit(txn_id).cast("bigint").alias("txn_id"),
        "table_name",
        "table_key",
        "file_name",
        "created_ts",
    )


def object_counts(records: DataFrame, txn_id: int) -> DataFrame:
    """Records per object name, object id and file."""
    return records.groupBy("object_name", "object_id", "file_name").agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.lit(txn_id).cast("bigint").alias("txn_id"), "object_name", "object_id", "file_name", "records")


def outcome_tallies(classified_batch: DataFrame) -> DataFrame:
    """Counts of a batch by outcome, as one row."""
    s = F.col("status")
    return classified_batch.agg(
        F.count(F.lit(1)).alias("in_batch"),
        F.count_if(s == DEFERRED).alias("deferred"),
        F.count_if(s == PASSED).alias("passed"),
        F.count_if(s == DUP_PRESTG).alias("passed_dup_prestg"),
        F.count_if(s == DUP_STG).alias("passed_dup_stg"),
        F.count_if(s == COMPLETED).alias("merged"),
    )


def outcome_counts_by_table(classified_batch: DataFrame) -> DataFrame:
    """Per source table: batch rows, each outcome and distinct keys."""
    s = F.col("status")
    return classified_batch.groupBy("source", "table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s == COMPLETED).alias("completed"),
        F.count_if(s == PASSED).alias("passed"),
        F.count_if(s == DUP_PRESTG).alias("passed_dup_prestg"),
        F.count_if(s == DUP_STG).alias("passed_dup_stg"),
        F.count_if(s == DEFERRED).alias("deferred"),
        F.count_distinct("table_key").alias("keys"),
    )


SUMMARY_COUNTS = ["files", "lines", "loaded", "in_batch", "deferred", "passed", "passed_dup_prestg", "passed_dup_stg", "merged"]


def run_summary_row(spark, object_name: str, txn_id: int, counts: dict, start_ts: datetime, end_ts: datetime) -> DataFrame:
    """The one-row run summary from counts already computed."""
    row = [(object_name, int(txn_id), *[int(counts.get(k, 0) or 0) for k in SUMMARY_COUNTS], start_ts, end_ts)]
    schema = (
        "object_name string, txn_id bigint, "
        + ", ".join(f"{k} bigint" for k in SUMMARY_COUNTS)
        + ", start_ts timestamp_ntz, end_ts timestamp_ntz"
    )
    return spark.createDataFrame(row, schema)


def execution_log_row(
    spark,
    object_name: str,
    files: DataFrame | None,
    txn_id: int,
    completed: int,
    succeeded: bool,
    start_ts: datetime,
    end_ts: datetime,
    errored: int = 0,
) -> DataFrame:
    """The execution-log entry of a prestage-to-stage merge.

    ``files`` holds the run's lines (or is None for a run without file load);
    their distinct file names are joined by one aggregate, so the list never
    passes through the driver.
    """
    status, message = ("SUCCESS", "Merge successful") if succeeded else ("ERROR", "Merge failed")
    n = int(completed) if succeeded else 0
    if files is None:
        names = spark.range(1).select(F.lit("").alias("file_names"))
    else:
        names = files.agg(F.coalesce(F.array_join(F.array_sort(F.collect_set("file_name")), ","), F.lit("")).alias("file_names"))
    return names.select(
        F.lit("PRESTAGE-TO-STAGE-MERGE").alias("operation"),
        F.lit(object_name).alias("object_name"),
        "file_names",
        F.lit(int(txn_id)).cast("bigint").alias("execution_id"),
        *[F.lit(n).cast("bigint").alias(c) for c in ("total_rows", "copied_rows", "processed_rows")],
        F.lit(int(errored)).cast("bigint").alias("errored_rows"),
        F.lit(status).alias("status"),
        F.lit(message).alias("message"),
        _ts(start_ts).alias("start_ts"),
        _ts(end_ts).alias("end_ts"),
    )


def phase_durations(run_events: DataFrame) -> DataFrame:
    """Each step ends when the run's next step begins (ties ordered by step name).

    The window is partitioned by run, and a run has a handful of steps, so no
    partition grows with the table.
    """
    w = Window.partitionBy("run_id").orderBy("step_start_time", "step_name")
    events = run_events.select("run_id", "step_name", "step_start_time").distinct()
    nxt = F.lead("step_start_time").over(w)
    return events.select(
        "run_id",
        "step_name",
        "step_start_time",
        nxt.alias("step_end_time"),
    ).withColumn(
        "duration_s",
        F.timestamp_diff("MICROSECOND", F.col("step_start_time"), F.col("step_end_time")) / F.lit(1_000_000.0),
    )


def pending_backlog(prestage: DataFrame) -> DataFrame:
    """Per object and source table: rows waiting to be claimed or re-run, and since when."""
    s = F.col("status")
    pending = F.coalesce((F.lower(s) == "unprocessed") | (s == DEFERRED) | (s == "Reprocess"), F.lit(False))
    stuck = F.coalesce(s == "InProgress", F.lit(False))
    grouped = prestage.groupBy("object_name", "table_name").agg(
        F.count_if(pending).alias("pending"),
        F.count_if(s == DEFERRED).alias("deferred"),
        F.count_if(s == "Reprocess").alias("reprocess"),
        F.count_if(stuck).alias("stuck"),
        F.min(F.when(pending, F.col("created_ts"))).alias("oldest_created_ts"),
        F.count_distinct(F.when(pending, F.struct("source", "table_key"))).alias("keys"),
    )
    return grouped.where(F.col("pending") > 0)


def stage_duplicate_keys(stage: DataFrame) -> DataFrame:
    """Record keys holding more than one stage row."""
    return (
        stage.groupBy("object_name", *KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("payload_json").alias("payloads"),
            F.max("source_ts").alias("newest_source_ts"),
        )
        .where(F.col("rows") > 1)
    )


def feed_backlog(prestage: DataFrame, object_name: str, as_of: datetime) -> DataFrame:
    """Per source table: the object's change-log rows not yet fed to the change feed.

    Counts the rows with ``cdc_status`` ``UNPROCESSED``, how many of them are
    still pending a merge, and the age in hours of the oldest at ``as_of``.
    """
    waiting = prestage.where((F.col("object_name") == object_name) & (F.col("cdc_status") == "UNPROCESSED"))
    pending = F.coalesce((F.lower("status") == "unprocessed") | (F.col("status") == DEFERRED), F.lit(False))
    grouped = waiting.groupBy("source", "table_name").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.count_if(pending).alias("waiting_unmerged"),
        F.min("created_ts").alias("oldest_created_ts"),
    )
    return grouped.withColumn(
        "oldest_age_hours",
        F.timestamp_diff("MICROSECOND", F.col("oldest_created_ts"), _ts(as_of)) / F.lit(3_600_000_000.0),
    )
