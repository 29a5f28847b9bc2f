"""One change-data-capture run, and the multi-run jobs built from it.

A run for one object:

1. takes the object's landed lines from files no earlier run loaded, classifies
   them in one scan (pass 1, pass 2 or reject) and appends the accepted rows to
   the change log with rising sequence ids; rejects go to quarantine;
2. claims the object's pending rows and gives each an outcome;
3. merges each key's winning change into stage, writing only the buckets that change;
4. for objects with a change feed, copies the rows not fed yet;
5. writes file log, lineage, object counts and execution log, and finally the
   run summary, which marks the run finished.

Outputs are replaced per run id, so a stopped run restarted with the same id
ends with exactly the rows of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import audit
from tributary.operators.cdc import (
    COMPLETED,
    DUP_PRESTG,
    change_feed_rows,
    classify_batch,
    clear_tables,
    finalize_batch,
    merge_candidates,
    pending_batch,
    refresh_tables_present,
    stage_for_batch,
    upsert_stage,
)
from tributary.operators.parsing import (
    assign_sequence,
    classify_lines,
    loaded_rows,
    rejected_lines,
    replacement_rules,
)
from tributary.plans.warehouse import OUTCOME_COLUMNS, PRESTAGE_COLUMNS, CdcWarehouse
from tributary.sources.landing import run_lines

STEPS = ("load", "classify", "stage", "feed", "audit", "summary")


@dataclass
class RunSettings:
    """What one run does. Object names, folders and rule lists are arguments, never built in.

    ``classify_against`` is the stage that changes are compared with, by default the current one.
    Runs that belong together and share it have outcomes that do not depend on their order.
    """

    object_name: str
    txn_id: int
    run_ts: datetime
    mode: str = "latest"
    tombstones: bool = False
    refresh_tables: Sequence[str] = ()
    include_reprocess: bool = False
    include_errors: bool = False
    classify_against: DataFrame | None = None
    change_feed: bool = False
    merge_succeeds: bool = True
    protect_reverts: bool = False
    keep_unicode: bool = False
    sep: str = "|"
    until_step: str | None = None


@dataclass
class RunResult:
    txn_id: int
    finished: bool
    outputs: dict[str, str] = field(default_factory=dict)


def _ts(value: datetime):
    return F.lit(value).cast("timestamp_ntz")


def _as_prestage(rows: DataFrame, s: RunSettings) -> DataFrame:
    """Loaded rows in change-log shape: status as written, not yet claimed."""
    feed = F.lit("UNPROCESSED") if s.change_feed else F.lit(None).cast("string")
    return rows.select(
        "record_sequence_id",
        "object_name",
        "object_id",
        "source",
        "table_name",
        "table_key",
        "source_ts",
        "payload_json",
        "deleted",
        "status",
        F.lit(None).cast("bigint").alias("execution_id"),
        F.lit(None).cast("bigint").alias("txn_id"),
        "file_name",
        "line_number",
        _ts(s.run_ts).alias("created_ts"),
        _ts(s.run_ts).alias("last_updated"),
        feed.alias("cdc_status"),
        F.lit(None).cast("bigint").alias("cdc_exec_id"),
    )


def run_cdc(
    spark: SparkSession,
    wh: CdcWarehouse,
    settings: RunSettings,
    landed: DataFrame | None,
    replacements: DataFrame | None,
) -> RunResult:
    """Run one CDC run for one object. ``landed`` are read_landing_lines rows, or
    None for a replay run without file load."""
    s = settings
    txn = int(s.txn_id)
    wh.reload()
    if wh.is_finished(txn):
        return RunResult(txn, True)
    started = datetime.now()

    def stop(step: str) -> bool:
        return s.until_step is not None and STEPS.index(step) >= STEPS.index(s.until_step)

    prestage = wh.current_prestage(exclude_txn=txn)

    # 1. load
    classified = None
    new_rows = spark.createDataFrame([], wh.base_prestage.schema)
    if landed is not None:
        rules = replacement_rules(replacements, s.object_name) if replacements is not None else []
        lines = run_lines(landed, prestage, s.object_name)
        classified = wh.write("landed", txn, classify_lines(lines, rules, s.object_name, s.sep, s.keep_unicode))
        top = prestage.agg(F.max("record_sequence_id")).first()[0] or 0
        seq = assign_sequence(loaded_rows(classified), int(top))
        new_rows = wh.write("log", txn, _as_prestage(seq, s))
        wh.write("rejects", txn, audit.rejected_records(rejected_lines(classified), s.object_name, txn, s.run_ts))
    if stop("load"):
        return RunResult(txn, False)

    # 2. classify
    log = prestage.unionByName(new_rows.select(*PRESTAGE_COLUMNS))
    batch = pending_batch(log, s.object_name, s.include_reprocess, include_errors=s.include_errors)
    cleared = refresh_tables_present(batch, s.refresh_tables)
    compared = wh.current_stage(exclude_txn=txn) if s.classify_against is None else s.classify_against
    stage_in = clear_tables(compared, s.object_name, cleared)
    outcomes = classify_batch(batch, stage_for_batch(stage_in, batch), s.mode, s.tombstones, s.protect_reverts)
    final = finalize_batch(outcomes, s.merge_succeeds)
    written = final.select(
        "record_sequence_id",
        "status",
        F.when(F.col("status") == DUP_PRESTG, F.lit(None)).otherwise(F.lit(txn)).cast("bigint").alias("execution_id"),
        F.lit(txn).cast("bigint").alias("txn_id"),
        _ts(s.run_ts).alias("last_updated"),
        "object_name",
        "object_id",
        "source",
        "table_name",
        "table_key",
        "source_ts",
        "payload_json",
        "deleted",
        "file_name",
        "created_ts",
    )
    claimed = wh.write("outcomes", txn, written)
    if stop("classify"):
        return RunResult(txn, False)

    # 3. stage
    if s.merge_succeeds:
        try:
            winners = merge_candidates(claimed)
            buckets = set(wh.buckets_of(claimed.where(F.col("status") == COMPLETED)))
            if cleared:
                resent = wh.current_stage(exclude_txn=txn).where((F.col("object_name") == s.object_name) & F.col("table_name").isin(cleared))
                buckets |= set(wh.buckets_of(resent))
            touched = clear_tables(wh.current_stage(txn, sorted(buckets)), s.object_name, cleared)
            wh.write_stage(txn, upsert_stage(touched, winners, s.object_name, txn, s.run_ts), sorted(buckets))
        except Exception:
            # The run is closed as one whose merge failed, with stage as it was; the error then goes on.
            run_cdc(spark, wh, replace(s, merge_succeeds=False, until_step=None), landed, replacements)
            raise
    else:
        wh.write_stage(txn, wh.base_stage, [])
    if stop("stage"):
        return RunResult(txn, False)

    # 4. change feed
    if s.change_feed:
        current = log.join(
            claimed.select(*[F.col(c).alias(f"_n_{c}") if c != "record_sequence_id" else F.col(c) for c in OUTCOME_COLUMNS]),
            "record_sequence_id",
            "left",
        ).withColumns(
            # A claimed row takes the run's values as they are, NULL execution ids included.
            {c: F.when(F.col("_n_status").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)) for c in OUTCOME_COLUMNS if c != "record_sequence_id"}
        )
        feed = wh.write("change_feed", txn, change_feed_rows(current, s.object_name, s.run_ts))
        wh.write(
            "feed_marks",
            txn,
            feed.select("record_sequence_id", F.lit("PROCESSED").alias("cdc_status"), F.lit(txn).cast("bigint").alias("cdc_exec_id")),
        )
    if stop("feed"):
        return RunResult(txn, False)

    # 5. audit
    earlier = claimed.join(new_rows.select("record_sequence_id"), "record_sequence_id", "left_anti")
    records = new_rows.select("object_name", "object_id", "table_name", "table_key", "file_name", "created_ts").unionByName(
        earlier.select("object_name", "object_id", "table_name", "table_key", "file_name", "created_ts")
    )
    wh.write("lineage", txn, audit.record_lineage(records, txn))
    wh.write("object_counts", txn, audit.object_counts(records, txn))
    counts = audit.outcome_tallies(claimed).first().asDict()
    counts["loaded"] = new_rows.count()
    if classified is not None:
        wh.write("file_log", txn, audit.file_log(classified, s.object_name, txn, s.sep))
        landing = classified.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("file_name").alias("files"),
        ).first()
        counts["lines"], counts["files"] = landing["lines"], landing["files"]
    merged = counts.get("merged", 0) if s.merge_succeeds else 0
    errored = 0 if s.merge_succeeds else final.where(F.col("status") == "Error").count()
    ended = datetime.now()
    wh.write(
        "execution_log",
        txn,
        audit.execution_log_row(spark, s.object_name, classified, txn, merged, s.merge_succeeds, started, ended, errored),
    )
    if stop("audit"):
        return RunResult(txn, False)

    # 6. summary, last: marks the run finished
    if not s.merge_succeeds:
        counts["merged"] = 0
    wh.write("run_summary", txn, audit.run_summary_row(spark, s.object_name, txn, counts, started, datetime.now()))
    return RunResult(txn, True)


def fifo_drain(
    spark: SparkSession,
    wh: CdcWarehouse,
    object_name: str,
    first_txn_id: int,
    first_run_ts: datetime,
    between_runs: Callable[[CdcWarehouse, int], None] | None = None,
) -> list[int]:
    """Repeat FIFO replay runs until one leaves nothing deferred.

    Run k uses id ``first_txn_id + k - 1`` and time ``first_run_ts + (k - 1) s``.
    ``between_runs`` is called before every run after the first, with the
    warehouse and the coming run id; the downstream consumer taking stage rows
    belongs there. Each run moves every key's queue by one change, so the number
    of runs is the longest queue plus one. A run that defers as many changes as
    the one before made no progress, and the drain fails.
    """
    done, before = [], None
    for k in count():
        txn = first_txn_id + k
        if k > 0 and between_runs is not None:
            between_runs(wh, txn)
        settings = RunSettings(object_name, txn, first_run_ts + timedelta(seconds=k), mode="fifo")
        run_cdc(spark, wh, settings, None, None)
        done.append(txn)
        deferred = wh.read("outcomes", txn).where(F.col("status") == "Deferred").count()
        if deferred == 0:
            return done
        if deferred == before:
            raise RuntimeError(f"FIFO run {txn} made no progress: {deferred} changes stay deferred")
        before = deferred


def feed_changes(wh: CdcWarehouse, object_name: str, txn_id: int, run_ts: datetime) -> DataFrame:
    """Append the object's rows not fed yet to the change feed and record them as fed.

    Reads the current change log, writes ``change_feed`` and ``feed_marks`` for the
    run and returns the fed rows. A second feed with nothing new adds nothing.
    """
    current = wh.current_prestage(exclude_txn=txn_id)
    feed = wh.write("change_feed", txn_id, change_feed_rows(current, object_name, run_ts))
    wh.write(
        "feed_marks",
        txn_id,
        feed.select(
            "record_sequence_id", F.lit("PROCESSED").alias("cdc_status"), F.lit(int(txn_id)).cast("bigint").alias("cdc_exec_id")
        ),
    )
    return feed
