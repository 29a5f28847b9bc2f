"""Change-data-capture jobs: single rules, whole runs, replays and monitoring.

Each job takes ``(spark, tables_dir)`` with the change-log tables in
``tables_dir``; run parameters default to a scheduled run and can be overridden.
Jobs that run the CDC plan write their tables to a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.jobs.common import DEFAULT_OBJECT, DEFAULT_RUN_TS, DEFAULT_TXN_ID, tables
from tributary.operators import audit, cdc, history
from tributary.plans import delivery
from tributary.plans.cdc_run import RunSettings, feed_changes, fifo_drain, run_cdc
from tributary.plans.warehouse import CdcWarehouse
from tributary.session import new_work_dir
from tributary.sources.landing import read_landing_lines

# The objects a multi-object load handles, with their run ids; ORDER feeds the change feed.
MULTI_OBJECT_RUNS = (("CUSTOMER", 1_000_000_001), ("PRODUCT", 1_000_000_002), ("ORDER", 1_000_000_003))
FEED_OBJECTS = ("ORDER",)


def _batch(spark: SparkSession, tables_dir: str, object_name: str) -> DataFrame:
    (pre,) = tables(spark, tables_dir, "prestage_log")
    return cdc.pending_batch(pre, object_name)


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    (stage,) = tables(spark, tables_dir, "stage_rows")
    return stage


def warehouse(spark: SparkSession, tables_dir: str, name: str, root: str | None = None) -> CdcWarehouse:
    """Runs on top of the tables' change log and stage, in a fresh folder or in ``root``, where earlier runs count."""
    pre, stage = tables(spark, tables_dir, "prestage_log", "stage_rows")
    return CdcWarehouse(spark, root or new_work_dir(spark, name), pre, stage)


# ---------------------------------------------------------------------------
# Claim and the single rules, each applied alone to the whole batch
# ---------------------------------------------------------------------------


def claim_batch(
    spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT, txn_id: int = DEFAULT_TXN_ID
) -> DataFrame:
    """The object's pending rows stamped with the run id and ``InProgress``."""
    (pre,) = tables(spark, tables_dir, "prestage_log")
    return cdc.claim_batch(pre, object_name, txn_id).select("record_sequence_id", "status", "execution_id", "txn_id")


def mark_batch_duplicates(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Changes repeated in the batch; the latest arrival stays."""
    return cdc.mark_batch_duplicates(_batch(spark, tables_dir, object_name))


def mark_unchanged(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Changes that repeat what stage holds."""
    return cdc.mark_unchanged(_batch(spark, tables_dir, object_name), _stage(spark, tables_dir))


def keep_latest(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Changes superseded by a newer change of the same key."""
    return cdc.keep_latest(_batch(spark, tables_dir, object_name))


def keep_oldest(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """FIFO: all but each key's earliest arrival wait for a later run."""
    return cdc.keep_oldest(_batch(spark, tables_dir, object_name))


def mark_stale(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Changes not newer than the stage row of their key."""
    return cdc.mark_stale(_batch(spark, tables_dir, object_name), _stage(spark, tables_dir))


def mark_tombstoned(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Changes for keys whose stage row is soft-deleted."""
    return cdc.mark_tombstoned(_batch(spark, tables_dir, object_name), _stage(spark, tables_dir))


def defer_busy(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Changes for keys whose stage row the consumer has not taken yet."""
    return cdc.defer_busy(_batch(spark, tables_dir, object_name), _stage(spark, tables_dir))


# ---------------------------------------------------------------------------
# Classification and merge of a replay batch (no landing input)
# ---------------------------------------------------------------------------


def _replay(
    spark: SparkSession, tables_dir: str, name: str, settings: RunSettings
) -> CdcWarehouse:
    wh = warehouse(spark, tables_dir, name)
    run_cdc(spark, wh, settings, None, None)
    return wh


def merge_batch_outcomes(
    spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT, txn_id: int = DEFAULT_TXN_ID
) -> DataFrame:
    """The outcome of every pending change, written back to the change log as the run's outcomes."""
    settings = RunSettings(object_name, txn_id, DEFAULT_RUN_TS, until_step="classify")
    wh = _replay(spark, tables_dir, "merge_batch_outcomes", settings)
    return wh.read("outcomes", txn_id).select("record_sequence_id", "status")


def outcome_counts_by_table(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Per source table: batch rows, each outcome and distinct keys."""
    classified = cdc.classify_batch(_batch(spark, tables_dir, object_name), _stage(spark, tables_dir))
    return audit.outcome_counts_by_table(classified)


def merge_candidates(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """The one winning change per key that reaches the merge."""
    classified = cdc.classify_batch(_batch(spark, tables_dir, object_name), _stage(spark, tables_dir))
    return cdc.merge_candidates(classified)


def upsert_stage(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = DEFAULT_OBJECT,
    txn_id: int = DEFAULT_TXN_ID,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Stage with each key's newest pending change written in (no other rule), saved as a new table."""
    changes = cdc.latest_change_per_key(_batch(spark, tables_dir, object_name))
    stage = cdc.upsert_stage(_stage(spark, tables_dir), changes, object_name, txn_id, run_ts)
    path = f"{new_work_dir(spark, 'upsert_stage')}/stage"
    stage.write.parquet(path)
    return spark.read.parquet(path)


def refresh_subset(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = "PRODUCT",
    refresh_tables: Sequence[str] = ("PROD_BOM", "PROD_CLASS"),
    txn_id: int = DEFAULT_TXN_ID,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Replay where whole source tables are resent: their stage rows are cleared first."""
    settings = RunSettings(object_name, txn_id, run_ts, refresh_tables=tuple(refresh_tables))
    return _replay(spark, tables_dir, "refresh_subset", settings).read("stage", txn_id)


def finalize_batch(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = DEFAULT_OBJECT,
    txn_id: int = DEFAULT_TXN_ID,
    merge_succeeds: bool = False,
) -> DataFrame:
    """Final statuses of a run whose merge fails: would-be ``Completed`` rows become ``Error``."""
    settings = RunSettings(object_name, txn_id, DEFAULT_RUN_TS, merge_succeeds=merge_succeeds)
    wh = _replay(spark, tables_dir, "finalize_batch", settings)
    return wh.read("outcomes", txn_id).select("record_sequence_id", "status")


def change_feed(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = "ORDER",
    txn_id: int = DEFAULT_TXN_ID,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Append the object's not-yet-fed rows to the change feed and mark them fed."""
    wh = warehouse(spark, tables_dir, "change_feed")
    return feed_changes(wh, object_name, txn_id, run_ts)


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object and source table: rows waiting, deferred, to re-run or stuck."""
    (pre,) = tables(spark, tables_dir, "prestage_log")
    return audit.pending_backlog(pre)


def feed_backlog(
    spark: SparkSession, tables_dir: str, object_name: str = "ORDER", as_of: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Per source table: change-log rows waiting for the change feed, and the oldest one's age."""
    (pre,) = tables(spark, tables_dir, "prestage_log")
    return audit.feed_backlog(pre, object_name, as_of)


def stage_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys with more than one stage row."""
    return audit.stage_duplicate_keys(_stage(spark, tables_dir))


# ---------------------------------------------------------------------------
# Whole runs
# ---------------------------------------------------------------------------


def load_object_run(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = DEFAULT_OBJECT,
    txn_id: int = DEFAULT_TXN_ID,
    run_ts: datetime = DEFAULT_RUN_TS,
    mode: str = "latest",
    wh: CdcWarehouse | None = None,
) -> CdcWarehouse:
    """Run one full CDC run (landing load included) and return its warehouse."""
    raw, repl = tables(spark, tables_dir, "landing_lines", "text_replacements")
    wh = wh or warehouse(spark, tables_dir, f"cdc-{object_name.lower()}")
    settings = RunSettings(object_name, txn_id, run_ts, mode=mode, change_feed=object_name in FEED_OBJECTS)
    run_cdc(spark, wh, settings, read_landing_lines(raw), repl)
    return wh


def scheduled_run(
    spark: SparkSession, tables_dir: str, root: str, landed: DataFrame, txn_id: int, run_ts: datetime, object_name: str = DEFAULT_OBJECT
) -> CdcWarehouse:
    """One run of a schedule whose tables last under ``root``, over lines landed so far.

    It goes on from the stage and change log that the last finished run left there, and loads
    only files that no run loaded before.
    """
    (repl,) = tables(spark, tables_dir, "text_replacements")
    wh = warehouse(spark, tables_dir, "", root)
    run_cdc(spark, wh, RunSettings(object_name, txn_id, run_ts, change_feed=object_name in FEED_OBJECTS), landed, repl)
    return wh


def deliver_stage(spark: SparkSession, tables_dir: str, delivery_id: int = DEFAULT_TXN_ID) -> DataFrame:
    """Payload fields of all stage records that wait for the consumer, which are then marked taken."""
    return delivery.deliver_stage(warehouse(spark, tables_dir, "deliver"), delivery_id)


def cdc_reprocess_errors(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run changes of failed merges again, with those marked for it and all pending ones; returns their outcomes.

    All objects are compared with the stage as it was before, so none depends on another's merge.
    """
    wh = warehouse(spark, tables_dir, "reprocess")
    stage, out = wh.current_stage(), []
    for object_name, txn in MULTI_OBJECT_RUNS:
        settings = RunSettings(object_name, txn, run_ts, include_reprocess=True, include_errors=True, classify_against=stage)
        run_cdc(spark, wh, settings, None, None)
        out.append(wh.read("outcomes", txn).select("record_sequence_id", "object_name", "status"))
    before = wh.base_prestage.select("record_sequence_id", F.col("status").alias("previous_status"))
    outcomes = reduce(DataFrame.unionByName, out).join(before, "record_sequence_id")
    return outcomes.select("record_sequence_id", "object_name", "previous_status", "status")


def cdc_load_object(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Load new landing lines, classify, merge; return the new stage."""
    return load_object_run(spark, tables_dir, object_name).read("stage", DEFAULT_TXN_ID)


def record_lineage(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Lineage rows the run wrote: one per change record it handled."""
    return load_object_run(spark, tables_dir, object_name).read("lineage", DEFAULT_TXN_ID)


def object_counts(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Record counts per object, object id and file that the run wrote."""
    return load_object_run(spark, tables_dir, object_name).read("object_counts", DEFAULT_TXN_ID)


def run_summary(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """The run summary, the last table a run writes."""
    return load_object_run(spark, tables_dir, object_name).read("run_summary", DEFAULT_TXN_ID)


def execution_log(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """The execution-log entry of the run's merge."""
    return load_object_run(spark, tables_dir, object_name).read("execution_log", DEFAULT_TXN_ID)


def cdc_replay_deferred(
    spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT, txn_id: int = DEFAULT_TXN_ID
) -> DataFrame:
    """Reapply the rules to the pending rows with no file load; return the new stage."""
    settings = RunSettings(object_name, txn_id, DEFAULT_RUN_TS)
    return _replay(spark, tables_dir, "replay", settings).read("stage", txn_id)


def cdc_multi_object_load(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load every object's landing folder in turn, each run seeing the one before."""
    wh = warehouse(spark, tables_dir, "cdc-multi")
    txn = None
    for object_name, txn in MULTI_OBJECT_RUNS:
        load_object_run(spark, tables_dir, object_name, txn, run_ts, wh=wh)
    return wh.read("stage", txn)


def cdc_fifo_drain(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = DEFAULT_OBJECT,
    between_runs=None,
) -> DataFrame:
    """Repeat FIFO replay runs until nothing stays deferred; return the final stage.

    ``between_runs(warehouse, next_run_id)`` stands for the downstream consumer,
    which takes stage rows between runs (see ``CdcWarehouse.commit_external_stage``).
    """
    wh = warehouse(spark, tables_dir, "fifo")
    runs = fifo_drain(spark, wh, object_name, DEFAULT_TXN_ID + 1, DEFAULT_RUN_TS + timedelta(seconds=1), between_runs)
    return wh.read("stage", runs[-1])




# ---------------------------------------------------------------------------
# History and audits of the change log
# ---------------------------------------------------------------------------


def stage_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2026, 4, 1)) -> DataFrame:
    """Every record's state at an earlier time, rebuilt from the change log alone."""
    (log,) = tables(spark, tables_dir, "prestage_log")
    return history.stage_as_of(log, as_of)


def stage_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose stage row is missing, differs from the last merged change or has no history."""
    log, stage = tables(spark, tables_dir, "prestage_log", "stage_rows")
    return history.stage_log_audit(log, stage)


def field_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload fields that each merged change altered, with old and new value."""
    (log,) = tables(spark, tables_dir, "prestage_log")
    return history.field_change_log(log)
