"""Change-data-capture rules: claim a batch, classify every change, merge winners into stage.

The record key K is (source, table_name, table_key). Rules run in a fixed order,
each only on rows without an outcome yet:

1. duplicate in the batch (same K, payload, delete flag; the latest arrival stays)
   -> ``Passed_Dup_PreStg``
2. unchanged against stage (same K, payload, delete flag) -> ``Passed_Dup_Stg``
3. default mode: older than the key's newest remaining change -> ``Passed``;
   FIFO mode: all but the key's earliest remaining arrival -> ``Deferred``
4. stale: stage already holds an equal or newer ``source_ts`` -> ``Passed``
5. (opt-in) tombstoned: the stage row is soft-deleted -> ``Passed``
6. busy: the stage row is not yet taken by the consumer -> ``Deferred``
7. everything else -> ``Completed``

Equality follows SQL: a NULL never matches. Payload and delete flag are compared
through one digest, so payload texts are never a shuffle key. Every per-group quantity is a
``groupBy`` aggregate joined back on its key rather than a window, so partial
aggregation runs map-side and a hot key is split by adaptive skew-join handling
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["source", "table_name", "table_key"]
CHANGE = KEY + ["_content"]

STAGE_COLUMNS = [
    "source",
    "object_name",
    "object_id",
    "table_name",
    "table_key",
    "source_ts",
    "payload_json",
    "status",
    "deleted",
    "created_ts",
    "last_updated",
    "txn_id",
]

DUP_PRESTG = "Passed_Dup_PreStg"
DUP_STG = "Passed_Dup_Stg"
PASSED = "Passed"
DEFERRED = "Deferred"
COMPLETED = "Completed"
ERROR = "Error"
IN_PROGRESS = "InProgress"
STAGE_PENDING = "UnProcessed"
OUTCOMES = [DEFERRED, PASSED, DUP_PRESTG, DUP_STG, COMPLETED]


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_pending(status: Column, include_reprocess: bool = False, include_errors: bool = False) -> Column:
    """A change waiting to be claimed: ``unprocessed`` in any case, or ``Deferred``.

    ``Reprocess`` and ``Error`` (left by a failed merge) are claimed only when asked for.
    """
    cond = (F.lower(status) == "unprocessed") | (status == DEFERRED)
    if include_reprocess:
        cond = cond | (status == "Reprocess")
    if include_errors:
        cond = cond | (status == ERROR)
    return F.coalesce(cond, F.lit(False))


def pending_batch(
    prestage: DataFrame,
    object_name: str,
    include_reprocess: bool = False,
    resume_txn_id: int | None = None,
    include_errors: bool = False,
) -> DataFrame:
    """The object's change-log rows a run claims.

    ``resume_txn_id`` also takes rows left ``InProgress`` by an interrupted
    attempt of that same run, so a restart claims them again.
    """
    cond = is_pending(F.col("status"), include_reprocess, include_errors)
    if resume_txn_id is not None:
        cond = cond | ((F.col("status") == IN_PROGRESS) & (F.col("txn_id") == resume_txn_id))
    return prestage.where((F.col("object_name") == object_name) & cond)


def claim_batch(
    prestage: DataFrame, object_name: str, txn_id: int, include_reprocess: bool = False
) -> DataFrame:
    """Stamp the object's pending rows with the run id and mark them ``InProgress``."""
    return pending_batch(prestage, object_name, include_reprocess).withColumns(
        {
            "status": F.lit(IN_PROGRESS),
            "execution_id": F.lit(txn_id).cast("bigint"),
            "txn_id": F.lit(txn_id).cast("bigint"),
        }
    )


# ---------------------------------------------------------------------------
# Per-key facts, each a groupBy aggregate joined back on its key
# ---------------------------------------------------------------------------


def stage_for_batch(stage: DataFrame, batch: DataFrame) -> DataFrame:
    """Stage rows whose record key occurs in the batch; only they can affect an outcome.

    A semi-join on the batch's distinct keys: when the batch is small, adaptive
    execution broadcasts its keys and the large stage is filtered where it is
    read, so later aggregates shuffle only the relevant rows.
    """
    keys = batch.where(_all_not_null(KEY)).select(*KEY).distinct()
    return stage.join(keys, KEY, "left_semi")


def _content(own: Column) -> Column:
    """Digest of payload and delete flag, equal exactly where both are. Rows with a NULL in either
    equal no other row: they get ``own``, a text that no digest has."""
    flagged = F.concat(F.length("deleted").cast("string"), F.lit(":"), F.col("deleted"), F.col("payload_json"))
    return F.coalesce(F.sha2(flagged, 256), own, F.lit("batch"))


def with_content(batch: DataFrame) -> DataFrame:
    """Batch rows with ``_content``; each row without payload or delete flag is a change of its own."""
    return batch.withColumn("_content", _content(F.concat(F.lit("batch "), F.col("record_sequence_id").cast("string"))))


def change_facts(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Per change (K and content): its latest arrival in the batch, and what stage holds of it.

    Batch and stage rows are unioned and aggregated once, as digests without their payloads.
    ``_held_busy`` and ``_held_deleted`` are NULL where stage does not hold the change.
    """
    waits = F.coalesce(F.col("status") != COMPLETED, F.lit(False))
    gone = F.coalesce(F.col("deleted") == "Y", F.lit(False))
    b = batch.select(*CHANGE, F.struct("record_sequence_id", "source_ts").alias("_arrival"))
    s = stage.select(
        *KEY,
        _content(F.lit("stage")).alias("_content"),
        F.col("source_ts").alias("_held_ts"),
        waits.alias("_held_busy"),
        gone.alias("_held_deleted"),
    )
    return (
        b.unionByName(s, allowMissingColumns=True)
        .where(_all_not_null(KEY))
        .groupBy(*CHANGE)
        .agg(
            F.max("_arrival").alias("_latest"),
            F.max("_held_ts").alias("_held_ts"),
            F.bool_or("_held_busy").alias("_held_busy"),
            F.bool_or("_held_deleted").alias("_held_deleted"),
        )
    )


def key_facts(changes: DataFrame, protect_reverts: bool = False) -> DataFrame:
    """Per K, from its changes: newest source_ts and first arrival among those that are still in
    the running, and the newest source_ts, busy and soft-deleted state of its stage rows."""
    running = F.lit(True) if protect_reverts else F.col("_held_busy").isNull()
    return changes.groupBy(*KEY).agg(
        F.max(F.when(running, F.col("_latest.source_ts"))).alias("_key_max_ts"),
        F.min(F.when(running, F.col("_latest.record_sequence_id"))).alias("_key_min_seq"),
        F.max("_held_ts").alias("_stage_ts"),
        F.bool_or("_held_busy").alias("_stage_busy"),
        F.bool_or("_held_deleted").alias("_stage_deleted"),
    )


def stage_key_facts(stage: DataFrame) -> DataFrame:
    """Per K in stage: newest source_ts, whether any row waits for the consumer
    (status neither NULL nor ``Completed``) and whether any row is soft-deleted."""
    return (
        stage.where(_all_not_null(KEY))
        .groupBy(*KEY)
        .agg(
            F.max("source_ts").alias("_stage_ts"),
            F.bool_or(F.coalesce(F.col("status") != COMPLETED, F.lit(False))).alias("_stage_busy"),
            F.bool_or(F.coalesce(F.col("deleted"), F.lit("N")) == "Y").alias("_stage_deleted"),
        )
    )


def classify_batch(
    batch: DataFrame,
    stage: DataFrame,
    mode: str = "latest",
    tombstones: bool = False,
    protect_reverts: bool = False,
) -> DataFrame:
    """Give every batch row its outcome in column ``status``.

    ``mode`` is ``"latest"`` (default: newest event time wins) or ``"fifo"``
    (arrival order, one change per key per run). ``stage`` rows of every object
    count. The batch keeps all its columns.

    By default the unchanged rule runs before the in-batch rule, so when a
    batch holds B and then A for a key whose stage holds A, the later A is set
    aside as unchanged and the older B wins. ``protect_reverts`` runs the
    unchanged rule after the in-batch rule instead, so the revert to A keeps
    stage as it is.

    Four shuffles at most: digests of batch and stage per change, the batch to them, the changes
    per key, and the batch to those. Where the batch is small against stage, filter stage with
    ``stage_for_batch`` first.
    """
    if mode not in ("latest", "fifo"):
        raise ValueError(f"mode must be 'latest' or 'fifo', not {mode!r}")
    changes = change_facts(with_content(batch), stage)
    flagged = with_content(batch).join(changes, CHANGE, "left").join(key_facts(changes, protect_reverts), KEY, "left")
    flagged = flagged.withColumns(
        {
            "_dup": F.coalesce(F.col("record_sequence_id") < F.col("_latest.record_sequence_id"), F.lit(False)),
            "_unchanged": F.col("_held_busy").isNotNull(),
            # The change's own stage time is part of its key's; both joins then read the same columns
            # of ``changes``, so that Spark shuffles them once.
            "_stage_ts": F.greatest("_stage_ts", "_held_ts"),
        }
    )

    if mode == "latest":
        in_batch_rule = F.col("source_ts") < F.col("_key_max_ts")
        in_batch_outcome = PASSED
    else:
        in_batch_rule = F.col("record_sequence_id") > F.col("_key_min_seq")
        in_batch_outcome = DEFERRED

    in_batch = F.coalesce(in_batch_rule, F.lit(False))
    outcome = F.when(F.col("_dup"), F.lit(DUP_PRESTG))
    if protect_reverts:
        outcome = outcome.when(in_batch, F.lit(in_batch_outcome)).when(F.col("_unchanged"), F.lit(DUP_STG))
    else:
        outcome = outcome.when(F.col("_unchanged"), F.lit(DUP_STG)).when(in_batch, F.lit(in_batch_outcome))
    outcome = outcome.when(F.coalesce(F.col("_stage_ts") >= F.col("source_ts"), F.lit(False)), F.lit(PASSED))
    if tombstones:
        outcome = outcome.when(F.coalesce(F.col("_stage_deleted"), F.lit(False)), F.lit(PASSED))
    outcome = outcome.when(F.coalesce(F.col("_stage_busy"), F.lit(False)), F.lit(DEFERRED)).otherwise(
        F.lit(COMPLETED)
    )
    return flagged.withColumn("status", outcome).select(*batch.columns)


# ---------------------------------------------------------------------------
# The rules one at a time, each applied alone to the whole batch
# ---------------------------------------------------------------------------


def mark_batch_duplicates(batch: DataFrame) -> DataFrame:
    """Rows repeating a later arrival of the same K, payload and delete flag."""
    rows = with_content(batch)
    latest = rows.where(_all_not_null(KEY)).groupBy(*CHANGE).agg(F.max("record_sequence_id").alias("_latest_seq"))
    return (
        rows.join(latest, CHANGE)
        .where(F.col("record_sequence_id") < F.col("_latest_seq"))
        .select("record_sequence_id", F.lit(DUP_PRESTG).alias("status"), F.lit(None).cast("bigint").alias("execution_id"))
    )


def mark_unchanged(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Rows equal to some stage row on K, payload and delete flag."""
    held = stage.select(*KEY, _content(F.lit("stage")).alias("_content"))
    return with_content(batch).join(held, CHANGE, "left_semi").select(
        "record_sequence_id", F.lit(DUP_STG).alias("status")
    )


def keep_latest(batch: DataFrame) -> DataFrame:
    """Rows older than the newest source_ts of their key (ties survive)."""
    newest = batch.where(_all_not_null(KEY)).groupBy(*KEY).agg(F.max("source_ts").alias("_key_max_ts"))
    return (
        batch.join(newest, KEY)
        .where(F.col("source_ts") < F.col("_key_max_ts"))
        .select("record_sequence_id", F.lit(PASSED).alias("status"))
    )


def keep_oldest(batch: DataFrame) -> DataFrame:
    """All but the earliest arrival of each key, deferred to a later run."""
    first = batch.where(_all_not_null(KEY)).groupBy(*KEY).agg(
        F.min("record_sequence_id").alias("_key_min_seq")
    )
    return (
        batch.join(first, KEY)
        .where(F.col("record_sequence_id") > F.col("_key_min_seq"))
        .select("record_sequence_id", F.lit(DEFERRED).alias("status"))
    )


def _against_stage(batch: DataFrame, stage: DataFrame, cond: Column, status: str) -> DataFrame:
    return (
        batch.join(stage_key_facts(stage), KEY)
        .where(F.coalesce(cond, F.lit(False)))
        .select("record_sequence_id", F.lit(status).alias("status"))
    )


def mark_stale(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Rows whose key's stage row already has an equal or newer source_ts."""
    return _against_stage(batch, stage, F.col("_stage_ts") >= F.col("source_ts"), PASSED)


def mark_tombstoned(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Rows whose key's stage row is soft-deleted (opt-in rule)."""
    return _against_stage(batch, stage, F.col("_stage_deleted"), PASSED)


def defer_busy(batch: DataFrame, stage: DataFrame) -> DataFrame:
    """Rows whose key's stage row has not been taken by the consumer yet."""
    return _against_stage(batch, stage, F.col("_stage_busy"), DEFERRED)


# ---------------------------------------------------------------------------
# Merge
# ---------------------------------------------------------------------------

WINNER_COLUMNS = [
    "object_name",
    "object_id",
    "source",
    "table_name",
    "table_key",
    "source_ts",
    "payload_json",
    "deleted",
    "record_sequence_id",
]


def merge_candidates(classified: DataFrame) -> DataFrame:
    """One winning change per key: its ``Completed`` row with the highest sequence id.

    ``max_by`` is an ordinary aggregate, so it combines map-side before the shuffle.
    """
    other = [c for c in WINNER_COLUMNS if c not in KEY]
    return (
        classified.where(F.col("status") == COMPLETED)
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(*other), F.col("record_sequence_id")).alias("_w"))
        .select(*KEY, *[F.col("_w")[c].alias(c) for c in other])
    )


def latest_change_per_key(batch: DataFrame) -> DataFrame:
    """The highest-sequence row of each key, with no other rule applied."""
    return merge_candidates(batch.withColumn("status", F.lit(COMPLETED)))


def upsert_stage(
    stage: DataFrame,
    changes: DataFrame,
    object_name: str,
    txn_id: int,
    run_ts: datetime,
) -> DataFrame:
    """Write one change per key into stage: update every row of that key and object,
    insert keys the object does not hold, never delete.

    The stage is split instead of full-outer-joined: rows of other keys or
    objects pass through an anti-join on the changed keys, the object's rows
    of changed keys are updated through an inner join, and changes whose key
    found no row are inserted. Change sets are usually far smaller than stage,
    so adaptive execution broadcasts them and the stage is never shuffled.
    """
    obj = F.lit(object_name)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    in_object = F.col("object_name").eqNullSafe(obj)
    ch = changes.select(
        *KEY,
        F.col("object_id").alias("c_object_id"),
        F.col("source_ts").alias("c_source_ts"),
        F.col("payload_json").alias("c_payload_json"),
        F.col("deleted").alias("c_deleted"),
    )
    keys = ch.select(*KEY)
    mine = stage.where(in_object).select(*STAGE_COLUMNS)
    untouched = stage.where(~in_object).select(*STAGE_COLUMNS).unionByName(mine.join(keys, KEY, "left_anti"))
    touched = mine.join(ch, KEY, "inner")
    updated = touched.select(
        "source",
        "object_name",
        "object_id",
        "table_name",
        "table_key",
        F.col("c_source_ts").alias("source_ts"),
        F.col("c_payload_json").alias("payload_json"),
        F.lit(STAGE_PENDING).alias("status"),
        F.col("c_deleted").alias("deleted"),
        "created_ts",
        ts.alias("last_updated"),
        F.lit(txn_id).cast("bigint").alias("txn_id"),
    )
    inserted = ch.join(mine.select(*KEY), KEY, "left_anti").select(
        "source",
        obj.alias("object_name"),
        F.col("c_object_id").alias("object_id"),
        "table_name",
        "table_key",
        F.col("c_source_ts").alias("source_ts"),
        F.col("c_payload_json").alias("payload_json"),
        F.lit(STAGE_PENDING).alias("status"),
        F.col("c_deleted").alias("deleted"),
        ts.alias("created_ts"),
        ts.alias("last_updated"),
        F.lit(txn_id).cast("bigint").alias("txn_id"),
    )
    return untouched.unionByName(updated).unionByName(inserted)


def refresh_tables_present(batch: DataFrame, tables: Sequence[str]) -> list[str]:
    """Refresh tables that have at least one batch row (at most ``len(tables)`` values)."""
    if not tables:
        return []
    rows = batch.where(F.col("table_name").isin(list(tables))).select("table_name").distinct().collect()
    return sorted(r["table_name"] for r in rows)


def clear_tables(stage: DataFrame, object_name: str, tables: Sequence[str]) -> DataFrame:
    """Stage without the object's rows of the given source tables."""
    if not tables:
        return stage
    drop = (F.col("object_name") == object_name) & F.col("table_name").isin(list(tables))
    return stage.where(~F.coalesce(drop, F.lit(False)))


def finalize_batch(classified: DataFrame, merge_succeeded: bool) -> DataFrame:
    """Surviving changes stay ``Completed`` on success, or become ``Error`` on failure."""
    if merge_succeeded:
        return classified
    return classified.withColumn(
        "status", F.when(F.col("status") == COMPLETED, F.lit(ERROR)).otherwise(F.col("status"))
    )


FEED_COLUMNS = [
    "record_sequence_id",
    "object_name",
    "object_id",
    "source",
    "table_name",
    "table_key",
    "source_ts",
    "payload_json",
    "created_ts",
    "last_updated",
    "execution_id",
    "deleted",
    "status",
    "cdc_status",
    "file_name",
]


def change_feed_rows(prestage: DataFrame, object_name: str, run_ts: datetime) -> DataFrame:
    """Rows of the object not fed yet (``cdc_status`` ``UNPROCESSED``), whatever their status."""
    return (
        prestage.where((F.col("object_name") == object_name) & (F.col("cdc_status") == "UNPROCESSED"))
        .withColumn("last_updated", F.lit(run_ts).cast("timestamp_ntz"))
        .select(*FEED_COLUMNS)
    )
