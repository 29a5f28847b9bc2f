"""Where a CDC deployment keeps its tables, one folder per table and run.

Every run writes its outputs under ``<root>/<table>/run=<run id>``: the rows it
loaded into the change log, the outcomes of the rows it claimed, the new stage
snapshot, the change feed and the audit tables. The run summary is written last;
a run without one is unfinished and is ignored by readers, and restarting it
with the same run id overwrites its own folders, so no row is written twice.

Only the claimed rows' new statuses are written, not the whole change log: the
current log is the base log plus every finished run's loaded rows, with the
latest outcome of each sequence id laid over it.

Stage is dealt into buckets by a hash of the record key. A run writes the buckets it
changes, and a list that names for each bucket the run whose files hold it; files of
other buckets stay as they are. Buckets no run has written yet are read from the base
stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tributary.operators.cdc import KEY, STAGE_COLUMNS

PRESTAGE_COLUMNS = [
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
    "execution_id",
    "txn_id",
    "file_name",
    "line_number",
    "created_ts",
    "last_updated",
    "cdc_status",
    "cdc_exec_id",
]
OUTCOME_COLUMNS = ["record_sequence_id", "status", "execution_id", "txn_id", "last_updated"]
FEED_MARK_COLUMNS = ["record_sequence_id", "cdc_status", "cdc_exec_id"]
STAGE_BUCKETS = 16
VERSION_SCHEMA = "bucket int, holder bigint, number bigint"


class CdcWarehouse:
    """Run-versioned tables on top of a base change log and stage.

    ``stage_buckets`` must stay the same for a root that holds runs.
    """

    def __init__(self, spark: SparkSession, root: str, base_prestage: DataFrame, base_stage: DataFrame, stage_buckets: int = STAGE_BUCKETS):
        self.spark = spark
        self.root = root
        self.base_prestage = base_prestage.select(*PRESTAGE_COLUMNS)
        self.base_stage = base_stage.select(*STAGE_COLUMNS)
        self.stage_buckets = stage_buckets
        self._finished: list[int] | None = None
        self._held: dict[int, dict[int, int]] = {}

    # -- paths and I/O ------------------------------------------------------
    def path(self, table: str, txn_id: int | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if txn_id is None else os.path.join(base, f"run={int(txn_id)}")

    def write(self, table: str, txn_id: int, df: DataFrame) -> DataFrame:
        """Replace this run's folder of ``table`` and return the rows read back."""
        self._finished = None if table == "run_summary" else self._finished
        df.write.mode("overwrite").parquet(self.path(table, txn_id))
        return self.read(table, txn_id)

    def read(self, table: str, txn_id: int) -> DataFrame:
        """A run's own rows of a table; for ``stage``, the whole stage as the run left it."""
        if table == "stage":
            return self._stage(self._holders(txn_id))
        return self.spark.read.parquet(self.path(table, txn_id))

    def read_runs(self, table: str, txn_ids: list[int]) -> DataFrame | None:
        """Rows of ``table`` written by the given runs, with their ``run`` folder column."""
        paths = [self.path(table, t) for t in txn_ids if self._exists(table, t)]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)

    def _exists(self, table: str, txn_id: int) -> bool:
        try:
            self.spark.read.parquet(self.path(table, txn_id)).schema
            return True
        except AnalysisException:
            return False

    # -- run bookkeeping ------------------------------------------------------
    def finished_runs(self) -> list[int]:
        """Run ids that wrote their summary, in the order in which they wrote stage.

        Read once and again after each write of a summary; ``reload`` also sees what others wrote.
        """
        if self._finished is None:
            try:
                summaries = self.spark.read.schema("txn_id bigint").parquet(self.path("run_summary")).select(F.col("txn_id").alias("run"))
                versions = self.spark.read.schema(f"{VERSION_SCHEMA}, run bigint").parquet(self.path("stage_versions")).where("bucket is null")
                rows = versions.select("run", "number").join(F.broadcast(summaries), "run", "left_semi").collect()
            except AnalysisException:
                rows = []
            self._finished = [int(r["run"]) for r in sorted(rows, key=lambda r: r["number"])]
        return self._finished

    def reload(self) -> None:
        """Forget which runs are finished, as another session may have written to the same folder."""
        self._finished, self._held = None, {}

    def is_finished(self, txn_id: int) -> bool:
        return int(txn_id) in self.finished_runs()

    def commit_external_stage(self, version: int, stage: DataFrame, label: str, buckets: list[int] | None = None) -> None:
        """Record a stage changed outside a run, e.g. statuses set by the downstream
        consumer, so that the next run reads it as the current stage.

        With ``buckets``, rows of all others are as they were.
        """
        from datetime import datetime

        from tributary.operators.audit import run_summary_row

        self.write_stage(version, stage, list(range(self.stage_buckets)) if buckets is None else buckets)
        now = datetime.now()
        self.write("run_summary", version, run_summary_row(self.spark, label, version, {}, now, now))

    # -- stage ------------------------------------------------------------------
    def bucket(self) -> Column:
        """The stage bucket of a row's record key."""
        return F.pmod(F.xxhash64(*KEY), F.lit(self.stage_buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Stage buckets that rows with a record key fall into."""
        return sorted(r[0] for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def _holders(self, txn_id: int | None) -> dict[int, int]:
        """For each bucket written so far, the run whose files hold it after the given run."""
        if txn_id is None:
            return {}
        if txn_id not in self._held:
            rows = self.spark.read.schema(VERSION_SCHEMA).parquet(self.path("stage_versions", txn_id)).collect()
            self._held[txn_id] = {r["bucket"]: r["holder"] for r in rows if r["bucket"] is not None}
        return self._held[txn_id]

    def _stage(self, holders: dict[int, int], buckets: list[int] | None = None) -> DataFrame:
        wanted = range(self.stage_buckets) if buckets is None else buckets
        by_run: dict[int, list[int]] = {}
        for b in wanted:
            by_run.setdefault(holders.get(b), []).append(b)
        unwritten = by_run.pop(None, [])
        out = self.base_stage
        if len(unwritten) < self.stage_buckets:
            out = out.where(self.bucket().isin(unwritten)) if unwritten else out.where("false")
        if by_run:
            held = F.lit(False)
            for run, of_run in by_run.items():
                held = held | (F.col("run") == run) & F.col("bucket").isin(of_run)
            schema = T.StructType([*self.base_stage.schema.fields, T.StructField("run", T.LongType()), T.StructField("bucket", T.IntegerType())])
            written = self.spark.read.schema(schema).option("basePath", self.path("stage")).parquet(*[self.path("stage", r) for r in by_run])
            written = written.where(held).select(*STAGE_COLUMNS)
            out = out.unionByName(written) if unwritten else written
        return out

    def write_stage(self, txn_id: int, rows: DataFrame, buckets: list[int]) -> None:
        """Write the run's version of the given buckets; ``rows`` of others are left out.

        The version becomes current when the run's summary is written.
        """
        runs = [t for t in self.finished_runs() if t != txn_id]
        holders = self._holders(runs[-1] if runs else None) | {b: int(txn_id) for b in buckets}
        if buckets:
            placed = rows.select(*STAGE_COLUMNS, self.bucket().alias("bucket")).where(F.col("bucket").isin(buckets))
            placed.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(self.path("stage", txn_id))
        # The row without bucket numbers the versions; the clock doesn't matter.
        last = self.spark.read.schema(VERSION_SCHEMA).parquet(self.path("stage_versions", runs[-1])).agg(F.max("number")).first()[0] if runs else 0
        versions = [(None, None, last + 1), *((b, run, None) for b, run in holders.items())]
        self._held[int(txn_id)] = holders
        self.spark.createDataFrame(versions, VERSION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.path("stage_versions", txn_id))

    # -- current state ----------------------------------------------------------
    def current_prestage(self, exclude_txn: int | None = None) -> DataFrame:
        """Base log plus finished runs' loaded rows, with their latest outcomes applied."""
        runs = [t for t in self.finished_runs() if t != exclude_txn]
        if not runs:
            return self.base_prestage
        order = {t: i for i, t in enumerate(runs)}
        log = self.base_prestage
        loaded = self.read_runs("log", runs)
        if loaded is not None:
            log = log.unionByName(loaded.select(*PRESTAGE_COLUMNS))
        log = _overlay(log, self.read_runs("outcomes", runs), OUTCOME_COLUMNS, order, "_o")
        log = _overlay(log, self.read_runs("feed_marks", runs), FEED_MARK_COLUMNS, order, "_m")
        return log.select(*PRESTAGE_COLUMNS)

    def stage_history(self) -> DataFrame:
        """Every stage row a finished run wrote itself, with that run's id.

        The buckets a run writes also carry rows it left unchanged; only rows whose
        ``txn_id`` is the run's own are versions it wrote. One row per version:
        run, record key, object, payload, delete flag, source_ts, last_updated.
        """
        stages = self.read_runs("stage", [t for t in self.finished_runs() if t > 0])
        cols = "run bigint, object_name string, source string, table_name string, table_key string, payload_json string, deleted string, source_ts timestamp_ntz, last_updated timestamp_ntz"
        if stages is None:
            return self.spark.createDataFrame([], cols)
        return stages.where(F.col("txn_id") == F.col("run")).select(
            F.col("run").cast("bigint").alias("run"),
            "object_name",
            "source",
            "table_name",
            "table_key",
            "payload_json",
            "deleted",
            "source_ts",
            "last_updated",
        )

    def current_stage(self, exclude_txn: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Stage as the last finished run left it, or only some buckets of it."""
        runs = [t for t in self.finished_runs() if t != exclude_txn]
        return self._stage(self._holders(runs[-1] if runs else None), buckets)


def _overlay(log: DataFrame, updates: DataFrame | None, columns: list[str], order: dict, tag: str) -> DataFrame:
    """Lay the latest update per sequence id (by run order) over the log's columns.

    Run order comes from a table with one row per finished run; its measured size
    decides how it is joined.
    """
    if updates is None:
        return log
    spark = updates.sparkSession
    ranks = spark.createDataFrame([(int(t), int(i)) for t, i in order.items()], "run bigint, _rank int")
    fields = [c for c in columns if c != "record_sequence_id"]
    latest = (
        updates.withColumn("run", F.col("run").cast("bigint"))
        .join(ranks, "run")
        .groupBy("record_sequence_id")
        .agg(F.max_by(F.struct(*fields), F.col("_rank")).alias(tag))
    )
    joined = log.join(latest, "record_sequence_id", "left")
    return joined.withColumns(
        {c: F.when(F.col(tag).isNotNull(), F.col(f"{tag}.{c}")).otherwise(F.col(c)) for c in fields}
    ).drop(tag)
