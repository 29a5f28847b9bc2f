"""Copying a source table into a target: sliced full loads and incremental loads.

Layout under a job's folder (on the shared storage the cluster checkpoints to):

``slices/load=<n>/slice_id=<i>``   slices of the n-th full load, which are the published version
``parts/part=<run>``               rows added by incremental loads
``published``                      one row per load: what it published, and the watermark after it

A full load lands every slice in one distributed write partitioned by slice. It becomes the target
once a row in ``published`` names it, which is written only when the slices hold exactly the
source's rows; until then the previous version stays. That one row also holds the job's watermark,
so a stop at any point leaves either both or none. A load that stopped can be resumed: slices that
did not land, or whose source rows have changed since, are extracted again. Incremental loads add
parts to the current version, which readers see as one table.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.slicing import SliceRange, assign_slices
from tributary.operators.watermarks import JobSpec, next_watermark, reconcile_counts, _empty_wm_schema


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


PUBLISHED_SCHEMA = (
    "number bigint, run_id string, kind string, load bigint, version string, slices array<int>, columns string, "
    f"source_rows bigint, target_rows bigint, status string, mark struct<{_empty_wm_schema()}>"
)


@dataclass
class LoadReport:
    job_id: int
    run_id: str
    source_rows: int = 0
    target_rows: int = 0
    status: str = "PENDING"
    published: str | None = None
    reextracted: list[int] = field(default_factory=list)


class ReplicationTarget:
    """Folders of one job's copy of a source table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _numbers(self, folder: str, name: str) -> list[int]:
        """Numbers of the sub-folders ``name=<number>``."""
        path = os.path.join(self.root, folder)
        if not _exists(self.spark, path):
            return []
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(jpath)
        names = [f.getPath().getName() for f in found]
        return [int(n.split("=")[1]) for n in names if n.startswith(f"{name}=")]

    @property
    def load(self) -> int:
        """Number of the full load in progress: one that landed slices and is not published, or else a new one."""
        done = {r["load"] for r in self.published()}
        newest = max(self._numbers("slices", "load"), default=0)
        return newest if newest and newest not in done else max([newest, *(n for n in done if n)]) + 1

    @property
    def slices_dir(self) -> str:
        """Folder of the slices of the full load in progress."""
        return self.load_dir(self.load)

    def load_dir(self, load: int) -> str:
        return os.path.join(self.root, "slices", f"load={load}")

    def part_dir(self, run_id: str) -> str:
        return os.path.join(self.root, "parts", f"part={run_id}")

    # -- landing ------------------------------------------------------------------
    def land_slices(self, source: DataFrame, column: str, ranges: list[SliceRange], only: list[int] | None = None, load: int | None = None) -> None:
        """Write the source's rows into one folder per slice, in one distributed job.

        ``only`` lands just those slices, replacing their folders (dynamic
        partition overwrite) and leaving every other slice folder as it is.
        """
        rows = assign_slices(source, column, ranges)
        if only is not None:
            rows = rows.where(F.col("slice_id").isin([int(s) for s in only]))
        path = self.load_dir(self.load if load is None else load)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice_id").parquet(path)

    def landed(self, schema_of: DataFrame, load: int | None = None) -> DataFrame:
        """Landed slice rows with their slice_id (empty when nothing landed)."""
        schema = T.StructType(list(schema_of.schema.fields) + [T.StructField("slice_id", T.IntegerType())])
        path = self.load_dir(self.load if load is None else load)
        if not _exists(self.spark, path) or not self._numbers(os.path.relpath(path, self.root), "slice_id"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- publishing -----------------------------------------------------------------
    def published(self) -> list:
        """Successful loads in order: number, kind (``full`` or ``part``), load, version folder and watermark."""
        path = os.path.join(self.root, "published")
        if not _exists(self.spark, path):
            return []
        rows = self.spark.read.schema(PUBLISHED_SCHEMA).parquet(path).where("status = 'SUCCESS'").collect()
        return sorted(rows, key=lambda r: r["number"])

    def _current(self) -> list:
        """What makes up the target: the newest full version and the parts added since."""
        rows = self.published()
        full = max((i for i, r in enumerate(rows) if r["kind"] == "full"), default=0)
        return rows[full:]

    def current_version(self) -> str | None:
        return next((r["version"] for r in self._current()), None)

    def record(self, report: LoadReport, kind: str, version: str, columns: T.StructType, mark: tuple | None, load: int | None = None, slices: list[int] | None = None) -> None:
        """Publish a load and its watermark in one row; a load whose counts differ is only noted."""
        number = max((r["number"] for r in self.published()), default=0) + 1
        mark = mark if report.status == "SUCCESS" else None
        row = (number, report.run_id, kind, load, version, slices, columns.json(), report.source_rows, report.target_rows, report.status, mark)
        self.spark.createDataFrame([row], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "published"))

    def _read(self, published) -> DataFrame:
        columns = T.StructType.fromJson(json.loads(published["columns"]))
        if published["slices"] is None:
            return self.spark.read.schema(columns).parquet(published["version"])
        with_slice = T.StructType([*columns.fields, T.StructField("slice_id", T.IntegerType())])
        rows = self.spark.read.schema(with_slice).parquet(published["version"])
        return rows.where(F.col("slice_id").isin(published["slices"])).select(columns.names)

    def read_current(self, key: str | None = None) -> DataFrame:
        """The published target. With ``key``, rows of later parts replace earlier rows of their key."""
        versions = self._current()
        if not versions:
            raise RuntimeError(f"nothing has been published under {self.root}")
        out = self._read(versions[0])
        for version in versions[1:]:
            part = self._read(version)
            out = (out.join(part.select(key), key, "left_anti") if key else out).unionByName(part)
        return out

    def read_watermark(self) -> DataFrame:
        """The newest watermark; no row before the first one."""
        marks = [r["mark"] for r in self.published() if r["mark"] is not None]
        return self.spark.createDataFrame(marks[-1:], _empty_wm_schema())


def missing_slices(planned: DataFrame, landed: DataFrame, *key: str) -> DataFrame:
    """Planned slices whose landed rows differ from the planned ones, as sets of ``key`` values.

    Planned and landed (key, slice_id) rows are unioned and aggregated per key,
    then per slice: one shuffle with map-side combining and no join.
    Returns slice_id, planned_rows, landed_rows for every slice that is not done.
    """
    p = planned.select(*key, "slice_id", F.lit(1).alias("_p"), F.lit(0).alias("_l"))
    l = landed.select(*key, "slice_id", F.lit(0).alias("_p"), F.lit(1).alias("_l"))
    per_key = p.unionByName(l).groupBy("slice_id", *key).agg(F.sum("_p").alias("_p"), F.sum("_l").alias("_l"))
    per_slice = per_key.groupBy("slice_id").agg(
        F.sum("_p").cast("bigint").alias("planned_rows"),
        F.sum("_l").cast("bigint").alias("landed_rows"),
        F.count_if((F.col("_p") != 1) | (F.col("_l") != 1)).alias("_bad"),
    )
    return per_slice.where((F.col("_bad") > 0) & (F.col("planned_rows") > 0)).select("slice_id", "planned_rows", "landed_rows")


def changed_slices(planned: DataFrame, landed: DataFrame) -> tuple[list[int], list[int]]:
    """All planned slices, and those whose landed rows differ from the planned ones.

    Both sides have the same columns and slice_id. Row counts and sums of row hashes, which don't
    depend on the order of rows, are compared per slice, so no keys are shuffled.
    """

    def sums(rows: DataFrame) -> DataFrame:
        content = F.xxhash64(*[F.col(c) for c in planned.columns if c != "slice_id"])
        again = F.xxhash64(content, F.lit(1)).cast("decimal(38,0)")
        return rows.groupBy("slice_id").agg(F.struct(F.count(F.lit(1)), F.sum(content.cast("decimal(38,0)")), F.sum(again)).alias("sums"))

    expected = {r["slice_id"]: tuple(r["sums"]) for r in sums(planned).collect()}
    found = {r["slice_id"]: tuple(r["sums"]) for r in sums(landed).collect()}
    return sorted(expected), sorted(s for s, of_slice in expected.items() if found.get(s) != of_slice)


def full_load(
    spark: SparkSession,
    target: ReplicationTarget,
    source: DataFrame,
    job: JobSpec | None,
    job_id: int,
    column: str,
    ranges: list[SliceRange],
    new_max=None,
    resume: bool = False,
) -> LoadReport:
    """Sliced full load: land (or, on resume, complete) the slices, compare counts, then publish
    them together with the watermark of a first load.

    With a new mark, rows that arrive above it during the load are left to the next one. A resume
    goes on with the newest load unless that was published; the rows' content tells which of its
    slices still equal the source.
    """
    if job is not None and new_max is not None:
        source = source.where(F.col(job.column).isNull() | (F.col(job.column) <= F.lit(new_max)))
    load, todo = target.load, []
    begun = load in target._numbers("slices", "load")
    if resume and begun:
        slices, todo = changed_slices(assign_slices(source, column, ranges), target.landed(source, load))
        if todo:
            target.land_slices(source, column, ranges, only=todo, load=load)
    else:
        load += begun
        target.land_slices(source, column, ranges, load=load)
        slices = target._numbers(os.path.join("slices", f"load={load}"), "slice_id")
    landed = target.landed(source, load).where(F.col("slice_id").isin(slices))
    check = reconcile_counts(spark, job_id, source, landed).first()
    report = LoadReport(job_id, uuid.uuid4().hex[:12], int(check["source_rows"]), int(check["target_rows"]), check["status"], reextracted=todo)
    if report.source_rows != report.target_rows:
        report.status = "WARNING"
    mark = None
    if job is not None and new_max is not None:
        mark = next_watermark(JobSpec(job.job_id, job.column, job.kind, None, False, None, None, {}), new_max)
    target.record(report, "full", target.load_dir(load), source.schema, mark, load, slices)
    report.published = target.current_version()
    return report


def incremental_load(
    spark: SparkSession,
    target: ReplicationTarget,
    source: DataFrame,
    job: JobSpec,
    new_max,
    extract: DataFrame,
) -> tuple[LoadReport, DataFrame]:
    """Add the extracted rows to the published target and advance the watermark, both at once and
    only when the target holds at least the source's rows.

    A source without any mark leaves the watermark as it is.
    """
    run_id = uuid.uuid4().hex[:12]
    path = target.part_dir(run_id)
    extract.write.parquet(path)
    appended = spark.read.schema(extract.schema).parquet(path)
    check = reconcile_counts(spark, job.job_id, extract, appended).first()
    report = LoadReport(job.job_id, run_id, int(check["source_rows"]), int(check["target_rows"]), check["status"], path)
    target.record(report, "part", path, extract.schema, None if new_max is None else next_watermark(job, new_max))
    return report, appended
