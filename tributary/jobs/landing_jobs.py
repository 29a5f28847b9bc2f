"""Jobs over landed lines: reading, both load passes, payload functions and load audits.

Each job takes ``(spark, tables_dir)``; ``tables_dir`` holds the change-log
tables as Parquet (``landing_lines``, ``prestage_log``, ``stage_rows``,
``text_replacements``). The run parameters default to a scheduled run of one
object and can be overridden.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.payload import apply_replacements as apply_rules
from tributary.functions.payload import canonical_json
from tributary.functions.payload import clean_payload as clean_col
from tributary.functions.payload import repair_payload as repair_col
from tributary.functions.timestamps import parse_compact_ts
from tributary.jobs.common import DEFAULT_OBJECT, DEFAULT_RUN_TS, DEFAULT_TXN_ID, tables
from tributary.operators import audit
from tributary.operators.parsing import (
    assign_sequence as assign_sequence_op,
    classify_lines,
    loaded_rows,
    rejected_lines,
    replacement_rules,
)
from tributary.session import new_work_dir
from tributary.sources import archives as archived
from tributary.sources import envelope as env
from tributary.sources import landing


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    (raw,) = tables(spark, tables_dir, "landing_lines")
    return landing.read_landing_lines(raw)


def read_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line once, with file path, file name, number and text."""
    return _lines(spark, tables_dir)


def new_landing_files(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """The object's landed files whose name no earlier run loaded."""
    (pre,) = tables(spark, tables_dir, "prestage_log")
    return landing.new_landing_files(_lines(spark, tables_dir), pre, object_name)


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with exactly nine ``|``-separated fields, as positional columns."""
    return env.read_delimited(_lines(spark, tables_dir))


def split_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line cut into prefix, payload and suffix and their fields."""
    return env.split_envelope(_lines(spark, tables_dir))


def filter_valid_envelope(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Lines whose envelope is valid for the object."""
    return env.filter_valid_envelope(env.split_envelope(_lines(spark, tables_dir)), object_name)


def repair_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass repair of every delimited payload."""
    d = env.read_delimited(_lines(spark, tables_dir))
    return d.select("file_path", "line_number", repair_col(F.col("payload_text")).alias("payload_text"))


def clean_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-pass cleaning of every envelope payload."""
    e = env.split_envelope(_lines(spark, tables_dir)).where(F.col("payload_text").isNotNull())
    return e.select("file_path", "line_number", clean_col(F.col("payload_text")).alias("payload_text"))


def _valid_cleaned(spark: SparkSession, tables_dir: str, object_name: str) -> DataFrame:
    (repl,) = tables(spark, tables_dir, "text_replacements")
    rules = replacement_rules(repl, object_name)
    e = env.split_envelope(_lines(spark, tables_dir))
    kept = e.where(env.envelope_is_valid(F.col("prefix"), F.col("payload_text"), F.col("suffix"), object_name))
    return kept.select(
        "file_path", "line_number", apply_rules(clean_col(F.col("payload_text")), rules).alias("payload_text")
    )


def apply_replacements(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """The object's configured rewrites applied to cleaned second-pass payloads."""
    return _valid_cleaned(spark, tables_dir, object_name)


def parse_payload(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Canonical JSON (or NULL) of every rewritten second-pass payload."""
    v = _valid_cleaned(spark, tables_dir, object_name)
    return v.select("file_path", "line_number", canonical_json(F.col("payload_text")).alias("payload_json"))


def parse_source_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact source timestamps of every delimited line, parsed or NULL."""
    d = env.read_delimited(_lines(spark, tables_dir))
    return d.select("file_path", "line_number", "source_ts_text", parse_compact_ts(F.col("source_ts_text")).alias("source_ts"))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive listing lines: member file, archive file and listing time."""
    from tributary.sources.manifest import read_manifest as read

    return read(_lines(spark, tables_dir))


def _written(spark: SparkSession, name: str, classified: DataFrame) -> DataFrame:
    """Classified lines written once and read back.

    Accepted rows, rejects and logs all filter or group on ``load_pass``; a
    filter over the unwritten plan would be pushed below the projection and
    evaluate the whole two-pass parse again, so every job reads this table.
    """
    path = f"{new_work_dir(spark, name)}/classified"
    classified.write.parquet(path)
    return spark.read.parquet(path)


def _object_classified(spark: SparkSession, tables_dir: str, object_name: str) -> DataFrame:
    (repl,) = tables(spark, tables_dir, "text_replacements")
    rules = replacement_rules(repl, object_name)
    lines = landing.object_lines(_lines(spark, tables_dir), object_name)
    return _written(spark, "load", classify_lines(lines, rules, object_name))


def load_two_pass(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """The object's landed lines as change-log rows; rejected lines go to quarantine.

    The classified lines are written once, then read for both the accepted rows
    and the quarantine, so the lines are parsed a single time.
    """
    classified = _object_classified(spark, tables_dir, object_name)
    work = new_work_dir(spark, "load_two_pass")
    rejected_lines(classified).write.parquet(f"{work}/quarantine")
    return loaded_rows(classified)


ARCHIVED_OBJECTS = ("CUSTOMER", "PRODUCT", "ORDER")


def load_archived_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Changes that landed packed in archives (``landing_archives``), loaded in two passes per object.

    Under ``root``: ``unpacked`` holds every member and line, ``members`` the members with their
    number of lines, ``unreadable`` the archives that gave nothing and why, ``quarantine`` the lines
    that neither pass accepts, and ``prestage_log`` the accepted changes, which are returned.
    """
    archives, replacements = tables(spark, tables_dir, "landing_archives", "text_replacements")
    root = root or new_work_dir(spark, "archived-changes")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    unpacked = written("unpacked", archived.unpack_archives(archives))
    written("unreadable", unpacked.where(F.col("reason").isNotNull()).select("archive_path", "reason"))
    written("members", unpacked.where(F.col("reason").isNull()).groupBy("archive_path", "member_file").agg(F.count("line_number").alias("lines")))
    # A line's file is its archive here, and its file name the member.
    lines = unpacked.where(F.col("line_number").isNotNull()).select(
        F.col("archive_path").alias("file_path"), F.col("member_file").alias("file_name"), "line_number", F.col("line").alias("full_string")
    )
    of_objects = [
        classify_lines(landing.object_lines(lines, name), replacement_rules(replacements, name), name) for name in ARCHIVED_OBJECTS
    ]
    classified = written("classified", reduce(DataFrame.unionByName, of_objects))
    names = {"file_path": "archive_path", "file_name": "member_file"}
    written("quarantine", rejected_lines(classified).withColumnsRenamed(names))
    changes = loaded_rows(classified).withColumnsRenamed(names)
    return written("prestage_log", changes.select("archive_path", *[c for c in changes.columns if c != "archive_path"]))


def assign_sequence(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """Sequence ids for newly loaded rows, above every id in the change log."""
    (pre,) = tables(spark, tables_dir, "prestage_log")
    top = pre.agg(F.max("record_sequence_id")).first()[0] or 0
    loaded = loaded_rows(_object_classified(spark, tables_dir, object_name))
    return assign_sequence_op(loaded, int(top)).select("file_path", "line_number", "record_sequence_id")


# ---------------------------------------------------------------------------
# Audits of one run's landed input
# ---------------------------------------------------------------------------


def _run_classified(spark: SparkSession, tables_dir: str, object_name: str) -> DataFrame:
    pre, repl = tables(spark, tables_dir, "prestage_log", "text_replacements")
    rules = replacement_rules(repl, object_name)
    lines = landing.run_lines(_lines(spark, tables_dir), pre, object_name)
    return _written(spark, "run", classify_lines(lines, rules, object_name))


def landing_counts(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """A run's landed lines, lines with a plausible envelope, and files."""
    (pre,) = tables(spark, tables_dir, "prestage_log")
    return audit.landing_counts(landing.run_lines(_lines(spark, tables_dir), pre, object_name), object_name)


def pass_counts(spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT) -> DataFrame:
    """How many of a run's lines each pass took, and what pass 1 left over."""
    return audit.pass_counts(_run_classified(spark, tables_dir, object_name))


def file_log(
    spark: SparkSession, tables_dir: str, object_name: str = DEFAULT_OBJECT, txn_id: int = DEFAULT_TXN_ID
) -> DataFrame:
    """Per file name and source table: lines seen and rows loaded in the run."""
    return audit.file_log(_run_classified(spark, tables_dir, object_name), object_name, txn_id)


def rejected_records(
    spark: SparkSession,
    tables_dir: str,
    object_name: str = DEFAULT_OBJECT,
    txn_id: int = DEFAULT_TXN_ID,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """A run's rejected lines with reasons, written to a quarantine table and read back."""
    rejects = audit.rejected_records(rejected_lines(_run_classified(spark, tables_dir, object_name)), object_name, txn_id, run_ts)
    path = f"{new_work_dir(spark, 'quarantine')}/rejects"
    rejects.write.parquet(path)
    return spark.read.parquet(path)


__all__ = [
    "read_landing_lines",
    "new_landing_files",
    "read_delimited",
    "split_envelope",
    "filter_valid_envelope",
    "repair_payload",
    "clean_payload",
    "apply_replacements",
    "parse_payload",
    "parse_source_ts",
    "read_manifest",
    "load_two_pass",
    "assign_sequence",
    "landing_counts",
    "pass_counts",
    "file_log",
    "rejected_records",
]
