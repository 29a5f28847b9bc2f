"""Landed change files: whole-line reads, file names and new-file detection.

A landed file is a text file of change lines under ``<object>/inbound/`` (and
``<object>/inbound/resend/``). Lines keep their text, 1-based number and file
name, which lineage and reject reports need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root

LINE_COLUMNS = ["file_path", "file_name", "line_number", "full_string"]


def base_file_name(path: Column) -> Column:
    """Base name after the last ``/`` with every ``Current`` removed (case-sensitive).

    ``CUSTOMER_Current_20260610_131830_1.dat`` and its resend copy both give
    ``CUSTOMER__20260610_131830_1.dat``, the name a run records as loaded.
    """
    return F.replace(F.regexp_extract(path, r"[^/]*$", 0), F.lit("Current"), F.lit(""))


def object_folder(object_name: str) -> str:
    """Path fragment of an object's inbound folder, e.g. ``/customer/inbound/``."""
    return f"/{object_name.lower()}/inbound/"


def read_landing_lines(lines: DataFrame) -> DataFrame:
    """Landed lines as (file_path, file_name, line_number, full_string), each line once.

    ``lines`` holds (file_path, line_number, line), one row per line read; a file
    read twice gives exact repeats, which are dropped here. Only files whose
    line numbers repeat can hold repeats, and they are found from the key
    columns alone: just their lines go through the dedup shuffle, while every
    other line (and its payload text) passes through where it was read.
    """
    base = lines.select("file_path", "line_number", "line")
    per_file = base.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("line_number").alias("_numbers")
    )
    repeated = per_file.where(F.col("_rows") > F.col("_numbers")).select("file_path")
    once = base.join(repeated, "file_path", "left_anti")
    deduped = base.join(repeated, "file_path", "left_semi").dropDuplicates(["file_path", "line_number", "line"])
    return once.unionByName(deduped).select(
        "file_path",
        base_file_name(F.col("file_path")).alias("file_name"),
        "line_number",
        F.col("line").alias("full_string"),
    )


def read_landed_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read landed text files whole-line with their 1-based line numbers."""
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )
    return read_landing_lines(number_lines(raw))


def number_lines(raw: DataFrame) -> DataFrame:
    """Number text lines per file: (line, file_path, block_start) to (file_path, line_number, line).

    Line numbers are computed without putting a file into one task: every scan
    split counts its lines and notes its first row id, a small per-split table
    gives each split's offset within its file, and each row adds its position
    inside the split. Row ids rise by one within a task, and a split is read by
    one task in file order, so the numbers are exact for any split size. The
    numbered rows are checkpointed so that both uses of the row id see the same
    values.
    """
    checkpoint_root(raw.sparkSession)
    with_ids = raw.select("line", "file_path", "block_start", F.monotonically_increasing_id().alias("row_id"))
    with_ids = with_ids.checkpoint(eager=True)
    splits = with_ids.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("split_lines")
    )
    by_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn(
        "lines_before", F.coalesce(F.sum("split_lines").over(by_file), F.lit(0))
    ).drop("split_lines")
    return with_ids.join(offsets, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_number"),
        "line",
    )


def object_lines(lines: DataFrame, object_name: str) -> DataFrame:
    """Lines of one object's inbound folders (resend copies included)."""
    return lines.where(F.col("file_path").contains(object_folder(object_name)))


def new_landing_files(lines: DataFrame, prestage: DataFrame, object_name: str) -> DataFrame:
    """Files of the object whose name no earlier run loaded: file_path, file_name, lines.

    ``lines`` are read_landing_lines rows. A name counts as loaded when it
    appears in the change log's file_name.
    """
    loaded = prestage.select("file_name").where(F.col("file_name").isNotNull()).distinct()
    files = (
        object_lines(lines, object_name)
        .groupBy("file_path", "file_name")
        .agg(F.count_distinct("line_number").alias("lines"))
    )
    return files.join(loaded, "file_name", "left_anti").select("file_path", "file_name", "lines")


def run_lines(lines: DataFrame, prestage: DataFrame, object_name: str) -> DataFrame:
    """The lines a run loads: those of the object's files not loaded before."""
    new_files = new_landing_files(lines, prestage, object_name).select("file_path")
    return object_lines(lines, object_name).join(new_files, "file_path", "left_semi")
