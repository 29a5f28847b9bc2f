"""Deterministic splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The CRC-32 of the id's decimal text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by a hash of ``key``; all rows where there are fewer."""
    counts = rows.groupBy(label).count().withColumn("share", F.lit(float(per_label)) / F.col("count")).drop("count")
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(counts), label).where(place < F.col("share")).drop("share")
