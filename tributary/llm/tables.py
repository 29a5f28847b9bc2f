"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import new_work_dir


# Rows that go to Python at a time while a table is written; texts are far larger than usual rows.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back.

    Later steps then survive lost executors without repeating the work before this point.
    """
    path = new_work_dir(spark, name)
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


# Bits of the map that tells which rows may have a partner: 2^26 bits are 8 MB, however many ids are in it.
MAP_BITS = 1 << 26


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``ids`` (one column), and rows where it certainly is not.

    A bitmap of hashed ids is broadcast, so a following join shuffles few of the other rows.
    Rows with a null are among the latter.
    """
    hashed = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(MAP_BITS)) + 1
    ids = ids.toDF(column).where(F.col(column).isNotNull()).select(hashed.alias("_hash"))
    maps = ids.groupBy(F.bitmap_bucket_number("_hash").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_hash")).alias("_bits"))
    place = F.bitmap_bit_position(hashed)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.col(column).isNotNull() & (F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1)
    placed = rows.join(F.broadcast(maps), F.bitmap_bucket_number(hashed) == F.col("_bucket"), "left")
    possible = F.coalesce(is_set, F.lit(False))
    return placed.where(possible).select(rows.columns), placed.where(~possible).select(rows.columns)


def without_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not among ``ids`` (one column of that name); rows with a null stay."""
    possible, others = split_by_ids(rows, column, ids)
    return possible.join(ids, column, "left_anti").select(rows.columns).union(others)
