"""Checking a published copy against its source row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys on which source and target disagree, which equal row counts can hide.

    ``finding`` is MISSING (only in the source), EXTRA (only in the target), REPEATED (several
    target rows) or CHANGED; then ``changed_columns`` names the differing columns in the source's
    order. NULLs are equal to each other and differ from values; texts compare exactly. ``key``
    is unique in the source, and both sides have the same columns.

    Both sides are aggregated together by key, in one shuffle without a join, and long values
    travel as digests.
    """
    fields = [f for f in source.schema.fields if f.name != key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        digested = (T.StringType, T.BinaryType)
        values = [(F.sha2(F.col(f.name), 256) if isinstance(f.dataType, digested) else F.col(f.name)).alias(f.name) for f in fields]
        return rows.select(F.col(key).alias("key"), F.struct(F.lit(True).alias("is row"), *values).alias(name))

    both = side(source, "source").unionByName(side(target, "target"), allowMissingColumns=True)
    compared = both.groupBy("key").agg(F.max("source").alias("source"), F.max("target").alias("target"), F.count("target").alias("copies"))
    differing = [F.when(~F.col("source")[f.name].eqNullSafe(F.col("target")[f.name]), F.lit(f.name)) for f in fields]
    finding = (
        F.when(F.col("target").isNull(), "MISSING")
        .when(F.col("source").isNull(), "EXTRA")
        .when(F.col("copies") > 1, "REPEATED")
        .when(F.col("changed") != "", "CHANGED")
    )
    found = compared.withColumn("changed", F.concat_ws(",", *differing)).withColumn("finding", finding)
    changed = F.when(F.col("finding") == "CHANGED", F.col("changed")).alias("changed_columns")
    return found.where(F.col("finding").isNotNull()).select(F.col("key").alias(key), "finding", changed)
