"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import saved


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``edges`` (a, b): the smallest node it reaches.

    Alternates two steps that hang every node below a smaller neighbour until the edges are
    stars, which takes a number of rounds logarithmic in the number of nodes. Self-loops and
    repeated edges are fine; no edges give no rows.
    """
    edges = edges.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(spark, edges.distinct(), "edges")
    alone = edges.where("a = b").select("a")
    edges, before = edges.where("a <> b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(spark, _smallest(both).withColumn("least", F.least("a", "least")), "least")
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = saved(spark, edges, "edges")
        hung = edges.join(saved(spark, _smallest(edges), "least"), "a")
        moved = hung.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(spark, hung.select("a", F.col("least").alias("b")).union(moved).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("a")).union(alone).distinct().join(edges.select("a"), "a", "left_anti")
    return edges.union(roots.select("a", F.col("a").alias("b"))).toDF("node", "component")
