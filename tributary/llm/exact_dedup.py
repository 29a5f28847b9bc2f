"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed length. Distinct blocks are sorted into integer names;
then adjacent pairs of names are named again, until one name is left per text. Texts of equally
many blocks have the same last name only if they are equal, so no hash decides.

Blocks travel as 128-bit keys. Grouping the blocks themselves proves first that no two
different blocks share a key; should two ever do so, keys of another seed are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read, saved, split_by_ids, without_ids

BLOCK_CHARS = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def _blocks(text: Column) -> Column:
    cut = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % BLOCK_CHARS), F.lit(0))
    return F.when(F.size(cut) > 0, cut).otherwise(F.array(F.lit("")))


def _with_names(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with ``name``, an integer that is the same where all keys are, in place of the keys."""
    distinct = rows.select(keys).distinct().sortWithinPartitions(keys)
    names = saved(spark, distinct.withColumn("name", F.monotonically_increasing_id() + 1), "names")
    return rows.join(names, keys).drop(*keys)


def _keyed_blocks(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Rows (row, id, digest, position, k1, k2), one per block, whose keys are proven to be free of collisions."""
    seed = 0
    while True:
        keys = [F.xxhash64(F.lit(seed + i), F.col("block")).alias(f"k{i + 1}") for i in range(2)]
        cut = texts.select(F.explode(_blocks(normalised(F.col("text")))).alias("block"))
        clash = cut.groupBy(*keys).agg(F.min("block").alias("a"), F.max("block").alias("b")).where("a <> b")
        if not clash.head(1):
            break
        seed += 2
    whole = texts.select(F.monotonically_increasing_id().alias("row"), "id", normalised(F.col("text")).alias("text"))
    named = whole.select("row", "id", F.sha2("text", 256).alias("digest"), F.posexplode(_blocks(F.col("text"))).alias("position", "block"))
    first = F.when(F.col("position") == 0, F.col("digest")).alias("digest")
    return saved(spark, named.select("row", "id", first, F.col("position").cast("long"), *keys), "blocks")


def name_texts(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (id, digest, blocks, name) per document; (blocks, name) is equal exactly for equal texts.

    ``digest`` is the SHA-256 of the normalised text in lower-case hexadecimal.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = saved(spark, _with_names(spark, _keyed_blocks(spark, texts), ["k1", "k2"]), "named")
    lengths = rows.groupBy("row").agg(F.count("*").alias("blocks"))
    done = saved(spark, lengths.where("blocks > 1"), "lengths")
    longest = done.agg(F.max("blocks")).first()[0] or 1
    several = rows.join(done, "row")
    single = rows.join(done, "row", "left_anti").select("id", "digest", F.lit(1).cast("long").alias("blocks"), "name")
    span = 1
    while span < longest:
        half = F.col("position") % 2
        pairs = several.groupBy("row", "blocks", F.expr("position div 2").alias("position")).agg(
            F.max("id").alias("id"),
            F.max("digest").alias("digest"),
            F.max(F.when(half == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(0)).alias("right"),
        )
        several = saved(spark, _with_names(spark, saved(spark, pairs, "pairs"), ["left", "right"]), "named")
        span *= 2
    return single.union(several.select("id", "digest", "blocks", "name"))


def copy_groups(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row (id, keep_id, group_size, kept, digest) per document.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts
    the row with the largest id stays. Rows that repeat that id stay together; null ids lose to
    any other. An empty table gives no rows.
    """
    named = saved(spark, name_texts(spark, docs, id_col, text_col), "texts")
    groups = named.groupBy("blocks", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    joined = named.join(saved(spark, groups, "groups"), ["blocks", "name"])
    return joined.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str | None = None) -> DataFrame:
    """Documents without those that equal one with a larger doc_id.

    Of rows that repeat both doc_id and text, one stays; rows without doc_id all stay.
    """
    dropped = copy_groups(spark, docs, "doc_id", "text").where("not kept").select(F.col("id").alias("doc_id"))
    kept = without_ids(docs, "doc_id", saved(spark, dropped, "copies"))
    repeated = saved(spark, docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.head(1):
        return kept
    several, others = split_by_ids(kept, "doc_id", repeated)
    once = several.withColumn("_digest", F.sha2(normalised(F.col("text")), 256)).dropDuplicates(["doc_id", "_digest"])
    return once.select(docs.columns).union(others)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when exact copies go, and the SHA-256 of every normalised text."""
    groups = copy_groups(spark, read(spark, tables_dir, "documents"), "doc_id", "text")
    return groups.toDF("doc_id", "keep_id", "group_size", "kept", "text_sha256")
