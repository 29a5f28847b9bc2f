"""Selects documents that resemble good text by importance resampling.

Words and word pairs are hashed to buckets. The bucket frequencies of texts labelled as good and
those of all texts are two generative models; a document's importance is the mean log ratio of
its n-grams under them. Gumbel noise makes the top k by noisy importance a weighted random sample
without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.samples import bounded_sample
from tributary.llm.shingles import grouped, shingle_hashes, word_hashes
from tributary.llm.tables import read, saved

BUCKETS = 1 << 16
TARGET_TEXTS = 20_000
KEPT_SHARE = 0.85
# Mean log ratios are multiplied by this before noise of scale 1 is added.
SHARPNESS = 20.0


def _ngram_buckets(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For groups of texts: buckets of their words and word pairs, the text each is from, and the number of texts."""
    for group in grouped(texts):
        lengths = np.fromiter((len(t) + 1 for t in group), np.int64, len(group))
        words, starts = word_hashes(b" ".join(group))
        owner = np.searchsorted(np.cumsum(lengths), starts, side="right")
        pairs = shingle_hashes(words, 2)[: max(len(words) - 1, 0)]
        same = owner[1:] == owner[:-1]
        hashes = np.concatenate((words, pairs[same]))
        yield (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((owner, owner[:-1][same] if len(owner) else owner)), len(group)


def bucket_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed relative frequency of each n-gram bucket over all rows (text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in _ngram_buckets(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    sums = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.ones(BUCKETS)
    out[sums["bucket"].to_numpy(np.int64)] += sums["n"].to_numpy(np.int64)
    return out / out.sum()


def importance(text: Column, target: np.ndarray, raw: np.ndarray) -> Column:
    """Mean log ratio of each text's n-grams under the two models; 0 for null and empty texts."""
    ratio = np.log(target) - np.log(raw)

    @pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [np.bincount(owner, ratio[buckets], n) / np.maximum(np.bincount(owner, minlength=n), 1) for buckets, owner, n in _ngram_buckets(batch)]
            yield pd.Series(np.concatenate(out) if out else [], dtype=float)

    return run(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of a non-negative bigint column, found 16 bits at a time from small counts."""
    if k <= 0:
        return None
    prefix = 0
    for shift in (48, 32, 16, 0):
        part = rows.where(F.shiftrightunsigned(column, shift + 16) == prefix) if shift < 48 else rows
        counts = part.groupBy(F.shiftrightunsigned(column, shift).alias("top")).count().orderBy(F.desc("top")).collect()
        for row in counts:
            if row["count"] >= k:
                prefix = row["top"]
                break
            k -= row["count"]
        else:
            return None
    return prefix


def resample(spark: SparkSession, docs: DataFrame, target_texts: DataFrame, share: float = KEPT_SHARE, seed: int = 0) -> DataFrame:
    """One row (doc_id, log_weight, selected) per document (doc_id, text); ``share`` of all rows are selected.

    Noise depends on doc_id and ``seed`` alone. Rows equal in weight and noise are selected
    together. An empty target table selects at random.
    """
    weighed = docs.select("doc_id", importance(F.col("text"), bucket_frequencies(target_texts), bucket_frequencies(docs)).alias("log_weight"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform))
    place = ((F.greatest(F.least(noisy, F.lit(1e3)), F.lit(-1e3)) + 1e3) * 1e12).cast("long")
    weighed = saved(spark, weighed.withColumn("place", place), "weights")
    least = kth_largest(weighed, "place", round(weighed.count() * share))
    return weighed.select("doc_id", "log_weight", (F.col("place") >= least if least is not None else F.lit(False)).alias("selected"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document against texts labelled as good, and whether it is in the sample."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    good = read(spark, tables_dir, "labels").where("quality = 1").select("doc_id", "quality")
    # The sample's size is fixed, so its ids go to all tasks and no text is shuffled.
    return resample(spark, docs, docs.join(F.broadcast(bounded_sample(good, "doc_id", "quality", TARGET_TEXTS)), "doc_id"))
