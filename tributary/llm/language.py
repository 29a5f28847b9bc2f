"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three letters by rank. A text gets
the language whose profile is nearest by out-of-place distance: how far each of the text's own
most frequent n-grams is from its rank in the profile.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.samples import fold
from tributary.llm.shingles import mix
from tributary.llm.tables import read, saved

PROFILE_SIZE = 400
GROUP_CHARS = 100_000
# Counts of n-grams that a task holds before it passes on their sums.
HELD_COUNTS = 2_000_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        text = " " + (text or "").lower()
        if group and size + len(text) > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text's letter n-grams: text positions, n-gram hashes (32 bits) and counts.

    Anything but letters counts as one kind of word border.
    """
    codes = np.frombuffer(" ".join(texts).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in texts])[: len(codes)]
    found, gram = [], np.zeros(len(codes), np.uint64)
    for n in range(1, 4):
        gram = gram[: len(codes) - n + 1] * np.uint64(0x110000) + codes[n - 1 :]
        full = ((codes[: len(gram)] > 0) | (codes[n - 1 :] > 0)) & (owner[: len(gram)] == owner[n - 1 :])
        found.append(owner[: len(gram)][full] << np.uint64(32) | mix(gram[full] + np.uint64(n << 61)) >> np.uint64(32))
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


def learn_profiles(examples: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language, by rank, from rows (text, lang)."""

    def sums(held: dict[str, list[pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for lang, counts in held.items():
            yield pd.concat(counts).groupby("gram", as_index=False).sum().assign(lang=lang)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for group in _groups(rows["text"]):
                    _, grams, counts = ngram_counts(group)
                    held[lang].append(pd.DataFrame({"gram": grams, "n": counts}))
                    size += len(grams)
                    if size > HELD_COUNTS:
                        yield from sums(held)
                        held, size = defaultdict(list), 0
        yield from sums(held)

    totals = examples.select("text", "lang").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values(["lang", "rank"])
    return {lang: rows["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def distances(texts: list[str], profiles: list[np.ndarray], size: int = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Mean out-of-place distance (0 to 1) of each text to each profile, and its number of n-grams used."""
    owner, grams, counts = ngram_counts(texts)
    order = np.lexsort((grams, -counts, owner))
    owner, grams = owner[order], grams[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    owner, grams, rank = owner[rank < size], grams[rank < size], rank[rank < size]
    used = np.bincount(owner, minlength=len(texts))
    out = np.ones((len(texts), len(profiles)))
    for i, profile in enumerate(profiles):
        order = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile[order], grams), len(profile) - 1)
        moved = np.where(profile[order][at] == grams, np.abs(order[at] - rank), size)
        out[:, i] = np.bincount(owner, moved, len(texts)) / np.maximum(used * size, 1)
    return out, used


def nearest(texts: Iterable[str | None], profiles: dict[str, np.ndarray]) -> pd.DataFrame:
    """Columns lang, score and distance for each text, as ``language_of`` gives them."""
    names, found = np.array([*profiles, UNKNOWN]), [pd.DataFrame({"lang": [], "score": [], "distance": []})]
    for group in _groups(texts):
        far, used = distances(group, list(profiles.values()))
        far = np.column_stack((far, np.ones((len(group), 2))))
        lang = names[np.where(used > 0, far.argmin(axis=1), len(profiles))]
        two = np.sort(far, axis=1)[:, :2]
        lead = np.where(used > 0, (two[:, 1] - two[:, 0]) / np.maximum(two[:, 1], 1e-9), 0.0)
        found.append(pd.DataFrame({"lang": lang, "score": lead, "distance": np.where(used > 0, two[:, 0], 1.0)}))
    return pd.concat(found[1:] or found, ignore_index=True)


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct (lang, score, distance): the nearest profile, its lead over the next and its distance, from 0 to 1.

    Texts that are null, or have no letter, are of unknown language with score 0 and distance 1,
    and so are all texts where there are no profiles.
    """

    @pandas_udf("lang string, score double, distance double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield nearest(batch, profiles)

    return run(text)


def profiles_of(docs: DataFrame, folds: int = 5) -> dict[str, np.ndarray]:
    """Profiles from all documents that have a text and a language, leaving out fold 0."""
    return learn_profiles(docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id"), folds) != 0)))


def distance_limits(found: DataFrame) -> DataFrame:
    """How far texts of each language may be from its profile: rows (near_lang, limit).

    ``found`` has each text's label ``lang`` and what ``language_of`` gives for it as ``found``.
    The limit is the greatest distance of all rightly recognised labelled texts, and one standard
    deviation more, as texts without a label can lie a little further out.
    """
    right = found.where((F.col("found.lang") == F.col("lang")) & (F.col("found.distance") < 1))
    distance = F.col("found.distance")
    return right.groupBy(F.col("lang").alias("near_lang")).agg((F.max(distance) + F.stddev_pop(distance)).alias("limit"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str | None = None) -> DataFrame:
    """Documents whose text has a recognisable language.

    A text further from its nearest profile than texts of that language are is of another
    language, unless its own label agrees. Where no document has a language there is nothing to
    compare with, and all texts with a letter stay.
    """
    profiles = profiles_of(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Written first: limits and conditions read the languages, which would else be found again for each.
    found = saved(spark, docs.withColumn("found", language_of(F.col("text"), profiles)), "found-languages")
    near = found.join(F.broadcast(distance_limits(found)), F.col("found.lang") == F.col("near_lang"), "left")
    agrees = F.col("found.lang") == F.col("lang")
    return near.where((F.col("found.distance") < 1) & ((F.col("found.distance") <= F.col("limit")) | agrees)).select(docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; fold 0 of 5 is held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), language_of(F.col("text"), profiles_of(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
