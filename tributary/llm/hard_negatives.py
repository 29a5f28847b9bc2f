"""Mines hard negatives: rows of another label that come near an anchor, though not as near as its positives.

Every vector is stored with the mean and the deviation of each of its segments. The product of two
vectors lies within the sum of their means' products plus or minus the deviations' products, so
these bounds tell which pairs can matter. Few wide segments are looked at first, then more narrow
ones for the blocks that are left, and only what remains is scored exactly.

Anchors are a query set: they go to all tasks in parts of bounded size, and each task returns the
best rows it holds for each anchor, so the work is split by rows and no pair is shuffled that
could not be in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import saved

# Anchors that go to the tasks at a time.
ANCHORS = 8192
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these hundredths of its positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Segments of a vector, from wide to narrow.
SEGMENTS = (4, 16)
# Rounding of stored means and deviations moves a bound by less than this part of the vectors' lengths.
ROUNDING = 1e-6
FOUND = "anchor_id long, vec_id long, score long"


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null for vectors with null or non-finite components, and null ones."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Per vector and number of segments: each segment's mean and deviation, times the root of its length."""
    out = []
    for segments in SEGMENTS:
        for part in np.array_split(vectors.astype(float), min(segments, max(vectors.shape[1], 1)), axis=1):
            root = np.sqrt(max(part.shape[1], 1))
            out += [part.sum(axis=1) / root, (part.std(axis=1) if part.shape[1] else part.sum(axis=1)) * root]
    return np.stack(out, axis=1)


def _stacked(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two integer matrices; floats are faster wherever they hold them exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


class Anchors:
    """A part of the anchors, with the windows in which each one looks for scores."""

    def __init__(self, rows: pd.DataFrame, size: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = _stacked(rows["vector"], size)
        self.summaries = summaries(self.vectors)
        # No bounds: the best scores of all. One column per window.
        self.least = np.full((len(rows), 1), np.iinfo(np.int64).min)
        self.most = np.full((len(rows), 1), np.iinfo(np.int64).max)

    def look_below(self, positives: pd.DataFrame) -> None:
        """Takes the windows below the scores of positives (anchor_id, place from 1, score)."""
        self.least, self.most = np.ones((len(self.ids), POSITIVES), np.int64), np.zeros((len(self.ids), POSITIVES), np.int64)
        order = np.argsort(self.ids)
        row = order[np.searchsorted(self.ids, positives["anchor_id"], sorter=order)]
        score, column = positives["score"].to_numpy(np.int64), positives["place"].to_numpy(np.int64) - 1
        self.least[row, column] = -(-LEAST_PERCENT * score // 100)
        self.most[row, column] = MOST_PERCENT * score // 100


def _bounds(rows: np.ndarray, anchors: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible product of every row and anchor, by the segments of a level."""
    ends = np.cumsum([0, *(2 * s for s in SEGMENTS)])
    a, b = rows[:, ends[level] : ends[level + 1]], anchors[:, ends[level] : ends[level + 1]]
    middle = a[:, 0::2] @ b[:, 0::2].T
    around = a[:, 1::2] @ b[:, 1::2].T + ROUNDING * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)) + ROUNDING
    return middle - around, middle + around


class Best:
    """The best rows met so far for each anchor, and the scores that later rows must reach."""

    def __init__(self, anchors: Anchors, keep: int):
        self.anchors, self.keep = anchors, keep
        self.found = np.empty((3, 0), np.int64)
        self.waiting: list[np.ndarray] = []
        self.least, self.most = anchors.least.min(axis=1), anchors.most.max(axis=1)

    def add(self, ids: np.ndarray, vectors: np.ndarray, sums: np.ndarray, chosen: np.ndarray) -> None:
        """Looks through rows for the ``chosen`` anchors."""
        for level in range(len(SEGMENTS)):
            if not len(ids) or not len(chosen):
                return
            low, high = _bounds(sums, self.anchors.summaries[chosen], level)
            open_ = (high >= self.least[chosen]) & (low <= self.most[chosen])
            rows = open_.any(axis=1)
            ids, vectors, sums, chosen = ids[rows], vectors[rows], sums[rows], chosen[open_.any(axis=0)]
        scores = _products(vectors, self.anchors.vectors[chosen])
        row, column = np.nonzero((scores >= self.least[chosen]) & (scores <= self.most[chosen]) & (ids[:, None] != self.anchors.ids[chosen]))
        self.waiting.append(np.stack((chosen[column], -scores[row, column], ids[row])))
        if sum(w.shape[1] for w in self.waiting) > 4 * self.keep * len(self.least) + 100_000:
            self.trim()

    def trim(self) -> None:
        """Drops what is not among the best of any window. Rows equal in id and score count once."""
        found = np.unique(np.concatenate((self.found, *self.waiting), axis=1), axis=1)
        anchor, score, kept = found[0], -found[1], np.zeros(found.shape[1], bool)
        reached = np.full(self.anchors.least.shape, np.iinfo(np.int64).max)
        begins = np.searchsorted(anchor, anchor)
        for window in range(reached.shape[1]):
            inside = (score >= self.anchors.least[anchor, window]) & (score <= self.anchors.most[anchor, window])
            before = np.concatenate(([0], np.cumsum(inside)))
            place = before[1:] - before[begins]
            kept |= inside & (place <= self.keep)
            reached[:, window] = self.anchors.least[:, window]
            last = inside & (place == self.keep)
            reached[anchor[last], window] = score[last]
        # A window without any possible score asks for nothing.
        possible = self.anchors.least <= self.anchors.most
        self.least = np.where(possible, reached, np.iinfo(np.int64).max).min(axis=1)
        self.found, self.waiting = found[:, kept], []

    def rows(self) -> pd.DataFrame:
        self.trim()
        return pd.DataFrame({"anchor_id": self.anchors.ids[self.found[0]], "vec_id": self.found[2], "score": -self.found[1]})


def _searched(vectors: DataFrame, anchors: Anchors, size: int, keep: int, same_label: bool) -> DataFrame:
    """The best rows of each task for each anchor, of the anchor's label or of all others."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = shared.value
        best = Best(anchors, keep)
        for batch in batches:
            matrix, sums = _stacked(batch["vector"], size), np.stack(batch["summary"].to_numpy()) if len(batch) else np.empty((0, 1))
            ids, labels = batch["vec_id"].to_numpy(np.int64), batch["label"].to_numpy(np.int64)
            for label in np.unique(labels):
                mine = labels == label
                chosen = np.flatnonzero((anchors.labels == label) == same_label)
                for part in range(0, len(chosen), 1024):
                    best.add(ids[mine], matrix[mine], sums[mine], chosen[part : part + 1024])
        yield best.rows()

    return vectors.mapInPandas(run, FOUND)


def _ranked(found: DataFrame, keys: list[str], name: str, keep: int) -> DataFrame:
    place = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn(name, F.row_number().over(place)).where(F.col(name) <= keep)


def hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Callable[[Column], Column]) -> DataFrame:
    """Negatives for each positive of each anchor, from rows (vec_id, label, embedding).

    A score is the product of two vectors of whole numbers (see ``whole_vector``). An anchor's
    positives are its 5 best other rows of the same label; each gets the 10 best rows of other
    labels that score 30 to 90 percent of what it does, or all where there are fewer. Ties go to
    the smaller vec_id. Rows with a null id, label or vector, or with a null or non-finite
    component, take no part; shorter vectors count as ending in zeros. Where rows repeat an
    anchor's id, the least of them is the anchor; rows equal in id and score count once.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole_vector(F.col("embedding")).alias("vector")).dropna()
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 0

    @pandas_udf("array<float>")
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(summaries(_stacked(batch, size)).astype(np.float32)), dtype=object)

    vectors = saved(spark, usable.withColumn("summary", summary("vector")), "vectors")
    anchors = vectors.where(is_anchor(F.col("vec_id"))).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    anchors = saved(spark, anchors, "anchors")
    parts, out = -(-anchors.count() // ANCHORS), []
    for part in range(max(parts, 1)):
        chosen = Anchors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))) == part).toPandas(), size)
        positives = saved(spark, _ranked(_searched(vectors, chosen, size, POSITIVES, True), ["anchor_id"], "place", POSITIVES), "positives")
        chosen.look_below(positives.toPandas())
        found = _searched(vectors, chosen, size, NEGATIVES, False)
        # Five rows per anchor of this part at most.
        goals = F.broadcast(positives.select(F.col("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
        percent = 100 * F.col("score")
        inside = percent.between(LEAST_PERCENT * F.col("positive_score"), MOST_PERCENT * F.col("positive_score"))
        pairs = found.distinct().join(goals, "anchor_id").where(inside)
        out.append(saved(spark, _ranked(pairs, ["anchor_id", "positive_id", "positive_score"], "rank", NEGATIVES), "negatives"))
    return reduce(DataFrame.union, out).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
