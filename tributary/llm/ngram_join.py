"""Near-duplicate classes by Jaccard similarity of word shingles, without comparing all pairs.

The document-by-shingle incidence matrix is multiplied with its transpose in blocks, and only
where a link is possible:

1. Texts with equal shingle sets are one row of the matrix.
2. Similar sets overlap so much that the first shingles of both, in any common order, share
   one. Only columns of these prefixes can make a link. Rare shingles come first in the order, so
   texts that share common phrases hardly ever meet. How rare a shingle is comes from a table of
   fixed size that counts the hashed shingles of all texts; it affects speed alone.
   Texts that meet in a column are paired if the shingles from there on can still give the
   overlap that their sizes need, and their bitmaps, one
   bit per hashed shingle, do not differ in more places than similar sets could. Where very many
   texts meet, each task ties them to one of its own and sends only that one on, so a column
   that holds a third of all texts is never gathered or paired out.
3. Texts that meet, directly or through others, are a family. A family is dealt into blocks of
   bounded size that share a few members. Each block accumulates overlap counts of one row
   against all rows not yet reached, and discards pairs below the overlap that their sizes need.
4. In families of several blocks, texts outside the largest class are multiplied with every
   other block, so no link between different texts is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.components import connected_components
from tributary.llm.shingles import mix, shingle_sets
from tributary.llm.tables import read, saved, split_by_ids, without_ids

# Counters of hashed shingles, in slices that are summed apart. A counter is never below the number
# of texts that hold one of its shingles, whatever the size of the corpus.
COUNTERS, SLICES = 1 << 23, 32
# Prefix entries that one task ties together at a time.
RANGE_ENTRIES = 400_000
# Up to so many texts in a column are paired one by one.
PAIRED_TEXTS = 24
# An entry holds its set's size and its place in the prefix, 32 bits each; the top bit is set
# where it stands for more texts than itself.
STANDS_FOR_MORE = np.uint64(1 << 63)
# Texts in a block; the blocks of one family share about BLOCK_TEXTS / ANCHOR_SHARE texts.
BLOCK_TEXTS = 200
ANCHOR_SHARE = 20


def needed_overlap(n: np.ndarray, m: np.ndarray | int, percent: int) -> np.ndarray:
    """The smallest overlap at which sets of sizes n and m reach the similarity."""
    return -((-percent * (n + m)) // (100 + percent))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles + np.uint64(2)) % np.uint64(COUNTERS)).astype(np.int64)


def prefix(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that similar sets share one of them."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return shingles[np.argsort(counts[_counter(shingles)], kind="stable")[:length]]


def _set_name(shingles: np.ndarray) -> int:
    """A name for a whole set: equal for equal sets."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64)) if len(shingles) else 0


def shingle_counts(slices: DataFrame, shingles: int) -> np.ndarray:
    """All counters, summed over rows (slice, counts) and scaled so that usual ones fit 16 bits."""
    unit = max(1, shingles // COUNTERS // 1000)

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"], batch["counts"]):
                sums[i] = sums.get(i, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
        rows = [(i, np.minimum(s // unit, 65535).astype(np.uint16).tobytes()) for i, s in sums.items()]
        yield pd.DataFrame(rows, columns=["slice", "counts"])

    summed = slices.repartition("slice").mapInPandas(total, "slice int, counts binary").toPandas()
    out = np.zeros((SLICES, COUNTERS // SLICES), np.uint16)
    for i, counts in zip(summed["slice"], summed["counts"]):
        out[i] = np.frombuffer(counts, np.uint16)
    return out.ravel()


def _gathered(keys: np.ndarray, entries: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by column, where long columns have one entry left, and the pairs that tie the others to it."""
    order = np.lexsort((names, keys))
    keys, entries, names = keys[order], entries[order], names[order]
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (names[1:] == names[:-1]) & (entries[1:] == entries[:-1])
    keys, entries, names = keys[~again], entries[~again], names[~again]
    _, first, size = np.unique(keys, return_index=True, return_counts=True)
    more = np.maximum.reduceat(entries, first) >= STANDS_FOR_MORE if len(keys) else np.empty(0, bool)
    long = np.repeat((size > PAIRED_TEXTS) | more & (size > 1), size)
    centre = np.repeat(names[first], size)
    ties = np.unique(np.stack((names, centre), axis=1)[long & (names != centre)], axis=0)
    kept = ~long
    kept[first] = True
    return keys[kept], np.where(long, entries | STANDS_FOR_MORE, entries)[kept], names[kept], ties


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hashed shingle, in a map of at least one bit per shingle; its size is a power of two."""
    size = 1 << max(6, len(shingles).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(mix(shingles + np.uint64(1)) % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits.reshape(-1, 8)).tobytes()


def may_link(a: bytes, n: int, b: bytes, m: int, percent: int) -> bool:
    """Whether sets with these bitmaps and sizes can be similar: each differing bit is at least one differing shingle."""
    small, large = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_or.reduce(large.reshape(-1, len(small)), axis=0)
    return int(np.bitwise_count(small ^ folded).sum()) <= n + m - 2 * int(needed_overlap(n, m, percent))


def _describe(words: int):
    """A row for each text, then the task's counters in a row for each slice."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"], words):
                rows.append((len(shingles), _set_name(shingles), bitmap(shingles)))
                np.add.at(counts, _counter(shingles), np.uint32(1))
            out = pd.DataFrame(rows, columns=["n", "name", "bits"])
            yield out.assign(id=batch["id"].astype("Int64").to_numpy(), slice=None, counts=None)
        slices = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(counts, SLICES)) if part.any()]
        yield pd.DataFrame(slices, columns=["slice", "counts"]).assign(id=None, n=None, name=None, bits=None)

    return run


def _prefixes(percent: int, words: int, counts: Broadcast[np.ndarray], ranges: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, entries, names = [], [], []
            for shingles in shingle_sets(batch["text"], words):
                if len(shingles):
                    keys.append(prefix(shingles, percent, counts.value))
                    entries.append(np.arange(len(keys[-1]), dtype=np.uint64) + np.uint64(len(shingles) << 32))
                    names.append(np.full(len(keys[-1]), _set_name(shingles), np.int64))
            if not keys:
                continue
            keys, entries, names, ties = _gathered(np.concatenate(keys), np.concatenate(entries), np.concatenate(names))
            bounds = np.searchsorted(keys, (np.arange(1, ranges, dtype=np.float64) * (2.0**64 / ranges)).astype(np.uint64))
            parts = [np.split(column, bounds) for column in (keys, entries, names)]
            rows = [(i, k.tobytes(), c.tobytes(), n.tobytes(), b"") for i, (k, c, n) in enumerate(zip(*parts)) if len(k)]
            rows += [(int(t[0, 0]) % ranges, b"", b"", b"", t.tobytes()) for t in np.array_split(ties, -(-len(ties) // 100_000) or 1) if len(t)]
            yield pd.DataFrame(rows, columns=["range", "keys", "entries", "names", "ties"])

    return run


def _meet(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs (a, b) that meet in a column; ``tied`` ones stand for more pairs than themselves."""
    keys, entries, names = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("keys", np.uint64), ("entries", np.uint64), ("names", np.int64)))
    keys, entries, names, ties = _gathered(keys, entries, names)
    ties = np.unique(np.concatenate((ties, np.frombuffer(b"".join(rows["ties"]), np.int64).reshape(-1, 2))), axis=0)
    sizes, places = (entries & ~STANDS_FOR_MORE) >> np.uint64(32), entries & np.uint64(0xFFFFFFFF)
    sizes, rest = sizes.astype(np.int64), (sizes - places).astype(np.int64)
    pairs = [np.empty((0, 2), np.int64)]
    for apart in range(1, PAIRED_TEXTS):
        at = np.flatnonzero(keys[apart:] == keys[:-apart])
        # Shingles before the first shared one are in one set only.
        enough = np.minimum(rest[at], rest[at + apart]) >= needed_overlap(sizes[at], sizes[at + apart], percent)
        pairs.append(np.stack((names[at + apart], names[at]), axis=1)[enough & (names[at] != names[at + apart])])
    pairs = np.unique(np.concatenate(pairs), axis=0)
    both = np.concatenate((ties, pairs))
    return pd.DataFrame({"a": both[:, 0], "b": both[:, 1], "tied": np.arange(len(both)) < len(ties)})


def _possible(percent: int):
    @pandas_udf("boolean")
    def run(a: pd.Series, n: pd.Series, b: pd.Series, m: pd.Series) -> pd.Series:
        return pd.Series([may_link(*pair, percent) for pair in zip(a, n, b, m)], dtype=bool)

    return run


class _Block:
    """Shingle sets as rows of a sparse matrix, to be multiplied with one set at a time."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.rows = np.repeat(np.arange(len(sets)), self.sizes)
        self.columns, self.entries = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_inverse=True)
        self.percent = percent

    def linked(self, shingles: np.ndarray) -> np.ndarray:
        """Whether each row is similar enough to the given set."""
        if not len(self.columns) or not len(shingles):
            return np.zeros(len(self.sizes), bool)
        at = np.minimum(np.searchsorted(self.columns, shingles), len(self.columns) - 1)
        hit = np.zeros(len(self.columns), bool)
        hit[at[self.columns[at] == shingles]] = True
        overlap = np.bincount(self.rows[hit[self.entries]], minlength=len(self.sizes))
        return overlap >= np.maximum(needed_overlap(self.sizes, len(shingles), self.percent), 1)

    def without(self, gone: np.ndarray) -> None:
        keep = ~gone[self.rows]
        self.rows, self.entries = self.rows[keep], self.entries[keep]


def classes_of_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set of its class."""
    block, found = _Block(sets, percent), np.full(len(sets), -1)
    for root in range(len(sets)):
        queue = [root] if found[root] < 0 else []
        found[queue] = root
        while queue:
            near = np.flatnonzero(block.linked(sets[queue.pop()]) & (found < 0))
            found[near] = root
            queue.extend(near.tolist())
            if len(near):
                block.without(found >= 0)
    return found


def _link_blocks(percent: int, words: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anchor", "name"], ascending=[False, True])
        names = rows["name"].to_numpy()
        found = classes_of_block(list(shingle_sets(rows["text"], words)), percent)
        return pd.DataFrame({"a": names, "b": names[found]})

    return run


def _link_rest(percent: int, words: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        probes, others = rows[rows["probe"]], rows[~rows["probe"]]
        block, names, out = _Block(list(shingle_sets(others["text"], words)), percent), others["name"].to_numpy(), []
        for name, shingles in zip(probes["name"], shingle_sets(probes["text"], words)):
            near = names[block.linked(shingles)]
            out.append(pd.DataFrame({"a": name, "b": near}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}).astype("int64")

    return run


def similar_classes(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id) per document.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the smallest id that links reach. A text
    shorter than one shingle is a shingle of its own. Null or empty texts have no shingles and
    link with nothing; a row without id keeps a null class unless linked documents have ids.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = texts.mapInPandas(_describe(words), "id long, n long, name long, bits binary, slice int, counts binary")
    described = saved(spark, described, "shingle-sets")
    sizes = described.where("slice is null").select("id", "n", "name", "bits")
    shingles = sizes.agg(F.sum("n")).first()[0] or 0
    counts = spark.sparkContext.broadcast(shingle_counts(described.where("slice is not null").select("slice", "counts"), shingles))
    entries = shingles * (100 - percent) / 100
    ranges = max(1, round(entries / RANGE_ENTRIES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    prefixes = texts.mapInPandas(_prefixes(percent, words, counts, ranges), "range int, keys binary, entries binary, names binary, ties binary")
    meetings = saved(spark, prefixes.groupBy("range").applyInPandas(lambda rows: _meet(rows, percent), "a long, b long, tied boolean").distinct(), "meetings")
    pairs = meetings.where("not tied").select("a", "b")
    involved = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()
    maps = saved(spark, sizes.join(involved, "name").select("name", "n", "bits").dropDuplicates(["name"]), "bitmaps")
    pairs = pairs.join(maps.toDF("a", "n", "bits_a"), "a").join(maps.toDF("b", "m", "bits_b"), "b")
    pairs = pairs.where(_possible(percent)("bits_a", "n", "bits_b", "m")).select("a", "b")
    families = connected_components(spark, pairs.union(meetings.where("tied").select("a", "b")))
    families = saved(spark, families.toDF("name", "family"), "families")

    first = sizes.join(families, "name").groupBy("name", "family").agg(F.min("id").alias("id"))
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    slot = F.pmod(F.xxhash64("name"), F.col("blocks") * ANCHOR_SHARE)
    members = first.join(blocks, "family").withColumn("anchor", (slot == 0) & (F.col("blocks") > 1))
    members = saved(spark, members.withColumn("block", F.pmod(F.xxhash64("name", F.lit(1)), "blocks")), "members")
    in_families, _ = split_by_ids(texts, "id", members.select("id"))
    sets = saved(spark, in_families.join(members, "id").dropDuplicates(["name"]), "family-texts")

    where = F.when(F.col("anchor"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = sets.withColumn("block", F.explode(where)).groupBy("family", "block").applyInPandas(_link_blocks(percent, words), "a long, b long")
    links = saved(spark, links, "links")
    several = sets.where("blocks > 1")
    if several.head(1):
        found = saved(spark, connected_components(spark, links).toDF("name", "class"), "classes")
        placed = several.join(found, "name")
        counts = placed.groupBy("family", "class").agg(F.count("*").alias("size"))
        largest = saved(spark, counts.groupBy("family").agg(F.max_by("class", F.struct("size", "class")).alias("largest")), "largest")
        placed = placed.join(largest, "family")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        probes = placed.where("class <> largest").withColumn("part", F.col("block")).withColumn("block", every).withColumn("probe", F.lit(True))
        parts = probes.select("family", "part").distinct()
        others = placed.join(parts, "family").withColumn("probe", F.lit(False))
        columns = ["family", "part", "block", "name", "text", "probe"]
        rest = probes.select(columns).union(others.select(columns)).groupBy("family", "part", "block").applyInPandas(_link_rest(percent, words), "a long, b long")
        links = links.union(rest)
    classes = connected_components(spark, links).toDF("name", "class")
    named = saved(spark, sizes.join(classes, "name", "left").withColumn("class", F.coalesce("class", "name")), "named")
    smallest = saved(spark, named.where("n > 0").groupBy("class").agg(F.min("id").alias("component_id")), "smallest")
    linked = named.where("n > 0").join(smallest, "class").select("id", "n", "component_id")
    return linked.union(named.where("n = 0").select("id", "n", "id")).toDF("id", "n_shingles", "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str | None = None) -> DataFrame:
    """Documents without those that have a near copy with a smaller doc_id."""
    classes = similar_classes(spark, docs, "doc_id", "text")
    copies = saved(spark, classes.where("component_id <> id").select(F.col("id").alias("doc_id")), "near-copies")
    return without_ids(docs, "doc_id", copies)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 3-word shingles, similarity of 0.9 or more."""
    return similar_classes(spark, read(spark, tables_dir, "documents"), "doc_id", "text", words=3, percent=90).withColumnRenamed("id", "doc_id")
