"""Range slicing of a source table: split-column profiling, bucket bounds, disjoint ranges.

A large table is copied in slices, each selected by a range predicate on one
split column. Exact equal-count bounds need the sorted values, and a global
``ntile`` or ``rank`` window runs in a single task. Here the sort is done on a
value histogram instead:

1. ``groupBy(value).count()`` combines map-side, so repeated values cost nothing;
2. the histogram is range-partitioned by ``orderBy`` and its partition index
   materialised with a reliable checkpoint;
3. each partition's row total (one row per partition) gives its offset, and a
   window *inside* each partition adds the running count;

so every value learns how many rows lie below it without funnelling the table
through one task. Bucket edges are then read off with ordinary aggregates.

Only values near a bucket edge matter for that. A quantile sketch brackets the edges first, and
all values between two brackets are counted as one, so a unique column of a large table is neither
sorted nor saved. Where a sketch missed an edge, the whole histogram decides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import checkpoint_root

VALUE = "value"
UPPER = "upper"

# Rank error of the sketch as a share of the rows is the inverse of this.
SKETCH_ACCURACY = 10_000
# Standard error of estimated distinct counts when a split column is chosen.
SPLIT_ERROR = 0.01


# ---------------------------------------------------------------------------
# The value histogram with rows below each value
# ---------------------------------------------------------------------------


def edge_brackets(df: DataFrame, column: str, n: int) -> list[tuple]:
    """For each inner edge of ``n`` equal buckets, two values between which it very likely lies.

    One scan with a mergeable sketch; no brackets for types without one, such as text.
    """
    kind = df.schema[column].dataType
    if n < 2 or not isinstance(kind, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        return []
    margin = 2 / SKETCH_ACCURACY
    shares = [min(max(b / n + side, 0.0), 1.0) for b in range(1, n) for side in (-margin, margin)]
    values = df.agg(F.percentile_approx(F.col(column), shares, SKETCH_ACCURACY)).first()[0]
    return list(zip(values[::2], values[1::2])) if values else []


def value_histogram(df: DataFrame, column: str, brackets: Sequence[tuple] = ()) -> DataFrame:
    """Distinct non-NULL values of ``column`` with ``cnt`` (rows holding it),
    ``below`` (rows with a smaller value) and ``n_rows`` (all non-NULL rows).

    With ``brackets``, in rising order, all values between two of them are one row, from ``value``
    to ``upper``; otherwise both are the same.
    """
    checkpoint_root(df.sparkSession)
    value = F.col(column)
    gap, inside = None, None
    for i, (low, high) in enumerate(brackets):
        gap = (F if gap is None else gap).when(value < F.lit(low), F.lit(i)).when(value <= F.lit(high), F.lit(-1))
    if gap is not None:
        gap = gap.otherwise(F.lit(len(brackets)))
        inside = F.when(gap == -1, value)
    keys = [value.alias("_exact")] if gap is None else [gap.alias("_gap"), inside.alias("_exact")]
    hist = df.where(value.isNotNull()).groupBy(*keys).agg(
        F.min(value).alias(VALUE), F.max(value).alias(UPPER), F.count(F.lit(1)).alias("cnt")
    ).select(VALUE, UPPER, "cnt")
    ranged = hist.orderBy(VALUE).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(F.sum("cnt").alias("_part_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per histogram partition, so these windows and the broadcast stay
    # as small as the partition count, whatever the table size.
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_part_rows").over(Window.partitionBy()).alias("n_rows"),
    )
    inside = Window.partitionBy("_pid").orderBy(VALUE).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .select(
            VALUE,
            UPPER,
            "cnt",
            (F.col("_offset") + F.coalesce(F.sum("cnt").over(inside), F.lit(0))).alias("below"),
            "n_rows",
        )
    )


def edge_histogram(df: DataFrame, column: str, n: int, bucket_of: Callable[[Column], Column]) -> DataFrame:
    """The value histogram, exact wherever a bucket ends and coarse between, with the first and last
    bucket of each row's values. ``bucket_of`` gives the bucket of a 0-based row index."""

    def with_buckets(brackets: list[tuple]) -> DataFrame:
        ends = {"_first": bucket_of(F.col("below")).cast("int"), "_last": bucket_of(F.col("below") + F.col("cnt") - 1).cast("int")}
        return value_histogram(df, column, brackets).withColumns(ends)

    brackets = edge_brackets(df, column, n)
    found = with_buckets(brackets)
    missed = (F.col(VALUE) != F.col(UPPER)) & (F.col("_first") != F.col("_last"))
    return with_buckets([]) if brackets and not found.where(missed).isEmpty() else found


# ---------------------------------------------------------------------------
# Bucket bounds
# ---------------------------------------------------------------------------


def ntile_bounds(df: DataFrame, column: str, n: int) -> DataFrame:
    """Bounds of ``n`` equal-count buckets over the sorted non-NULL values.

    Sizes differ by at most one and the first ``N mod n`` buckets hold the extra
    row, as SQL ``ntile`` does; a value may span buckets. Returns one row per
    non-empty bucket: bucket (1..n), min_value, max_value, rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    q = F.floor(F.col("n_rows") / n)
    r = F.col("n_rows") - q * n

    def bucket_of(index: Column) -> Column:
        big = r * (q + 1)
        return F.when(index < big, F.floor(index / (q + 1))).otherwise(r + F.floor((index - big) / F.nullif(q, F.lit(0))))

    per_bucket = edge_histogram(df, column, n, bucket_of).select(
        VALUE,
        UPPER,
        q.alias("q"),
        r.alias("r"),
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("_b"),
    )
    size = F.col("q") + F.when(F.col("_b") < F.col("r"), 1).otherwise(0)
    return (
        per_bucket.groupBy("_b")
        .agg(F.min(VALUE).alias("min_value"), F.max(UPPER).alias("max_value"), F.first(size).alias("rows"))
        .select((F.col("_b") + 1).cast("int").alias("bucket"), "min_value", "max_value", F.col("rows").cast("bigint").alias("rows"))
    )


def rank_bounds(df: DataFrame, column: str, n: int) -> DataFrame:
    """Buckets that keep equal values together: bucket = ((rank - 1) * n) div count.

    ``rank`` is 1 plus the rows with a smaller value. ``n`` stays fixed and empty
    buckets give no row. Returns bucket (0..n-1), min_value, max_value, rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    h = edge_histogram(df, column, n, lambda index: F.floor(index * n / F.col("n_rows")))
    return h.groupBy(F.col("_first").alias("bucket")).agg(
        F.min(VALUE).alias("min_value"), F.max(UPPER).alias("max_value"), F.sum("cnt").cast("bigint").alias("rows")
    )


def approx_ntile_bounds(df: DataFrame, column: str, n: int, accuracy: int = 10_000) -> DataFrame:
    """Approximate cut points of ``n`` buckets: bucket b = 1..n-1 and its upper_value.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no sort or
    histogram is needed; the rank error is about ``1 / accuracy`` of the rows.
    """
    cuts = [b / n for b in range(1, n)]
    sketch = df.agg(F.percentile_approx(F.col(column), cuts, accuracy).alias("_cuts"))
    return sketch.select(F.posexplode("_cuts").alias("_i", "upper_value")).select(
        (F.col("_i") + 1).cast("int").alias("bucket"), "upper_value"
    )


# ---------------------------------------------------------------------------
# Ranges and slices
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class SliceRange:
    """A half-open range ``(lower, upper]``; ``None`` is an open end."""

    slice_id: int
    lower: object
    upper: object


def disjoint_ranges(bounds: DataFrame) -> DataFrame:
    """Disjoint ranges from bucket bounds: (previous max, max], open at both ends.

    ``bounds`` has one row per non-empty bucket (``bucket``, ``max_value``) and at
    most n rows, so the ordering window is tiny. Empty ranges are dropped and the
    rest numbered from 1. Returns slice_id, lower_exclusive, upper_inclusive.
    """
    order = Window.orderBy("bucket")
    ranged = bounds.select(
        "bucket",
        F.lag("max_value").over(order).alias("lower_exclusive"),
        F.when(F.lead("bucket").over(order).isNotNull(), F.col("max_value")).alias("upper_inclusive"),
    )
    kept = ranged.where(
        F.col("lower_exclusive").isNull()
        | F.col("upper_inclusive").isNull()
        | (F.col("lower_exclusive") != F.col("upper_inclusive"))
    )
    return kept.select(
        F.row_number().over(Window.orderBy("bucket")).cast("int").alias("slice_id"),
        "lower_exclusive",
        "upper_inclusive",
    )


def collect_ranges(ranges: DataFrame) -> list[SliceRange]:
    """The ranges as Python values; there are at most n of them (n <= a few hundred)."""
    rows = ranges.orderBy("slice_id").collect()
    return [SliceRange(int(r["slice_id"]), r["lower_exclusive"], r["upper_inclusive"]) for r in rows]


def range_predicate(col: Column, rng: SliceRange) -> Column:
    """``lower < col <= upper`` with open ends always holding; NULL never matches."""
    cond = col.isNotNull()
    if rng.lower is not None:
        cond = cond & (col > F.lit(rng.lower))
    if rng.upper is not None:
        cond = cond & (col <= F.lit(rng.upper))
    return cond


def range_sql(column: str, rng: SliceRange) -> str:
    """The same predicate as SQL text, for sources that take a WHERE clause."""

    def lit(v) -> str:
        if isinstance(v, str):
            return "'" + v.replace("'", "''") + "'"
        if hasattr(v, "isoformat"):
            return f"TIMESTAMP '{v.isoformat(sep=' ')}'" if hasattr(v, "hour") else f"DATE '{v.isoformat()}'"
        return str(v)

    parts = [f"{column} IS NOT NULL"]
    if rng.lower is not None:
        parts.append(f"{column} > {lit(rng.lower)}")
    if rng.upper is not None:
        parts.append(f"{column} <= {lit(rng.upper)}")
    return " AND ".join(parts)


def slice_id_expr(col: Column, ranges: list[SliceRange]) -> Column:
    """Slice of a value: the range holding it, 0 for NULL.

    A ``when`` chain over at most n ranges stays inside generated code; it is
    cheaper than a range join for the slice counts that replication uses.
    """
    out = F.when(col.isNull(), F.lit(0))
    for rng in ranges:
        out = out.when(range_predicate(col, rng), F.lit(rng.slice_id))
    return out.cast("int")


def assign_slices(df: DataFrame, column: str, ranges: list[SliceRange]) -> DataFrame:
    """Every row with its ``slice_id``; NULL split values go to slice 0."""
    return df.withColumn("slice_id", slice_id_expr(F.col(column), ranges))


def slice_counts(
    df: DataFrame, column: str, ranges: DataFrame, table_name: str, split_column: str
) -> DataFrame:
    """Bounds and landed row count of every range, plus slice 0 when NULLs exist."""
    ranges_list = collect_ranges(ranges)
    counted = assign_slices(df.select(column), column, ranges_list).groupBy("slice_id").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    planned = ranges.select(
        F.col("slice_id"), F.col("lower_exclusive").alias("min_value"), F.col("upper_inclusive").alias("max_value")
    )
    joined = planned.join(counted, "slice_id", "full_outer")
    return joined.where((F.col("slice_id") != 0) | (F.col("row_count") > 0)).select(
        F.lit(table_name).alias("table_name"),
        F.lit(split_column).alias("split_column"),
        F.col("slice_id").cast("int").alias("split_id"),
        "min_value",
        "max_value",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


# ---------------------------------------------------------------------------
# Split-column choice
# ---------------------------------------------------------------------------

SPLITTABLE = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)


def _profile(df: DataFrame, distinct_of) -> DataFrame:
    fields = df.schema.fields
    aggs = []
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        aggs.append(distinct_of(F.col(f.name)).alias(f"d_{f.name}"))
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"n_{f.name}").cast("bigint").alias("nulls"),
                    F.col(f"d_{f.name}").cast("bigint").alias("distinct_values"),
                    F.lit(isinstance(f.dataType, SPLITTABLE)).alias("_typed"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return row.select(stacked.alias("_c")).select("_c.*")


def choose_split_column(df: DataFrame) -> DataFrame:
    """Every column's NULL and exact distinct counts, and the rank of eligible columns.

    Eligible: no NULL and a numeric, date, timestamp or text type. Rank 1 (most
    distinct values, ties by position) is the split column. All counts come from
    one aggregate over the table.
    """
    prof = _profile(df, F.count_distinct)
    eligible = F.col("_typed") & (F.col("nulls") == 0)
    order = Window.partitionBy(eligible).orderBy(F.col("distinct_values").desc(), F.col("position"))
    return prof.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        "nulls",
        "distinct_values",
        eligible.alias("eligible"),
        F.when(eligible, F.row_number().over(order)).cast("int").alias("rank"),
    )


def approx_split_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact NULL counts and HyperLogLog++ distinct estimates per column (one pass, no shuffle of values)."""
    prof = _profile(df, lambda c: F.approx_count_distinct(c, rsd))
    return prof.select(
        "column_name", F.col("position").cast("int").alias("position"), "nulls", F.col("distinct_values").alias("approx_distinct")
    )


def best_split_column(df: DataFrame) -> str:
    """Name of the rank-1 column of ``choose_split_column``, without exact counts of every column.

    One scan estimates all distinct counts with mergeable sketches. Only columns whose estimate is
    within the sketches' error of the best are then counted exactly, each on its own.
    """
    estimates = _profile(df, lambda c: F.approx_count_distinct(c, SPLIT_ERROR)).where(F.col("_typed") & (F.col("nulls") == 0))
    found = estimates.orderBy("position").select("column_name", "distinct_values").collect()
    if not found:
        raise ValueError("no column is fit to split the table")
    # Both estimates may be off, by five standard errors at most for all practical purposes.
    close = max(r["distinct_values"] for r in found) * (1 - 5 * SPLIT_ERROR) / (1 + 5 * SPLIT_ERROR)
    rivals = [r["column_name"] for r in found if r["distinct_values"] >= close]
    if len(rivals) == 1:
        return rivals[0]
    return max(rivals, key=lambda name: df.select(name).distinct().count())


def split_plan(df: DataFrame, n: int, column: str | None = None) -> DataFrame:
    """Split column, rank-bucket bounds and disjoint ranges with their row counts.

    Returns split_column, slice_id, lower_exclusive, upper_inclusive (bigint) and
    rows (values inside the range).
    """
    column = column or best_split_column(df)
    ranges = disjoint_ranges(rank_bounds(df, column, n))
    ranges_list = collect_ranges(ranges)
    counts = assign_slices(df.select(column), column, ranges_list).where(F.col("slice_id") > 0).groupBy("slice_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return ranges.join(counts, "slice_id", "left").select(
        F.lit(column).alias("split_column"),
        "slice_id",
        F.col("lower_exclusive").cast("bigint").alias("lower_exclusive"),
        F.col("upper_inclusive").cast("bigint").alias("upper_inclusive"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def slice_skew(df: DataFrame, column: str, slice_counts: list[int]) -> DataFrame:
    """How balanced equal-value-preserving slices of ``column`` would be, per slice count.

    One value histogram serves every slice count: each value's rank bucket is
    computed for all counts at once. Returns split_column, slice_count, slices
    (non-empty buckets), largest_slice_rows and largest_share (of non-NULL rows).
    A hot value keeps its rows together, so its share shows up here.
    """
    h = value_histogram(df, column)
    per_n = h.select("cnt", "below", "n_rows", F.explode(F.array(*[F.lit(int(n)) for n in slice_counts])).alias("slice_count"))
    buckets = per_n.groupBy("slice_count", F.floor(F.col("below") * F.col("slice_count") / F.col("n_rows")).alias("_b")).agg(
        F.sum("cnt").alias("_rows"), F.first("n_rows").alias("n_rows")
    )
    return buckets.groupBy("slice_count").agg(
        F.count(F.lit(1)).alias("slices"),
        F.max("_rows").cast("bigint").alias("largest_slice_rows"),
        (F.max("_rows") / F.first("n_rows")).alias("largest_share"),
    ).select(F.lit(column).alias("split_column"), F.col("slice_count").cast("int"), "slices", "largest_slice_rows", "largest_share")
