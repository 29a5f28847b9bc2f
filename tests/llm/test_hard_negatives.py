"""Hard negatives against scoring all pairs, on made-up vectors with ties, nulls and repeated rows."""

import math
import random

import numpy as np
import pytest

from tributary.llm import hard_negatives as negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, rank string"


def brute_force(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, v in usable:
        if anchor % 10 == 0:
            scored = sorted({(-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in usable if i != anchor})
            for best, positive, _ in [s for s in scored if s[2] == label][:5]:
                inside = [(s, i) for s, i, other in scored if other != label and -30 * best <= -100 * s <= -90 * best][:10]
                out |= {(anchor, positive, rank, i, -best, -s) for rank, (s, i) in enumerate(inside, 1)}
    return out


def rows(rng, n, clustered):
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(5)]
    for i in rng.sample(range(2 * n), n):
        near = rng.choice(centres) if clustered else [0] * 12
        # Few steps, so that many scores tie.
        yield i, rng.choice([0, 1, 1, 1, 2]), [round(x * 4 + rng.choice([-1, 0, 0, 1])) / 4 for x in near]


@pytest.mark.parametrize("clustered, anchors", [(True, 8192), (False, 8192), (True, 9)])
def test_equals_all_pairs(spark, clustered, anchors, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    data = list(rows(random.Random(8), 400, clustered))
    data += [data[0], data[1], (None, 1, data[0][2]), (9001, None, data[0][2]), (9000, 1, None), (9002, 1, [None] * 12), (9003, 1, [math.nan] * 12), (9004, 1, [math.inf] * 12)]
    data += [(9010, 1, [0.0] * 12), (9020, 2, [0.5] * 7), (9030, 2, [])]
    df = spark.createDataFrame([(*r, 1, "x") for r in data], SCHEMA).repartition(3)
    result = negatives.hard_negatives(spark, df, lambda vec_id: vec_id % 10 == 0).collect()
    assert {tuple(r) for r in result} == brute_force(data) and len(result) == len({tuple(r) for r in result}) > 1000


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(spark, empty, lambda vec_id: vec_id % 10 == 0).count() == 0


def test_bounds_hold_and_leave_out_far_vectors():
    rng = np.random.default_rng(1)
    # Vectors around a few centres whose components come in equal stretches.
    centres = np.repeat(rng.integers(-200, 200, (20, 16)), 4, axis=1)
    a, b = (centres[rng.integers(0, 20, 300)] + rng.integers(-9, 9, (300, 64)) for _ in range(2))
    exact = a @ b.T
    for level, left in enumerate((1.0, 0.2)):
        low, high = negatives._bounds(negatives.summaries(a).astype(np.float32), negatives.summaries(b), level)
        assert (low <= exact).all() and (exact <= high).all()
        assert (high >= np.quantile(exact, 0.9)).mean() <= left
