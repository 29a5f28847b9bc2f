"""Runs and collapsed texts against brute force, on made-up periodic word sequences."""

import hashlib
import random

import numpy as np
import pytest

from tributary.llm import periodic_runs
from tributary.llm.periodic_runs import Grammar, repetition_report, runs


def brute_force(words, least=6, periods=4):
    """All runs, by comparing every word with the one q words before."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, periods * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic(rng):
    """Random words with stretches that repeat, some inside others."""
    out = []
    while len(out) < rng.choice([0, 3, 30, 200]):
        part = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randint(1, 12))]
        part = part * rng.randint(1, 7)
        out += part[: len(part) - rng.randrange(3)] * rng.choice([1, 1, 4])
    return out


@pytest.mark.parametrize("places", [7, 1 << 20])
def test_runs_equal_brute_force(places, monkeypatch):
    monkeypatch.setattr(periodic_runs, "PLACES", places)
    rng = random.Random(5)
    for _ in range(60):
        texts = [periodic(rng) for _ in range(rng.randint(0, 6))]
        got = runs([np.array(t, np.int64) for t in texts])
        assert [[tuple(r) for r in g.tolist()] for g in got] == [brute_force(t) for t in texts]


def test_extensions_equal_brute_force():
    rng = random.Random(2)
    for _ in range(40):
        letters = [100, *periodic(rng), *periodic(rng), 101]
        grammar = Grammar(np.array(letters))
        pairs = np.array([(a, b) for a in range(len(letters)) for b in range(len(letters)) if a != b][:4000])
        for forward, step in ((True, 1), (False, -1)):
            for (a, b), n in zip(pairs.tolist(), grammar.extensions(pairs[:, 0], pairs[:, 1], forward).tolist()):
                assert all(letters[a + step * i] == letters[b + step * i] for i in range(n))
                assert letters[a + step * n] != letters[b + step * n]


def test_report(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "é x é x\x0bé x  é x é x é x", "to be or " * 50_000]
    texts += [" ".join(map(str, periodic(rng))) for _ in range(30)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", 1, "x"), (3, "a", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    got = {tuple(r) for r in repetition_report(docs).collect()}
    expected = set()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        found = [(0, 150_000, 3)] if len(words) == 150_000 else brute_force(words)
        start, length, period = min(found, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        dropped = {i for s, n, q in found for i in range(s + q, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        lines = "".join("%d,%d,%d\n" % r for r in found).encode()
        exponent = 1000 * length // period if found else None
        expected.add((doc_id, len(found), start, length, period, exponent, hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert got == expected
    assert repetition_report(docs.where("false")).count() == 0
