"""Finds stretches of text that repeat with a fixed period, and collapses them to one period.

The words of many texts are compressed into a grammar by recompression: blocks of one symbol and
pairs of unlike symbols are replaced by new symbols in turns, until one symbol is left. Symbols
depend only on what stands near them, so equal stretches get equal symbols, and the length of the
longest common extension of two places is found in a few steps per level of the grammar. A run of
period q with at least four periods covers a place of every grid of step 2q; the extensions of
that place against the one q words later give the run's exact ends. All places of all grids are
few times the words, as the grids get coarser with q.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.shingles import grouped, mix

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Grid places looked at together, which bounds the working arrays.
PLACES = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Grammar:
    """A run-length grammar of a sequence whose first and last letters occur nowhere else.

    Level 0 is the sequence. ``begins[k]`` holds where each symbol of level k + 1 begins on level
    k, and ``parents[k]`` which symbol of level k + 1 holds each symbol of level k.
    """

    def __init__(self, letters: np.ndarray):
        self.levels, self.begins, self.parents, self.of_blocks = [letters.astype(np.int32)], [], [], []
        self.names = int(letters.max(initial=0)) + 1
        for seed in count(1):
            symbols = self.levels[-1]
            if len(symbols) < 2:
                break
            new = np.concatenate(([True], symbols[1:] != symbols[:-1]))
            if not new.all():
                begins = np.flatnonzero(new)
                lengths = np.diff(begins, append=len(symbols))
                self._add(new, np.flatnonzero(lengths > 1), symbols[begins], lengths, True)
                symbols = self.levels[-1]
            # A random half of the symbols can begin a pair, the others can end one, so pairs never overlap.
            ends = (mix(symbols.astype(np.uint64) + np.uint64(seed << 32)) & np.uint64(1)).astype(bool)
            pairs = np.flatnonzero(~ends[:-1] & ends[1:])
            if len(pairs):
                new = np.ones(len(symbols), bool)
                new[pairs + 1] = False
                self._add(new, pairs - np.arange(len(pairs)), symbols[new], np.append(symbols[1:], 0)[new], False)

    def _add(self, new: np.ndarray, changed: np.ndarray, symbols: np.ndarray, second: np.ndarray, of_blocks: bool) -> None:
        """A level in which the ``changed`` symbols get a name for themselves and their ``second`` part."""
        found, names = np.unique(symbols[changed].astype(np.int64) << 32 | second[changed], return_inverse=True)
        symbols[changed] = self.names + names
        self.names += len(found)
        self.begins.append(np.append(np.flatnonzero(new), len(new)).astype(np.int32))
        self.parents.append((np.cumsum(new) - 1).astype(np.int32))
        self.levels.append(symbols)
        self.of_blocks.append(of_blocks)

    def _equal(self, level: int, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from two equal ones on are equal for sure, inside the symbols above them."""
        if not self.of_blocks[level]:
            return np.ones(len(a), np.int32)
        begins, parents = self.begins[level], self.parents[level]
        if forward:
            return np.minimum(begins[parents[a] + 1] - a, begins[parents[b] + 1] - b)
        return np.minimum(a - begins[parents[a]], b - begins[parents[b]]) + 1

    def extensions(self, a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many letters are equal from each place of ``a`` and ``b`` on, these included, to the right or left.

        Places of a pair must differ.
        """
        step, origin = (1 if forward else -1), a
        a, b = a.astype(np.int32), b.astype(np.int32)
        going, stopped = np.arange(len(a)), []
        # Upwards: over equal symbols to where both sides begin a symbol of the next level.
        for level, symbols in enumerate(self.levels):
            x, y = a[going], b[going]
            same = symbols[x] == symbols[y]
            stopped.append([going[~same]])
            going, x, y = going[same], x[same], y[same]
            if not len(going):
                break
            begins, parents = self.begins[level], self.parents[level]
            if forward:
                inside = (begins[parents[x]] != x) | (begins[parents[y]] != y)
            else:
                inside = (begins[parents[x] + 1] != x + 1) | (begins[parents[y] + 1] != y + 1)
            move = step * self._equal(level, x[inside], y[inside], forward)
            x[inside] += move
            y[inside] += move
            a[going], b[going] = x, y
            same = symbols[x] == symbols[y]
            stopped[-1].append(going[~same])
            going = going[same]
            a[going], b[going] = parents[x[same]], parents[y[same]]
        # Downwards: unlike symbols are opened, and their equal beginnings skipped.
        going = np.empty(0, np.int64)
        for level in reversed(range(len(stopped))):
            if len(going):
                begins, symbols = self.begins[level], self.levels[level]
                x, y = (begins[a[going]], begins[b[going]]) if forward else (begins[a[going] + 1] - 1, begins[b[going] + 1] - 1)
                same = symbols[x] == symbols[y]
                move = step * self._equal(level, x[same], y[same], forward)
                x[same] += move
                y[same] += move
                a[going], b[going] = x, y
            going = np.concatenate((going, *stopped[level]))
        return np.abs(a - origin)


def _grids(starts: np.ndarray, lengths: np.ndarray, end: int, least: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all grids over texts in rising order of length; texts too short for a period are left out."""
    q = np.arange(1, int(lengths.max(initial=0)) // periods + 1)
    shortest = np.searchsorted(lengths, np.maximum(least, periods * q))
    q = q[shortest < len(lengths)]
    first = starts[shortest[: len(q)]]
    step = (periods - 2) * q
    sizes = -((first - end) // step)
    begin = 0
    ends = np.cumsum(sizes)
    while begin < len(q):
        stop = max(int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + PLACES, side="right")), begin + 1)
        part = slice(begin, stop)
        number = np.arange(sizes[part].sum()) - np.repeat(ends[part] - sizes[part] - (ends[begin] - sizes[begin]), sizes[part])
        yield np.repeat(first[part], sizes[part]) + number * np.repeat(step[part], sizes[part]), np.repeat(q[part], sizes[part])
        begin = stop


def runs(texts: list[np.ndarray], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[np.ndarray]:
    """For each sequence of non-negative integers its runs (start, length, period), by start and then period.

    A run is a stretch with smallest period q, of at least ``least`` letters and ``periods`` (3 or
    more) times q, that no neighbouring letter extends keeping the period.
    """
    order = np.argsort([len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    # A letter of its own stands before each text and at the end.
    border = max((int(t.max(initial=-1)) for t in texts), default=-1) + 1
    letters = np.concatenate([part for n, i in enumerate(order) for part in ([border + n], texts[i])] + [[border + len(texts)]]).astype(np.int32)
    starts = np.cumsum(lengths + 1) - lengths
    grammar, found = None, [np.empty((0, 3), np.int64)]
    for place, q in _grids(starts, lengths, len(letters) - 1, least, periods):
        # In a run, more than q words from a grid place on equal those q later.
        inside = place + 2 * q < len(letters)
        place, q = place[inside], q[inside]
        for half in (0, 2, 1):
            offset = half * q // 2
            same = letters[place + offset] == letters[place + offset + q]
            place, q = place[same], q[same]
        if not len(place):
            continue
        grammar = grammar or Grammar(letters)
        after = grammar.extensions(place, place + q)
        far = after > q
        place, q, after = place[far], q[far], after[far]
        before = grammar.extensions(place - 1, place + q - 1, forward=False)
        size = before + q + after
        long = size >= np.maximum(least, periods * q)
        found.append(np.unique(np.stack((place - before, size, q), axis=1)[long], axis=0))
    found = np.unique(np.concatenate(found), axis=0)
    # A stretch is also found with multiples of its period, which come after it.
    found = found[np.concatenate(([True], (found[1:, :2] != found[:-1, :2]).any(axis=1)))[: len(found)]]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    found[:, 0] -= starts[owner]
    out = [found[:0]] * len(texts)
    for n in np.unique(owner):
        out[order[n]] = found[owner == n]
    return out


def _collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run repeats."""
    if not len(found):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0))


def _described(texts: Iterable[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """For each text its number of words, its runs and the collapsed text."""
    for group in grouped(texts):
        names = defaultdict(count().__next__)
        words = [text.split() for text in group]
        ids = [np.fromiter(map(names.__getitem__, w), np.int64, len(w)) for w in words]
        for w, found in zip(words, runs(ids)):
            yield len(w), [dict(zip(("start", "length", "period"), r)) for r in found.tolist()], _collapsed(w, found).decode("utf-8")


def periodic_runs(text: Column) -> Column:
    """Struct of ``words`` (how many), ``runs`` (start, length, period in words) and the ``collapsed`` text.

    Words are what ASCII white space separates. Runs have at least 6 words and 4 periods. The
    collapsed text keeps a run's first period only and joins words by one space. Null and empty
    texts have no words and no runs.
    """

    @pandas_udf(f"words bigint, runs {RUNS}, collapsed string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(_described(batch)), columns=["words", "runs", "collapsed"])

    return run(text)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the shorter period.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
