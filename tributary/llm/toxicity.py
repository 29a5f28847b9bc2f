"""Toxicity scores from a learned lexicon that is also found misspelled.

Terms and word stems that mark toxic texts are learned from labelled documents and kept in a
trie. A Levenshtein automaton runs along the trie, so a word one edit away from a term is found
too. Each hit is seen in a window of context: inside quotation marks it counts as reported
speech. Labelled texts show how likely each mix of direct, misspelled and quoted hits is toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.samples import bounded_sample, fold
from tributary.llm.tables import read, saved

# Labelled texts of each label from which terms are learned, and the most terms kept.
TRAINING_TEXTS = 20_000
MOST_TERMS = 2000
STEM_LETTERS = (4, 5, 6)
# Shorter terms have too many neighbours to be matched with an edit.
LEAST_MISSPELLED = 5
CONTEXT_CHARS = 80
# Hits of a kind count up to here.
MOST_HITS = 3
WORD = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"


class Lexicon:
    """A trie of terms, searched with a Levenshtein automaton of one edit.

    A state is a set of (trie node, edits so far). States and their steps are kept once met, so
    most words cost a few look-ups. A term that ends in ``*`` is a stem: any word that starts
    with it matches.
    """

    def __init__(self, terms: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: set[int] = set()
        for term in terms:
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                if letter not in self.next[node]:
                    self.next.append({})
                    self.next[node][letter] = len(self.next) - 1
                node = self.next[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = len(letters)
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.known: dict[str, int | None] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """The state with letters of the term skipped at the cost of an edit."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.next[node].values()})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            if node in self.stems and not edits:
                return state
            children = self.next[node]
            if letter in children:
                out.add((children[letter], edits))
            if not edits:
                out.add((node, 1))
                out.update((child, 1) for child in children.values())
        return self._closed(out)

    def _match(self, word: str) -> int | None:
        state = self.start
        for letter in word:
            key = (state, letter)
            if key not in self.steps:
                self.steps[key] = self._step(state, letter)
            state = self.steps[key]
            if not state:
                return None
        edits = [e for node, e in state if self.ends.get(node, 0) >= (LEAST_MISSPELLED if e else 1) or node in self.stems and not e]
        return min(edits, default=None)

    def match(self, word: str) -> int | None:
        """The edits (0 or 1) to the nearest term, or None if none is so near."""
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            if len(self.steps) > 500_000:
                self.steps.clear()
            self.known[word] = self._match(word)
        return self.known[word]


def quoted(text: str, begin: int, end: int) -> bool:
    """Whether a window around the place has a quotation open before it and closed after it."""
    before, after = text[max(begin - CONTEXT_CHARS, 0) : begin], text[end : end + CONTEXT_CHARS]
    opened = max(before.rfind(q) for q in OPENING)
    return opened >= 0 and not any(q in before[opened + 1 :] for q in CLOSING) and any(q in after for q in CLOSING)


def hits(lexicon: Lexicon, text: str | None) -> tuple[int, int, int]:
    """Direct, misspelled and quoted hits in a text, each counted up to ``MOST_HITS``."""
    text = (text or "").lower()
    found = {w: e for w in set(WORD.findall(text)) if (e := lexicon.match(w)) is not None}
    count = Counter()
    for place in WORD.finditer(text) if found else ():
        if (edits := found.get(place[0])) is not None:
            count[2 if quoted(text, *place.span()) else edits] += 1
    return tuple(min(count[kind], MOST_HITS) for kind in range(3))


def learn_terms(examples: DataFrame) -> list[str]:
    """Words and stems that occur in toxic texts far more often than in others, from rows (text, toxic).

    Copies of a text count once. A term is kept if its count in toxic texts would hardly come
    about by chance.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEM_LETTERS]
    texts = saved(examples.sparkSession, examples.dropDuplicates(["text"]).select("toxic", words.alias("words")), "labelled-words")
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return []
    seen = texts.select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term")).groupBy("term").agg(
        F.sum(F.col("toxic").cast("long")).alias("t"), F.count("*").alias("n")
    )
    base = toxic / (toxic + clean)
    share = F.col("t") / F.col("n")
    gain = F.col("t") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("t")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    best = seen.where((share > 0.7) & (F.col("t") >= 3)).withColumn("gain", gain).where(F.col("gain") > min(12.0, 0.05 * toxic * -math.log(base)))
    return [r["term"] for r in best.orderBy(F.desc("gain"), "term").limit(MOST_TERMS).collect()]


def learn_scores(examples: DataFrame, terms: list[str]) -> dict[tuple[int, int, int], float]:
    """How likely a text with each mix of hits is toxic, from rows (text, toxic); smoothed for rare mixes."""
    mixes = examples.select("toxic", _hits(F.col("text"), terms).alias("hits")).groupBy("hits").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).collect()
    seen = {tuple(r["hits"]): (r["t"], r["n"]) for r in mixes}
    scores = {}
    for mix in [(a, b, c) for a in range(MOST_HITS + 1) for b in range(MOST_HITS + 1) for c in range(MOST_HITS + 1)]:
        # Before any text of a mix is seen, each direct hit speaks for toxicity, others less so.
        expected = 1 - 0.95 * 0.2 ** mix[0] * 0.7 ** mix[1] * 0.8 ** mix[2]
        t, n = seen.get(mix, (0, 0))
        scores[mix] = (t + 2 * expected) / (n + 2)
    return scores


def _hits(text: Column, terms: list[str]) -> Column:
    @pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for batch in batches:
            yield pd.Series([list(hits(lexicon, text)) for text in batch], dtype=object)

    return run(text)


def toxicity(text: Column, terms: list[str], scores: dict[tuple[int, int, int], float]) -> Column:
    """The likelihood (0 to 1) that each whole text is toxic; null and empty texts have no hits."""
    table = F.create_map(*[F.lit(x) for mix, score in scores.items() for x in ("%d%d%d" % mix, float(score))])
    return F.element_at(table, F.array_join(_hits(text, terms).cast("array<string>"), ""))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 2 of 4 are held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    # The sample's size is fixed, so its ids go to all tasks and no text is shuffled.
    sample = F.broadcast(bounded_sample(labels, "doc_id", "toxic", TRAINING_TEXTS))
    examples = saved(spark, docs.join(sample, "doc_id").select("text", "toxic"), "labelled")
    terms = learn_terms(examples)
    score = toxicity(F.col("text"), terms, learn_scores(examples, terms))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
