"""Finds benchmark passages in documents, edits included.

An item may appear with up to ``k`` edits. Cut into ``k`` + 1 pieces, at least one piece is then
unharmed (the pigeonhole principle). An automaton finds all pieces of a block of items in one
pass over a text; around each hit, the bit-parallel distance of Myers decides. Benchmarks are
scanned in blocks of bounded size, so their number does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read, saved, without_ids

# One edit is allowed per so many characters, which is also about the length of a piece.
CHARS_PER_EDIT = 20
BLOCK_ITEMS = 20_000
HITS = "doc_id long, item_id long, distance int, position long"


def normalised(text: str | None) -> str:
    """Lower case, with runs of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, chars_per_edit: int = CHARS_PER_EDIT) -> list[tuple[int, str]]:
    """The item cut into one piece more than it may have edits, with each piece's place."""
    count = max(1, len(item) // chars_per_edit)
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(item: str, text: str) -> tuple[int, int]:
    """The fewest edits between the item and any part of ``text``, and where that part ends."""
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best, end = distance, 0
    for i, char in enumerate(text):
        equal = masks.get(char, 0)
        zero = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(zero | plus) & full, plus & zero
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(zero | up) & full, up & zero
        if distance < best:
            best, end = distance, i + 1
    return best, end


class Finder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int = CHARS_PER_EDIT):
        self.automaton, places = ahocorasick.Automaton(), {}
        self.items = [(item_id, normalised(text)) for item_id, text in items]
        self.budgets = []
        for n, (_, item) in enumerate(self.items):
            cut = pieces(item, chars_per_edit) if item else []
            self.budgets.append(max(len(cut) - 1, 0))
            for place, piece in cut:
                places.setdefault(piece, []).append((n, place))
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """Items in the text: (item id, edits, position of the end in the normalised text), the best place of each."""
        text, found, tried = normalised(text), {}, set()
        if not text or not len(self.automaton):
            return []
        for end, (length, places) in self.automaton.iter(text):
            for n, place in places:
                begin, (item_id, item), budget = end + 1 - length - place, self.items[n], self.budgets[n]
                # Hits of one occurrence lie within the budget of each other.
                if found.get(item_id, (1,))[0] == 0 or (n, begin) in tried:
                    continue
                tried.add((n, begin))
                if text.startswith(item, max(begin, 0)):
                    found[item_id] = (0, begin + len(item))
                    continue
                low = max(begin - budget, 0)
                edits, stop = least_distance(item, text[low : begin + len(item) + budget])
                if edits <= budget and edits < found.get(item_id, (budget + 1,))[0]:
                    found[item_id] = (edits, low + stop)
        return [(item_id, *at) for item_id, at in found.items()]


def find_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """One row (doc_id, item_id, distance, position) per document (doc_id, text) and item (item_id, text) found in it.

    Case and the kind of white space don't matter. Null or empty texts and items match nothing.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        rows = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]

        def scan(batches: Iterator[pd.DataFrame], rows=rows) -> Iterator[pd.DataFrame]:
            finder = Finder(rows, chars_per_edit)
            for batch in batches:
                hits = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) for hit in finder.find(text)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "distance", "position"])

        part = docs.select("doc_id", "text").mapInPandas(scan, HITS)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = saved(spark, find_items(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return without_ids(docs, "doc_id", leaks)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with its edits and place."""
    return find_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
