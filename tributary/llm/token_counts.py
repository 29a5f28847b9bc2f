"""Token counts of whole texts, however long, for tokenizers that drop white space.

Texts of ordinary length are counted in one go. Huge ones are encoded in overlapping chunks with
character offsets. Two neighbouring chunks are spliced where both start a token right after
white space: such a tokenizer never joins characters across white space, so tokens on either
side are those of the whole text. If an overlap has no such place, it is widened, and where that
does not help either, the next chunk is as long as all before it, so the work stays in proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.tables import read
from tributary.llm.vocabulary import Memory, load, tokenizer_file

HUGE_CHARS = 50_000


def _token_starts(tokenizer, text: str, begin: int, end: int) -> list[int]:
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return [begin + start for start, _ in encoded.offsets]


def spliced_count(tokenizer, text: str, chunk: int = 20_000, overlap: int = 200) -> int:
    """Tokens of ``text``, encoded in chunks of about ``chunk`` characters."""
    counted, first, begin, end = 0, 0, 0, min(chunk, len(text))
    starts = _token_starts(tokenizer, text, begin, end)
    while end < len(text):
        width, following_end = overlap, min(end + max(chunk, end - first), len(text))
        while True:
            after = max(end - width, first)
            following = _token_starts(tokenizer, text, after, following_end)
            common = [p for p in set(starts).intersection(following) if after < p < end and text[p - 1].isspace()]
            if common or after == first:
                break
            width *= 16
        cut = max(common, default=first)
        counted += sum(first <= p < cut for p in starts)
        first, begin, end, starts = cut, after, following_end, following
    return counted + sum(p >= first for p in starts)


@lru_cache(2)
def _counter(path: str):
    tokenizer = load(path)
    memory = Memory(lambda pieces: map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False)))

    def count(text: str | None) -> int:
        if not text:
            return 0
        if len(text) > HUGE_CHARS:
            return spliced_count(tokenizer, text)
        pieces = text.split(" ")
        memory.learn(pieces)
        return sum(map(memory.__getitem__, pieces))

    return count


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text; a null or empty text has none."""

    @pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _counter(tokenizer_path)
        for batch in batches:
            yield batch.map(count, na_action=None).astype("int64")

    return run(text)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
