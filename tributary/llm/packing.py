"""Packs documents into fixed-length token sequences so that neighbours are alike.

Each document's tokens are hashed to signs and summed, which projects its token vector to three
dimensions. Documents are sorted by their place on a Hilbert curve through that space, and each
task cuts its stretch of the curve into sequences. Only a task's last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.shingles import mix
from tributary.llm.tables import read, saved
from tributary.llm.vocabulary import byte_encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
# Tokens in one task's stretch of the curve; its last sequence is the only padded one.
STRETCH_TOKENS = 4_000_000
# Documents that are cut at a time.
CUT_ROWS = 500
DIMENSIONS, BITS = 3, 16
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of each row of non-negative integers below 2 ** bits."""
    x = points.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for axis in x:
            inside = (axis & q) != 0
            swap = np.where(inside, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inside, low, swap)
            axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def curve_places(documents: list[np.ndarray], vocabulary: int) -> np.ndarray:
    """Hilbert keys of documents given as token ids."""
    hashed = mix(np.arange(vocabulary, dtype=np.uint64))
    signs = np.stack([(hashed >> np.uint64(d) & np.uint64(1)).astype(np.int64) * 2 - 1 for d in range(DIMENSIONS)], axis=1).astype(np.int8)
    sums = np.array([signs[ids].sum(axis=0, dtype=np.int64) / max(len(ids), 1) ** 0.5 for ids in documents])
    spread = 1 / (1 + np.exp(-sums.reshape(-1, DIMENSIONS) / 4))
    return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def _encode(path: str, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, vocabulary = byte_encoder(path)
        width = "<u2" if vocabulary <= 1 << 16 else "<u4"
        for batch in batches:
            ids = [np.append(encode(text or ""), end).astype(width) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "place": curve_places(ids, vocabulary), "tokens": [len(i) for i in ids], "width": int(width[-1]), "ids": [i.tobytes() for i in ids]})

    return run


def _cut(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = 0
        for batch in (rows[i : i + CUT_ROWS] for rows in batches for i in range(0, len(rows), CUT_ROWS)):
            batch = batch[batch["tokens"] > 0]
            if not len(batch):
                continue
            lengths = batch["tokens"].to_numpy()
            ids = np.concatenate([np.frombuffer(b, f"<u{w}") for b, w in zip(batch["ids"], batch["width"])]).astype("<u4")
            doc_starts = np.cumsum(lengths) - lengths
            cuts = np.arange(-filled % size, len(ids), size)
            starts = np.union1d(doc_starts, cuts)
            ends = np.append(starts[1:], len(ids))
            doc = np.searchsorted(doc_starts, starts, side="right") - 1
            data = memoryview(ids.tobytes())
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[doc],
                "start": starts - doc_starts[doc],
                "length": ends - starts,
                "ids": [bytes(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())],
                "doc_tokens": lengths[doc],
                "sequence_id": (int(batch["task"].iloc[0]) << 33) + (filled + starts) // size,
                "offset": (filled + starts) % size,
            })
            filled += len(ids)

    return run


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 0, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents (doc_id, text) that fill sequences of ``size`` tokens.

    A document is its text's tokens and ``end_id``; an empty or null text is ``end_id`` alone.
    Every token lies in one piece, at ``offset`` of sequence ``sequence_id``; ``ids`` holds the
    piece's tokens as little-endian unsigned 32-bit integers. An empty table gives no pieces.
    Rows may repeat; each is packed. ``doc_id`` must not be null.
    """
    encoded = docs.select("doc_id", "text").mapInPandas(_encode(tokenizer_path, end_id), "doc_id long, place long, tokens long, width int, ids binary")
    encoded = saved(spark, encoded, "tokens")
    total = encoded.agg(F.sum("tokens")).first()[0] or 0
    # doc_id splits the place that many copies of one text share.
    placed = encoded.repartitionByRange(max(1, round(total / STRETCH_TOKENS)), "place", "doc_id").sortWithinPartitions("place", "doc_id")
    return placed.withColumn("task", F.spark_partition_id()).mapInPandas(_cut(size), PIECES)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str | None = None) -> DataFrame:
    """Packs documents with the byte-level vocabulary in $TOKENIZER_DIR."""
    return pack(spark, docs, tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark, read(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
