"""Prepares a training corpus: filters and deduplicates documents, then packs what is left.

Stages run in the order of ``STAGES``; each takes (spark, docs, tables_dir) and its result is
written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.decontamination import drop_contaminated
from tributary.llm.exact_dedup import drop_exact_copies
from tributary.llm.language import drop_unknown_languages
from tributary.llm.ngram_join import drop_near_copies
from tributary.llm.packing import pack_documents
from tributary.llm.tables import read, saved

STAGES = [
    ("language", drop_unknown_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
