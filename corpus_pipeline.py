"""Turns a table of documents into packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps. Its
result is written, and the next stage reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.language_id import with_known_language
from tidemark.llm.line_dedup import without_repeated_lines
from tidemark.llm.packing import packed_documents
from tidemark.llm.simhash_dedup import keep_one_per_group
from tidemark.llm.storage import materialize, table

STAGES = [
    ("language identification", with_known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", keep_one_per_group),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
