"""From raw documents to packed training sequences: each stage works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.decontamination import without_contaminated
from cadenza.llm.line_dedup import clean_lines
from cadenza.llm.near_duplicates import without_near_duplicates
from cadenza.llm.packing import pack_documents
from cadenza.llm.text import read_table, stored
from cadenza.llm.toxicity import without_toxic

STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", clean_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
