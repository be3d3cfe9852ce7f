"""Prepare a training corpus: drop poor, repeated and benchmark documents, then pack the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.llm.decontamination import without_benchmark
from bazaarflow.llm.near_duplicates import drop_near_duplicates
from bazaarflow.llm.packing import training_sequences
from bazaarflow.llm.quality import good_documents
from bazaarflow.session import stored
from bazaarflow.sources.tables import read_table

STAGES = [
    ("quality", good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
