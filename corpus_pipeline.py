"""Build a cleaned, deduplicated, rebalanced and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous stage. All but the last preserve their input
columns; see `vialmark.llm.stages` for how each handles nulls, empty texts and duplicate rows.

    python corpus_pipeline.py DATA_DIR NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from vialmark.llm import stages
from vialmark.llm.bpe import load_vocabulary
from vialmark.llm.near_dedup import drop_near_duplicates
from vialmark.llm.queries import read_table
from vialmark.llm.steps import store
from vialmark.settings import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate and noisy lines, and drop documents that fail the quality rules."""
    return stages.apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line anywhere in the corpus."""
    return stages.apply_line_dedup(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates the token count."""
    return stages.apply_mix(docs)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text to token IDs, then decode them to verify a lossless round trip."""
    return stages.tokenize(docs, load_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized corpus")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
