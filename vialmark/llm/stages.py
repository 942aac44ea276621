"""Pipeline stages that wrap the operators as transformations of a documents DataFrame.

Extra columns pass through regardless of name, and empty input gives empty output. Rows with the
same id and text get the same result in every stage here; only `near_dedup.drop_near_duplicates`
deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from vialmark.llm.bpe import encode_documents
from vialmark.llm.columns import (
    WORD_PATTERN,
    with_optimizer_barrier,
    restore,
    rename_passthrough_columns,
    text_or_empty,
)
from vialmark.llm.line_dedup import remove_repeated_lines
from vialmark.llm.mixing import explode_copies, mix_documents, with_tokens_and_topic
from vialmark.llm.quality_rules import clean_documents
from vialmark.llm.transducers import Vocabulary


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Drop documents and lines that fail the quality rules, including null and empty texts."""
    cleaned = clean_documents(rename_passthrough_columns(docs, "text", "n_chars"))
    return _with_clean_text(cleaned.filter("kept"), docs)


def apply_line_dedup(docs: DataFrame) -> DataFrame:
    """Remove duplicate lines, and drop documents that are left with no words as a result."""
    cleaned = remove_repeated_lines(
        rename_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    cleaned_with_barrier = with_optimizer_barrier(
        cleaned.withColumnRenamed("clean_text", "left"), clean_text=col("left")
    )
    return _with_clean_text(
        cleaned_with_barrier.filter(
            (col("n_removed_lines") == 0) | col("clean_text").rlike(WORD_PATTERN)
        ),
        docs,
    )


def apply_mix(docs: DataFrame) -> DataFrame:
    """Resample documents using the default mix. A null source or language forms its own group."""
    enriched = with_tokens_and_topic(
        rename_passthrough_columns(docs, "doc_id", "text", "source", "lang")
    )
    return restore(explode_copies(mix_documents(enriched)), docs)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``round_trips`` check. Null is treated as empty."""
    encoded = encode_documents(docs, vocabulary, decode=True)
    round_trips = col("decoded_text") == text_or_empty()
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded_text")


def _with_clean_text(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    updates = {"text": col("clean_text"), "n_chars": length("clean_text").cast("long")}
    return restore(cleaned.withColumns(updates), docs)
