"""Named queries that run each operator with default settings on a full table in a data directory.

They return metrics and digests instead of long texts, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from vialmark.llm import chat
from vialmark.llm.bpe import encode_documents, load_vocabulary
from vialmark.llm.line_dedup import remove_repeated_lines
from vialmark.llm.mixing import mix_documents, with_tokens_and_topic
from vialmark.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from vialmark.llm.neighbors import nearest_neighbors
from vialmark.llm.quality_model import fit_quality_model, score_quality
from vialmark.llm.quality_rules import clean_documents
from vialmark.llm.secret_scan import fit_secret_model, scan_secrets
from vialmark.llm.steps import store
from vialmark.llm.suffix_dedup import remove_repeated_passages
from vialmark.operators.spread import broadcast_or_replicate_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 400+ bytes; return per-document counts and an output digest."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors among all embeddings for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, load_vocabulary(), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 20% of documents from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return score_quality(
        docs, fit_quality_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "n_removed_lines", "clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates and copy counts that balance source, language and topic."""
    docs = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    mixed = mix_documents(docs)
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, min_percent=85)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_documents(docs).drop("text", "clean_text")


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on labelled findings and classify every candidate. Values appear only as digests."""
    return scan_secrets(docs, fit_secret_model(findings)).select(
        "doc_id",
        "start",
        "length",
        "score",
        "is_secret",
        sha2("candidate", 256).alias("sha256"),
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse the output, and hash each conversation's turns and loss text.

    Partial SHA-256 digests can't be merged, so this is the only place a long conversation is
    collected into one row. Single-part conversations are hashed first to avoid shuffling their text.
    """
    rendered = chat.parse_rendered_turns(chat.format_conversations(events))
    parts = broadcast_or_replicate_join(
        rendered, store(chat.find_multipart_conversations(events)), ["conv_id"], "left"
    )
    is_multipart = isnotnull("n_parts")
    turn_lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )

    def compute_digest(texts: Column) -> Column:
        text = array_join(texts, "")
        text_or_digest = when(is_multipart, text).otherwise(sha2(text, 256))
        concatenated = array_join(chat.collect_ordered_list(text_or_digest, "part"), "")
        return when(is_multipart, sha2(concatenated, 256)).otherwise(concatenated)

    return (
        parts.groupBy("conv_id", "n_parts")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            compute_digest(turn_lines).alias("turns_sha256"),
            F.sum(length(array_join("loss_texts", ""))).alias("loss_chars"),
            compute_digest(col("loss_texts")).alias("loss_sha256"),
            F.sum(length("formatted")).alias("formatted_chars"),
        )
        .drop("n_parts")
    )
