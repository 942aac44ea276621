"""A quality classifier: a small neural network over pooled random-indexing word vectors.

Words and runs of punctuation are hashed into a fixed number of buckets. Each bucket has a sparse
random *index vector*, and its word vector is the sum of its neighbors' index vectors over the whole
corpus (Sahlgren, "An Introduction to Random Indexing", 2005). A text is represented by the mean and
mean square of its word vectors and the similarity between adjacent ones.

The job scans the corpus three times and shuffles no text. Data collected to the driver is bounded:
the word vector table, and the features of at most ``max_examples`` labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from vialmark.llm.batches import (
    WHITESPACE_BYTES,
    hash_runs,
    flatten_text_bytes,
    text_slices,
)
from vialmark.llm.columns import restore, rename_passthrough_columns
from vialmark.llm.network import Network, fit_network
from vialmark.llm.steps import store

_ROWS, _DIMENSIONS, _NONZEROS = 1 << 15, 48, 4
_N_FEATURES = 3 * _DIMENSIONS + 3
_WORD_BATCH_SIZE = 4096
# Byte classes: 0 = whitespace (separator), 1 = word (alphanumeric or non-ASCII), 2 = punctuation.
_BYTE_CLASSES = np.array(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)
_BYTE_CLASSES[WHITESPACE_BYTES] = 0


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit word vectors on all texts, and the network on (``doc_id``, ``quality``) labels.

    At most ``max_examples`` labels are used, sampled by a hash of the id. Labels other than 0 and
    1, and those with no matching document, are ignored; conflicting labels resolve to 0. With no
    labels, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _pool_features(texts, broadcast_vectors.value)],
            pa.binary(),
        )

    sampled_labels = store(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = flatten_text_bytes(examples["features"].combine_chunks())[0].view(
        np.float32
    )
    network = fit_network(
        features.reshape(-1, _N_FEATURES), examples["quality"].to_numpy()
    )
    return QualityModel(vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the calibrated probability that the text is high quality.

    The score depends only on the row's full text. Null text is scored as an empty string.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probability(_pool_features(texts, broadcast_vectors.value))
        )

    return restore(
        rename_passthrough_columns(docs, "text"),
        docs,
        score=predict_probability.asNondeterministic()("text"),
    )


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector per hashed word, with the common context direction projected out."""
    dimension_cols = [f"d{i}" for i in range(_DIMENSIONS)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _sum_context_vectors(batch["text"] for batch in batches)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T.copy()], ["row", *dimension_cols]
        )

    totals = (
        docs.select("text")
        .mapInArrow(
            sum_contexts, ", ".join(f"{name} long" for name in ["row", *dimension_cols])
        )
        .groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in dimension_cols])
        .toArrow()
    )
    vectors = np.zeros((_ROWS, _DIMENSIONS))
    vectors[totals["row"].to_numpy()] = np.column_stack(
        [totals[name] for name in dimension_cols]
    )
    common_direction = _l2_normalize(vectors.sum(axis=0))
    return _l2_normalize(
        vectors - np.outer(vectors @ common_direction, common_direction)
    ).astype(np.float32)


def _sum_context_vectors(text_batches: Iterator[pa.Array]) -> np.ndarray:
    """Sum the index vectors of each word's neighbors, using separate vectors for left and right."""
    rng = np.random.default_rng(0)
    nonzero_dims = rng.integers(0, _DIMENSIONS, (2, _NONZEROS, _ROWS), np.int8)
    sums = np.zeros(_ROWS * _DIMENSIONS, np.int64)
    for texts in text_batches:
        for words, offsets in _iter_word_indices(texts):
            has_previous = np.ones(len(words) + 1, bool)
            has_previous[offsets] = False
            right_indices = np.flatnonzero(has_previous)
            bigrams = words[right_indices - 1], words[right_indices]
            for side, (word, neighbor) in enumerate([bigrams, bigrams[::-1]]):
                row_offset = word * _DIMENSIONS
                for i, dims in enumerate(nonzero_dims[side]):
                    np.add.at(sums, row_offset + dims[neighbor], (-1) ** i)
    return sums.reshape(_ROWS, _DIMENSIONS)


def _iter_word_indices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text_slice in text_slices(texts):
        hashes, offsets = hash_runs(
            *flatten_text_bytes(texts[text_slice]), _BYTE_CLASSES
        )
        yield (hashes % _ROWS).astype(np.int64), offsets


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text. Long texts are summed in batches to bound memory use."""
    sums = np.zeros((len(texts), 3, _DIMENSIONS))
    counts = np.zeros((len(texts), 1))
    words_per_text = (
        text_words
        for words, offsets in _iter_word_indices(texts)
        for text_words in np.split(words, offsets[1:-1])
    )
    for row, words in enumerate(words_per_text):
        counts[row] = len(words)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_with_next = vectors.take(
                words[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            batch = batch_with_next[:_WORD_BATCH_SIZE]
            sums[row, 0] += np.einsum("ij->j", batch)
            sums[row, 1] += np.einsum("ij,ij->j", batch, batch)
            sums[row, 2] += np.einsum(
                "ij,ij->j", batch_with_next[:-1], batch_with_next[1:]
            )
    mean, mean_square, adjacent_product = sums.swapaxes(0, 1) / np.maximum(counts, 1)
    scalar_features = [
        np.linalg.norm(mean, axis=1),
        adjacent_product.sum(axis=1),
        np.log1p(counts),
    ]
    return np.column_stack(
        [mean, mean_square, adjacent_product, *scalar_features]
    ).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)
