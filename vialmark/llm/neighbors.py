"""Top-k nearest neighbor search by inner product, using a block matrix join and int8 quantization.

Queries and candidates are hash-partitioned by id into blocks of bounded size, so duplicate
vectors can't cause skew. Each task takes one block from each side and multiplies their int8 codes
tile by tile. The quantization error gives lower and upper bounds on every product; only pairs whose
upper bound reaches a query's current k-th best score are rescored in double precision. The bounds
always hold, so the search is exact. A heap then merges each query's results from all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vialmark.llm.steps import store
from vialmark.operators.joins import lookup_join

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_RESCORE_BATCH_VALUES = 1 << 20
_OUTPUT_BATCH_ROWS = 10_000
_MAX_QUANTIZED_VALUE = 127
# Tolerance for floating-point error in the bounds and in the exact scores.
_EPSILON = 1e-9


def nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_values: int = 1 << 20
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, breaking ties by smaller id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. A block holds about ``block_values``
    vector components. Each side is replicated once per block of the other, so make blocks as large
    as the executors allow.

    A query never matches its own id, and only matches vectors of the same dimension. Rows with a
    null id are dropped, as are vectors that are null, empty or zero or have a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically largest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = store(_prepare_vectors(queries))
    candidates = store(_prepare_vectors(candidates))
    block_grid = store(
        _block_counts(queries, block_values, "n_rows").join(
            _block_counts(candidates, block_values, "n_columns"), "length"
        )
    )

    def group_by_block(vectors: DataFrame, hash_axis: str, replica_axis: str):
        return (
            lookup_join(vectors, block_grid, ["length"], "inner")
            .withColumn(hash_axis, pmod(xxhash64("vec_id"), col(f"n_{hash_axis}s")))
            .withColumn(
                replica_axis, explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1))
            )
            .select("length", "row", "column", "vec_id", "embedding")
            .groupBy("length", "row", "column")
        )

    top_k_per_block = (
        group_by_block(queries, "row", "column")
        .cogroup(group_by_block(candidates, "column", "row"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_ids array<long>, scores array<double>",
        )
    )
    return (
        top_k_per_block.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_top_k(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return (
        vectors.filter(isnotnull("vec_id") & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )


def _block_counts(vectors: DataFrame, block_values: int, output_col: str) -> DataFrame:
    return vectors.groupBy("length").agg(
        ceil(F.sum("length") / block_values).alias(output_col)
    )


class _QuantizedVectors:
    """Vectors quantized as ``scale * codes``, with the norms that bound the quantization error."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        self.vectors = values.astype(np.float64).reshape(len(table), -1)
        max_abs = np.abs(self.vectors).max(axis=1)
        scaled = self.vectors / max_abs[:, None] * _MAX_QUANTIZED_VALUE
        self.scale = max_abs / _MAX_QUANTIZED_VALUE
        self.codes = np.rint(scaled).astype(np.int8)
        self.norm = self.scale * np.linalg.norm(scaled, axis=1)
        self.error = (
            self.scale * np.linalg.norm(scaled - self.codes, axis=1)
            + _EPSILON * self.norm
        )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    def build_tiles(table: pa.Table, size: int) -> list[_QuantizedVectors]:
        return [
            _QuantizedVectors(table.slice(start, size))
            for start in range(0, len(table), size)
        ]

    candidate_tiles = build_tiles(candidates, _TILE_CANDIDATES)
    batches = []
    for query_tile in build_tiles(queries, _TILE_QUERIES):
        rows, ids, scores = _search_tiles(query_tile, candidate_tiles, k)
        offsets = np.searchsorted(rows, np.arange(len(query_tile.ids) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
        ]
        batches.append(
            pa.record_batch(
                [query_tile.ids, *list_arrays], ["query_id", "vec_ids", "scores"]
            )
        )
    fields = {"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64())}
    return pa.Table.from_batches(
        batches, pa.schema({**fields, "scores": pa.list_(pa.float64())})
    )


def _search_tiles(
    queries: _QuantizedVectors, tiles: list[_QuantizedVectors], k: int
) -> list[np.ndarray]:
    """Return (query row, candidate id, score) arrays of each query's top ``k``, best first."""
    top_k = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    thresholds = np.full(len(queries.ids), -np.inf)
    for tile in tiles:
        estimate, margin = _approximate_inner_products(queries, tile)
        is_not_self = queries.ids[:, None] != tile.ids
        if len(tile.ids) >= k and np.isinf(thresholds).any():
            lower_bounds = np.where(
                is_not_self & np.isfinite(estimate + margin), estimate - margin, -np.inf
            )
            thresholds = np.maximum(
                thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
            )
        rows, columns = np.nonzero(
            is_not_self & ~(estimate + margin < thresholds[:, None])
        )
        rescored = (
            rows,
            tile.ids[columns],
            _exact_inner_products(queries, tile, rows, columns),
        )
        rows, ids, scores = (np.concatenate(pair) for pair in zip(top_k, rescored))
        order = np.lexsort((ids, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth_indices = order[rank == k - 1]
        thresholds[rows[kth_indices]] = scores[kth_indices]
        top_k = [values[order[rank < k]] for values in (rows, ids, scores)]
    return top_k


def _approximate_inner_products(
    left: _QuantizedVectors, right: _QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return inner products estimated from the codes, and their Cauchy-Schwarz error bounds."""
    # NumPy has no fast integer matmul, but floats represent these sums of small integers exactly.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    margin = np.outer(left.error, right.norm) + np.outer(
        left.norm + left.error, right.error
    )
    return products * left.scale[:, None] * right.scale, margin + np.finfo(float).tiny


def _exact_inner_products(
    left: _QuantizedVectors,
    right: _QuantizedVectors,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing sequentially so scores don't depend on the block layout."""
    scores = np.empty(len(rows))
    batch_size = _RESCORE_BATCH_VALUES // left.codes.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        terms = left.vectors[rows[batch]] * right.vectors[columns[batch]]
        scores[batch] = terms.cumsum(axis=1)[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-block results into its top ``k`` using a bounded min-heap."""

    def iter_ranked_neighbors() -> Iterator[tuple]:
        block_results = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_results in groupby(block_results, itemgetter(0)):
            heap: list[tuple[float, int]] = []
            for _, ids, scores in query_results:
                for vec_id, score in zip(ids, scores):
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                        heap, (score, -vec_id)
                    )
            for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1):
                yield query_id, rank, -negated_id, score

    rows = iter_ranked_neighbors()
    schema = pa.schema(
        {"query_id": "int64", "rank": "int32", "vec_id": "int64", "score": "float64"}
    )
    while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
