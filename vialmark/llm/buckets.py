"""Shared helpers for similarity joins: key collision detection and tiled pairwise comparison.

A similarity join generates dozens of hash keys per item, nearly all of them unique to that item.
`find_duplicate_key_entries` filters those out while they are still packed into a few bytes each.
The remaining keys form buckets, which are compared in fixed-size tiles regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vialmark.llm.batches import (
    bounded_slices,
    batch_by_row_count,
    is_run_start,
    mix64,
    concat_ranges,
    flatten_text_bytes,
    rebatch_by_key,
)
from vialmark.llm.steps import estimate_num_partitions, store

TILE_SIDE = 256

_ENTRIES_PER_SLOT = 200_000
_SLOTS_PER_PARTITION = 8
_PAIRS_AT_ONCE = 50_000


def find_duplicate_key_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    fields: Sequence[str],
    expected_entries: int,
    count_repeats: bool = False,
) -> DataFrame:
    """Return the entries that share their ``key`` with another entry, as rows of long columns.

    ``extract_entries`` converts a record batch to int64 matrices with a key column and one column
    per field. Identical entries count as one unless ``count_repeats`` is set, but they may still
    appear more than once in the output.

    Each chunk of entries routes only one entry per key to that key's slot. The rest are already
    known duplicates and can go to any slot, which avoids skew even when a hot key accounts for a
    third of all entries.
    """
    entries_per_partition = _ENTRIES_PER_SLOT * _SLOTS_PER_PARTITION
    n_partitions = estimate_num_partitions(
        df.sparkSession, expected_entries, entries_per_partition
    )
    n_slots = n_partitions * _SLOTS_PER_PARTITION
    columns = ["key", *fields]

    def pack_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_row_count(
            chain.from_iterable(map(extract_entries, batches)), _ENTRIES_PER_SLOT
        ):
            entries = np.concatenate(chunk)
            is_known_duplicate = np.zeros(len(entries), bool)
            entries, is_first, is_duplicate = _sort_and_flag_duplicates(
                entries, is_known_duplicate, count_repeats
            )
            shuffle_keys = np.where(is_first, entries[:, 0], entries.sum(axis=1)).view(
                np.uint64
            )
            block_ids = (
                2 * (mix64(shuffle_keys) % n_slots).astype(np.int64) + is_duplicate
            )
            yield _pack_entries(
                entries[is_first | is_duplicate], block_ids[is_first | is_duplicate]
            )

    def drop_unique_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "slot"):
            data, offsets = flatten_text_bytes(batch["entries"])
            counts = np.diff(offsets) // (8 * len(columns))
            duplicate_flags = batch["shared"].to_numpy(zero_copy_only=False)
            slot_offsets = [
                *np.flatnonzero(is_run_start(batch["slot"].to_numpy())),
                len(batch),
            ]
            for start, stop in zip(slot_offsets, slot_offsets[1:]):
                packed = data[offsets[start] : offsets[stop]]
                entries = packed.view(np.int64).reshape(-1, len(columns))
                is_known_duplicate = np.repeat(
                    duplicate_flags[start:stop], counts[start:stop]
                )
                entries, _, is_duplicate = _sort_and_flag_duplicates(
                    entries, is_known_duplicate, count_repeats
                )
                yield pa.record_batch(list(entries[is_duplicate].T.copy()), columns)

    # Slot assignment depends on chunk boundaries, so materialize it to keep task retries consistent.
    packed_df = store(
        df.mapInArrow(pack_by_slot, "slot long, shared boolean, entries binary")
    )
    partitioned_df = packed_df.repartitionById(n_partitions, col("slot").cast("int"))
    sorted_df = partitioned_df.sortWithinPartitions("slot")
    return sorted_df.mapInArrow(
        drop_unique_keys, ", ".join(f"{name} long" for name in columns)
    )


def bucket_membership(
    is_left: Column, left_count_col: str, member_count_col: str
) -> Column:
    """Build an entry's bucket membership struct: its key, side and tile grid dimensions.

    The left members of a bucket are compared with all of its members.
    """
    count_cols = {"n_rows": left_count_col, "n_columns": member_count_col}
    grid_dims = [
        ceil(col(count_col) / TILE_SIDE).alias(name)
        for name, count_col in count_cols.items()
    ]
    return struct("key", is_left.alias("is_left"), *grid_dims)


def assign_probed_buckets(entries: DataFrame, member: Sequence[str]) -> DataFrame:
    """Collect each member's bucket ``memberships``.

    Only buckets with an ``is_indexed`` entry and at least one other entry are included.
    """
    buckets_df = store(
        entries.groupBy("key")
        .agg(count_if("is_indexed").alias("n_indexed"), count("*").alias("n_members"))
        .filter((col("n_indexed") > 0) & (col("n_members") > 1))
    )
    memberships = collect_set(
        bucket_membership(col("is_indexed"), "n_indexed", "n_members")
    )
    return (
        entries.join(buckets_df, "key")
        .groupBy(*member)
        .agg(memberships.alias("memberships"))
    )


def in_tiles(members: DataFrame, member: str) -> DataFrame:
    """Replicate each row to every ``tile`` that needs it, for each bucket in its ``memberships``.

    The hash of ``member`` selects a column of the bucket's grid and, for left members, also a row.
    """
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    cell = col("cell")
    row_start = pmod(xxhash64(member), n_rows) * n_columns
    grid_column = pmod(xxhash64(member), n_columns)
    row_cells = sequence(row_start, row_start + n_columns - 1)
    column_cells = sequence(grid_column, n_rows * n_columns - 1, n_columns)
    cells = when(col("is_left"), array_union(row_cells, column_cells)).otherwise(
        column_cells
    )
    exploded_df = members.select("*", inline("memberships")).withColumn(
        "cell", explode(cells)
    )
    return exploded_df.select(
        *members.drop("memberships").columns,
        "key",
        xxhash64("key", cell).alias("tile"),
        (col("is_left") & (cell - cell % n_columns == row_start)).alias("is_left"),
        (cell % n_columns == grid_column).alias("is_right"),
    )


def map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, sorted by the ``tile`` column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from func(tiles)

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's (left, right) row index pairs in bounded chunks, excluding self-pairs."""
    tile_ids = tiles["tile"].to_numpy()
    left_idx = np.flatnonzero(tiles["is_left"].to_numpy(zero_copy_only=False))
    right_idx = np.flatnonzero(tiles["is_right"].to_numpy(zero_copy_only=False))
    starts = np.searchsorted(tile_ids[right_idx], tile_ids[left_idx])
    counts = np.searchsorted(tile_ids[right_idx], tile_ids[left_idx], "right") - starts
    for chunk in bounded_slices(counts, _PAIRS_AT_ONCE):
        left = np.repeat(left_idx[chunk], counts[chunk])
        right = right_idx[concat_ranges(starts[chunk], counts[chunk])]
        yield left[left != right], right[left != right]


def _sort_and_flag_duplicates(
    entries: np.ndarray, is_known_duplicate: np.ndarray, count_repeats: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries sorted by key, a first-entry-per-key mask and a duplicate-key mask."""
    order = np.argsort(entries[:, 0])
    entries = entries.take(order, axis=0)
    is_first = is_run_start(entries[:, 0])
    is_collision = ~is_first
    if not count_repeats:
        repeat_idx = np.flatnonzero(is_collision)
        is_collision[repeat_idx] = (entries[repeat_idx] != entries[repeat_idx - 1]).any(
            axis=1
        )
    group_ids = np.cumsum(is_first) - 1
    has_duplicates = np.zeros(len(entries), bool)
    has_duplicates[group_ids[is_collision | is_known_duplicate[order]]] = True
    return entries, is_first, has_duplicates[group_ids]


def _pack_entries(entries: np.ndarray, block_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(block_ids)
    starts = np.flatnonzero(is_run_start(block_ids[order]))
    packed = [
        block.tobytes() for block in np.split(entries.take(order, axis=0), starts)[1:]
    ]
    slots, duplicate_flags = np.divmod(block_ids[order[starts]], 2)
    return pa.record_batch(
        [slots, duplicate_flags > 0, pa.array(packed, pa.binary())],
        ["slot", "shared", "entries"],
    )
