"""Exact substring deduplication using a distributed suffix array.

Sorting the suffix at every byte offset would shuffle hundreds of times the corpus size, so the
array is sparse. Each window of ``min_bytes`` selects an *anchor* from its content (its minimizer),
so identical windows select the same offset, and about 150 adjacent windows share one anchor. Then:

1. Anchors with a unique prefix are filtered out by hash, before their suffixes are extracted.
2. The remaining suffixes, each with its preceding bytes, are range-partitioned by prefix, using
   range bounds that Spark samples. Equal suffixes may span buckets.
3. Each bucket is sorted by multikey quicksort, and common prefixes identify its repeated windows.
4. Suffixes that may match across a bucket boundary share a prefix but differ in their preceding
   bytes, so they are reversed and sorted again. The few windows that reach a boundary in both
   passes are then compared individually.

Only that last comparison relies on a hash (128 bits). No other step can produce false positives or
false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from vialmark.llm.batches import (
    GOLDEN_RATIO_64,
    sliding_uint64_windows,
    hash_spans,
    batch_by_row_count,
    is_run_start,
    flatten_text_bytes,
    text_slices,
)
from vialmark.llm.buckets import find_duplicate_key_entries
from vialmark.llm.columns import (
    ROW_KEY,
    with_optimizer_barrier,
    restore,
    rename_passthrough_columns,
    text_or_empty,
    with_row_key,
)
from vialmark.llm.steps import estimate_num_partitions, store, stored_step
from vialmark.llm.suffix_sort import Bucket
from vialmark.settings import with_setting

# An anchor's windows span ``start`` to ``end``; ``reach`` is the end of its consecutive duplicates.
_ANCHOR_COLUMNS = ["start", "anchor", "end", "reach"]
_WINDOW_BATCH_SIZE = 1 << 15
_SAMPLE_ROWS, _SAMPLE_ROWS_PER_BUCKET = 16_000, 32
_RANGE_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
# Each output row is a repeated span, a suffix to sort again, or a span to match by fingerprint.
_MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(ROW_KEY, pa.int64()),
        **dict.fromkeys(["start", "end", "anchor"], pa.int32()),
        **dict.fromkeys(["preceding", "suffix", "fingerprint"], pa.binary()),
    }
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, bucket_rows: int = 20_000
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes, keeping every row.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans
    as zero-based (start, end) UTF-8 byte offsets), ``kept_bytes`` and ``kept_text`` (the kept bytes
    decoded, with U+FFFD replacing any split character).

    Null text is treated as empty. IDs may be null or non-unique; duplicate rows count as repeats.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    rows = with_row_key(rename_passthrough_columns(docs, "doc_id", "text"))
    data = text_or_empty().cast("binary")
    spans = _find_repeated_spans(
        rows.select(*ROW_KEY, data.alias("data")), min_bytes, bucket_rows
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    rows = rows.join(spans, ROW_KEY, "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )
    rows = with_optimizer_barrier(rows, data=data)
    kept_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", F.length("data")),
        lambda start, end: _bytes_between(start, end).cast("string"),
    )
    rows = with_optimizer_barrier(rows, kept=array_join(kept_segments, ""))
    return restore(
        rows,
        docs,
        n_bytes=F.length("data").cast("long"),
        n_removed=(F.length("data") - octet_length("kept")).cast("long"),
        removed_spans=col("spans"),
        kept_bytes=col("kept").cast("binary"),
        kept_text=make_valid_utf8("kept"),
    )


@stored_step
def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_rows: int
) -> DataFrame:
    """Return the maximal repeated ``spans`` of each text, omitting texts with none."""
    suffixes = _find_candidate_suffixes(
        texts.where(F.length("data") >= min_bytes), min_bytes
    )
    forward = _search_buckets(suffixes, min_bytes, bucket_rows, _reverse_boundary_rows)
    reversed_rows = forward.where(isnotnull("anchor")).withColumn("further", lit(0))
    backward = _search_buckets(
        reversed_rows.select(suffixes.columns),
        min_bytes,
        bucket_rows,
        _fingerprint_boundaries,
    )
    backward = backward.withColumns({"start": -col("end"), "end": -col("start")})
    # Each bucket emits a fingerprint at most once, so the bucket count bounds the group size.
    fingerprint_matches = (
        backward.where(isnotnull("fingerprint"))
        .withColumn("n_buckets", count("*").over(Window.partitionBy("fingerprint")))
        .where(col("n_buckets") > 1)
    )
    spans_per_text = (
        forward.union(backward)
        .where(isnotnull("start") & isnull("fingerprint"))
        .union(fingerprint_matches.drop("n_buckets"))
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    # Merge overlapping spans: with starts and ends sorted independently, there is a gap wherever
    # a start exceeds the previous end.
    bounds = with_optimizer_barrier(
        spans_per_text, starts=sort_array("spans.start"), ends=sort_array("spans.end")
    )

    def is_gap(end: Column, start: Column) -> Column:
        return coalesce(end < start, lit(True))

    starts = F.filter("starts", lambda start, i: is_gap(get("ends", i - 1), start))
    ends = F.filter("ends", lambda end, i: is_gap(end, get("starts", i + 1)))
    return bounds.select(
        *ROW_KEY, arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


@stored_step
def _find_candidate_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the suffix and preceding bytes of each anchor whose prefix occurs more than once."""
    anchors = texts.join(_find_shared_anchors(texts, min_bytes), ROW_KEY)
    start, anchor, end, run_end = map(col, _ANCHOR_COLUMNS)
    return anchors.select(*ROW_KEY, "data", inline("anchors")).select(
        *ROW_KEY,
        anchor,
        (run_end - end).alias("further"),
        _bytes_between(start, anchor).alias("preceding"),
        _bytes_between(anchor, end).alias("suffix"),
    )


@stored_step
def _find_shared_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    entries = find_duplicate_key_entries(
        texts,
        lambda batch: (
            _compute_anchors(batch[chunk], min_bytes)
            for chunk in text_slices(batch["data"])
        ),
        [*ROW_KEY, *_ANCHOR_COLUMNS],
        expected_entries=3 * n_bytes // min_bytes,
        count_repeats=True,
    )
    anchor = struct(*[col(name).cast("int").alias(name) for name in _ANCHOR_COLUMNS])
    return entries.groupBy(*ROW_KEY).agg(collect_set(anchor).alias("anchors"))


def _anchor_prefix_length(min_bytes: int) -> int:
    """Return the number of bytes, starting at an anchor, that all of its windows contain."""
    return max(8, min_bytes // 4)


def _bytes_between(start: Column, end: Column) -> Column:
    return substring("data", start + 1, end - start)


def _compute_anchors(texts: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Return one row per anchor: its prefix hash, its text's row key, and `_ANCHOR_COLUMNS`."""
    data, offsets = flatten_text_bytes(texts["data"])
    prefix_len = _anchor_prefix_length(min_bytes)
    start, anchor = _find_minimizers(data, min_bytes, prefix_len)
    end = np.append(start[1:] - 1 + min_bytes, len(data))
    text_idx = np.searchsorted(offsets, anchor, "right") - 1
    start, end = np.maximum(start, offsets[text_idx]), np.minimum(
        end, offsets[text_idx + 1]
    )
    key = hash_spans(data, anchor, anchor + prefix_len).view(np.int64)
    has_full_window = end - start >= min_bytes
    key, text_idx, start, anchor, end = (
        values[has_full_window] for values in (key, text_idx, start, anchor, end)
    )

    # Periodic text produces runs of identical anchors. Two per run are enough to detect the repeat.
    is_duplicate = ~is_run_start(key) & ~is_run_start(text_idx)
    raw = data.tobytes()
    for row in np.flatnonzero(is_duplicate):
        is_duplicate[row] = (
            raw[start[row] : end[row]] == raw[start[row - 1] : end[row - 1]]
        )
    keep_idx = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
    run_end = end[np.append(keep_idx[1:], len(end)) - 1]

    text_idx = text_idx[keep_idx]
    positions = [
        values - offsets[text_idx]
        for values in (start[keep_idx], anchor[keep_idx], end[keep_idx], run_end)
    ]
    return np.column_stack(
        [
            key[keep_idx],
            *(texts[name].to_numpy()[text_idx] for name in ROW_KEY),
            *positions,
        ]
    )


def _find_minimizers(
    data: np.ndarray, length: int, prefix_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each anchor's first window, and the anchor's position.

    A position is a candidate if its ``prefix_len``-byte prefix fits in the window. The anchor is
    the candidate with the lowest hash of both ends of that prefix. Ties go to the leftmost.
    """
    words = sliding_uint64_windows(data)
    n_candidates = length - prefix_len + 1
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + length).bit_length()) - 1)
    positions = np.arange(_WINDOW_BATCH_SIZE + n_candidates, dtype=np.uint64)
    starts, anchors = [], []
    for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        stop = min(
            offset + _WINDOW_BATCH_SIZE + n_candidates - 1, len(data) - prefix_len + 1
        )
        hashes = (
            words[offset:stop] * GOLDEN_RATIO_64
            + words[offset + prefix_len - 8 : stop + prefix_len - 8]
        )
        minima = (
            hashes ^ (hashes >> 32)
        ) * GOLDEN_RATIO_64 & ~position_mask | positions[: stop - offset]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts = np.flatnonzero(is_run_start(minima))
        starts.append(offset + run_starts)
        anchors.append(offset + (minima[run_starts] & position_mask).astype(np.int64))
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    return start[is_run_start(anchor)], anchor[is_run_start(anchor)]


def _search_buckets(
    suffixes: DataFrame, length: int, bucket_rows: int, boundary_fn: Callable
) -> DataFrame:
    """Range-partition the suffixes and search each bucket, returning `_MATCH_SCHEMA` rows.

    ``boundary_fn`` emits the candidates that may match across bucket boundaries.

    The sample used for range bounds has a fixed size. If it is too small to separate all buckets,
    each task gets a larger range, which Spark sorts on disk and the task splits into buckets.
    """
    spark = suffixes.sparkSession
    n_buckets = estimate_num_partitions(spark, suffixes.count(), bucket_rows)
    n_partitions = min(
        n_buckets, estimate_num_partitions(spark, _SAMPLE_ROWS, _SAMPLE_ROWS_PER_BUCKET)
    )
    needs_split = n_buckets * _SAMPLE_ROWS_PER_BUCKET > _SAMPLE_ROWS

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_batches in batch_by_row_count(
            batches, bucket_rows if needs_split else np.inf
        ):
            rows = pa.concat_batches(bucket_batches)
            bucket = Bucket(
                rows["suffix"].to_pylist(), rows["preceding"].to_pylist(), length
            )
            yield _find_local_spans(rows, bucket, length)
            yield boundary_fn(rows, bucket, length)

    partitioned = suffixes.repartitionByRange(
        n_partitions, "suffix", *ROW_KEY, "anchor"
    )
    if needs_split:
        partitioned = partitioned.sortWithinPartitions("suffix")
    with with_setting(
        spark, _RANGE_SAMPLE_SIZE_CONF, str(-(-_SAMPLE_ROWS // n_partitions))
    ):
        return store(
            partitioned.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))
        )


def _find_local_spans(
    rows: pa.RecordBatch, bucket: Bucket, length: int
) -> pa.RecordBatch:
    """Return the spans that repeat within a bucket.

    All windows of an anchor overlap, so its repeated windows form a single span.
    """
    min_shift, max_shift = bucket.repeats()
    anchor, extra_bytes = (rows[name].to_numpy() for name in ("anchor", "further"))
    # A row that represents a collapsed run of duplicates is repeated in full.
    n_before, n_after = (
        pc.binary_length(rows[name]).to_numpy() for name in ("preceding", "suffix")
    )
    n_before = np.where(extra_bytes > 0, n_before, max_shift)
    n_after = np.where(extra_bytes > 0, n_after + extra_bytes, length - min_shift)
    indices = np.flatnonzero(n_before >= 0)
    return _build_match_batch(
        rows,
        indices,
        start=(anchor - n_before)[indices],
        end=(anchor + n_after)[indices],
    )


def _reverse_boundary_rows(
    rows: pa.RecordBatch, bucket: Bucket, length: int
) -> pa.RecordBatch:
    """Return cross-bucket match candidates as deduplicated suffixes of the reversed text."""
    prefix_len = _anchor_prefix_length(length)
    distinct = {}
    for row, n_shared in zip(*bucket.boundary_rows()):
        before = rows["preceding"][row].as_py()
        after = rows["suffix"][row].as_py()
        distinct[
            after[prefix_len:n_shared][::-1], (before + after[:prefix_len])[::-1]
        ] = row
    indices = np.array(list(distinct.values()), np.int64)
    return _build_match_batch(
        rows,
        indices,
        anchor=-(rows["anchor"].to_numpy()[indices] + prefix_len),
        preceding=[preceding for preceding, _ in distinct],
        suffix=[suffix for _, suffix in distinct],
    )


def _fingerprint_boundaries(
    rows: pa.RecordBatch, bucket: Bucket, length: int
) -> pa.RecordBatch:
    indices, shifts = bucket.boundary_windows()
    preceding = rows["preceding"].to_pylist()
    suffixes = rows["suffix"].to_pylist()

    def hash_window(row: int, shift: int) -> bytes:
        before = preceding[row]
        return xxh3_128_digest(
            before[len(before) - shift :] + suffixes[row][: length - shift]
        )

    start = rows["anchor"].to_numpy()[indices] - shifts
    fingerprints = list(map(hash_window, indices.tolist(), shifts.tolist()))
    return _build_match_batch(
        rows, indices, start=start, end=start + length, fingerprint=fingerprints
    )


def _build_match_batch(
    rows: pa.RecordBatch, indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    columns |= {name: rows[name].take(indices) for name in ROW_KEY}
    arrays = [
        columns.get(field.name, pa.nulls(len(indices), field.type))
        for field in _MATCH_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_MATCH_SCHEMA)
