"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are detected with a 128-bit hash, and near duplicates with a segment-partition
join. Each line is indexed by its length and its ``max_edits`` + 1 segments. It then probes the
indexes for its own and slightly shorter lengths with the few substrings that could be an unedited
segment. Candidate pairs are verified with banded bit-parallel edit distance, so there are no false
negatives within the threshold.

Only hashes are shuffled until two distinct lines are known to share a segment. One earlier match is
enough to remove a line, so pairs are not stored. Oversized buckets, where many lines share a
segment, are re-segmented; see `vialmark.llm.templates`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from vialmark.llm.batches import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    flatten_text_bytes,
    text_slices,
)
from vialmark.llm.buckets import (
    in_tiles,
    map_tiles,
    assign_probed_buckets,
    find_duplicate_key_entries,
    iter_tile_pairs,
)
from vialmark.llm.columns import (
    ROW_KEY,
    WORD_PATTERN,
    with_optimizer_barrier,
    restore,
    rename_passthrough_columns,
    with_row_key,
)
from vialmark.llm.edit_distance import segment_probes, is_within_edit_distance
from vialmark.llm.steps import store, stored_step
from vialmark.llm.templates import split_oversized_buckets

_LINE_KEY = [*ROW_KEY, "line_no"]
_HASH_COLUMNS = ["hash", "second_hash"]
_BINS_PER_GRAM_WIDTH = {1: 32, 2: 128}


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines across the corpus, adding ``clean_text`` and ``n_removed_lines``.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls last), then by position. A line is
    removed if any earlier line, even a removed one, is identical to it, or is within ``max_edits``
    and both have at least ``min_chars`` code points. Lines with no words are always kept.

    All rows are returned, and null text stays null. Different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be from 0 to less than min_chars")
    df = with_row_key(rename_passthrough_columns(docs, "doc_id", "text"))
    duplicates = _find_duplicate_lines(
        df.select(*ROW_KEY, "text"), max_edits, min_chars
    )
    df = with_optimizer_barrier(
        df.join(duplicates, ROW_KEY, "left"), lines=split("text", "\n")
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    clean_text = array_join(
        transform(retained_line_nos, lambda i: get("lines", i)), "\n"
    )
    return restore(
        df,
        docs,
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("long"),
        clean_text=coalesce(clean_text, "text"),
    )


@stored_step
def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the duplicate line numbers as ``removed``, for each text that has any."""
    lines = (
        texts.select(*ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(WORD_PATTERN))
        # Reserve the lowest bit to flag which probes are the line's own indexed segments.
        .withColumn("hash", shiftleft(xxhash64("line"), 1))
        .withColumn("second_hash", xxhash64(lit(1), "line"))
    )
    positions = store(lines.select(*_HASH_COLUMNS, struct(*_LINE_KEY).alias("place")))
    firsts = store(
        positions.groupBy(*_HASH_COLUMNS).agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
    )
    exact_duplicates = positions.join(
        firsts.filter(col("copies") > 1), _HASH_COLUMNS
    ).filter("place != first")
    entries = _find_shared_segments(lines, positions.count(), max_edits, min_chars)
    near_duplicates = _find_near_duplicates(texts, firsts, entries, max_edits)
    duplicates = exact_duplicates.select("place.*").unionByName(near_duplicates)
    return duplicates.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("removed"))


@stored_step
def _find_shared_segments(
    lines: DataFrame, n_lines: int, max_edits: int, min_chars: int
) -> DataFrame:
    """Return index keys shared by distinct lines, with each line's ``hash`` and ``is_indexed``."""

    def build_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _build_probe_keys(batch[part], max_edits, min_chars)
            for part in text_slices(batch["line"])
        )

    n_entries = n_lines * len(list(segment_probes(max_edits)))
    entries = find_duplicate_key_entries(
        lines.select("hash", "line"), build_entries, ["marked"], n_entries
    )
    flagged_hash = col("marked")
    return entries.groupBy("key", flagged_hash.bitwiseAND(-2).alias("hash")).agg(
        bool_or(flagged_hash.bitwiseAND(1) == 1).alias("is_indexed")
    )


@stored_step
def _find_near_duplicates(
    texts: DataFrame, firsts: DataFrame, entries: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first occurrence of each line within ``max_edits`` of a different, earlier one."""
    members = split_oversized_buckets(
        _get_bucket_members(texts, firsts, entries), max_edits
    )
    schema = "_id long, _content long, line_no int"
    return map_tiles(
        in_tiles(members, "line"),
        lambda tiles: _verify_candidates(tiles, max_edits),
        schema,
    )


@stored_step
def _get_bucket_members(
    texts: DataFrame, firsts: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the text, first occurrence and buckets of each distinct line with an index match."""
    candidates = (
        assign_probed_buckets(entries, ["hash"])
        .join(firsts.select("hash", "first.*"), "hash")
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("line_no", "memberships")).alias("wanted"))
    )
    matched = with_optimizer_barrier(
        texts.join(candidates, ROW_KEY), lines=split("text", "\n")
    )
    with_text = transform(
        "wanted", lambda x: x.withField("line", get("lines", x.line_no))
    )
    return matched.select(*ROW_KEY, inline(with_text))


def _build_probe_keys(
    lines: pa.RecordBatch, max_edits: int, min_chars: int
) -> np.ndarray:
    """Return one (key, flagged line hash) row per probe.

    The key is a hash of the indexed length, the segment number and the substring.
    """
    data, offsets = flatten_text_bytes(lines["line"])
    # Count the characters that start before each UTF-8 continuation byte.
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    chars_before = continuation_offsets - np.arange(len(continuation_offsets))
    char_offsets = offsets - np.searchsorted(continuation_offsets, offsets)
    long_enough = np.diff(char_offsets) >= min_chars
    line_start = char_offsets[:-1][long_enough, None]
    n_chars = np.diff(char_offsets)[long_enough, None]

    length_diff, segment, shift = np.array(list(segment_probes(max_edits))).T
    length = n_chars - length_diff
    n_segments = max_edits + 1
    start, end = (
        (line_start + shift + length * i // n_segments).ravel()
        for i in (segment, segment + 1)
    )
    start, end = (
        pos + np.searchsorted(chars_before, pos, "right") for pos in (start, end)
    )
    index_id = (length * n_segments + segment).ravel().astype(np.uint64)
    keys = mix64(hash_spans(data, start, end) + index_id * GOLDEN_RATIO_64).view(
        np.int64
    )
    flagged_hash = lines["hash"].to_numpy()[long_enough, None] | (
        (length_diff == 0) & (shift == 0)
    )
    return np.column_stack([keys, flagged_hash.ravel()])


def _verify_candidates(
    tiles: pa.RecordBatch, max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the keys of lines within ``max_edits`` of an earlier line in the same tile."""
    encoded = tiles["line"].dictionary_encode()
    lines = encoded.dictionary.to_pylist()
    line_ids = encoded.indices.to_numpy()
    slices = [lines[part] for part in text_slices(encoded.dictionary)]
    ngram_counts = {
        width: np.concatenate([_count_ngrams(part, width) for part in slices])
        for width in _BINS_PER_GRAM_WIDTH
    }
    length = np.fromiter(map(len, lines), np.int32)[line_ids]
    rank = np.argsort(
        np.lexsort([tiles[name].to_numpy() for name in reversed(_LINE_KEY)])
    )
    is_duplicate = np.zeros(len(lines), bool)
    for left, right in iter_tile_pairs(tiles):
        is_left_earlier = rank[left] < rank[right]
        pairs = line_ids[np.where(is_left_earlier, [left, right], [right, left])]
        # Equal-length lines match in both directions, so only check one.
        is_candidate = (
            is_left_earlier | (length[left] != length[right])
        ) & ~is_duplicate[pairs[1]]
        pairs = pairs.compress(is_candidate, axis=1)
        for width, counts in ngram_counts.items():
            # Count filter: one edit removes at most `width` n-grams and adds at most `width`.
            count_diff = (
                np.abs(np.subtract(*counts.take(pairs, axis=0)))
                .view(np.uint8)
                .sum(axis=1)
            )
            pairs = pairs.compress(count_diff <= 2 * width * max_edits, axis=1)
        for earlier, later in pairs.T.tolist():
            if earlier != later and not is_duplicate[later]:
                is_duplicate[later] = is_within_edit_distance(
                    lines[earlier], lines[later], max_edits
                )
    yield tiles.select(_LINE_KEY).filter(is_duplicate[line_ids])


def _count_ngrams(lines: list[str], width: int) -> np.ndarray:
    """Count each line's n-grams of ``width`` code points in hash bins.

    Overflow is safe because it can only underestimate the difference between two lines.
    """
    n_bins = _BINS_PER_GRAM_WIDTH[width]
    padding = "\n" * (width - 1)
    ngrams = code_points = np.frombuffer(
        padding.join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    for offset in range(1, width):
        ngrams = ngrams[:-1] * 37 + code_points[offset:]
    bin_offsets = np.repeat(
        np.arange(len(lines)) * n_bins, [len(line) + width - 1 for line in lines]
    )
    counts = np.bincount(bin_offsets + ngrams % n_bins, minlength=len(lines) * n_bins)
    return counts.reshape(len(lines), n_bins).astype(np.int8)
