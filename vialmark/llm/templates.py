"""Splitting of oversized buckets caused by templated lines.

Lines such as "Served to visitor 4f0a91c2" all share the segments that hold the template, and
comparing them pairwise takes quadratic time. However, two near-duplicate lines share an unedited
segment regardless of the segment boundaries. An oversized bucket is therefore reindexed with
boundaries that spread the varying characters across all segments. This repeats while the resulting
buckets are still oversized.

Boundaries are fitted on a sample of the bucket. Sampling affects performance, never the result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    substring,
    when,
    xxhash64,
)

from vialmark.llm.buckets import assign_probed_buckets
from vialmark.llm.columns import with_optimizer_barrier
from vialmark.llm.edit_distance import segment_probes
from vialmark.llm.steps import store, stored_step

# Up to this many rows of tiles, pairwise comparison is cheaper than reindexing the bucket.
_MAX_BUCKET_ROWS = 4
# New boundaries must reduce a bucket's comparisons to below this fraction.
_SPLIT_COST_THRESHOLD = 0.75


def split_oversized_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Split oversized buckets so that every near-duplicate pair still shares a bucket.

    ``members`` has a ``line``, its ``memberships``, and its ID columns. In the result, a line's
    memberships may span several rows. Buckets that would not benefit from a split are unchanged.
    """
    finalized = []
    while not (oversized := _filter_memberships(members, _is_oversized)).isEmpty():
        entries = oversized.withColumn("bucket", explode("memberships")).withColumns(
            {"key": col("bucket.key"), "memberships": array("bucket")}
        )
        boundaries = _fit_segment_boundaries(entries, max_edits + 1)
        finalized.append(
            _filter_memberships(members, lambda bucket: ~_is_oversized(bucket))
        )
        finalized.append(
            entries.join(boundaries, "key", "left_anti").select(members.columns)
        )
        members = _reindex_lines(
            oversized.drop("memberships"), entries.join(boundaries, "key"), max_edits
        )
    return reduce(DataFrame.unionByName, finalized, members)


def find_balanced_boundaries(lines: Sequence[str], n_segments: int) -> list[int] | None:
    """Find boundaries for equal-length lines that minimize collisions in the worst segment.

    Return None if even the best boundaries leave most pairs of lines to be compared.
    """
    length = len(lines[0])

    @cache
    def count_collisions(start: int, end: int) -> int:
        return sum(
            n * (n - 1) for n in Counter(line[start:end] for line in lines).values()
        )

    def find_greedy_boundaries(max_pairs: int) -> list[int]:
        boundaries = [0]

        def is_selective(end: int) -> bool:
            return count_collisions(boundaries[-1], end) <= max_pairs

        for _ in range(n_segments - 1):
            boundaries.append(
                bisect_left(range(length), True, boundaries[-1], key=is_selective)
            )
        return [*boundaries, length]

    def is_feasible(max_pairs: int) -> bool:
        return count_collisions(*find_greedy_boundaries(max_pairs)[-2:]) <= max_pairs

    total_pairs = count_collisions(0, 0)
    best = find_greedy_boundaries(
        bisect_left(range(total_pairs), True, key=is_feasible)
    )
    remaining_pairs = sum(count_collisions(start, end) for start, end in pairwise(best))
    return best if remaining_pairs < _SPLIT_COST_THRESHOLD * total_pairs else None


@stored_step
def _fit_segment_boundaries(entries: DataFrame, n_segments: int) -> DataFrame:
    """Return new segment boundaries (``cuts``) for each bucket ``key`` that benefits from them.

    Boundaries are fitted on a sample of about one tile of the bucket's indexed lines.
    """

    @arrow_udf("array<int>")
    def find_boundaries(samples: pa.Array) -> pa.Array:
        boundaries = [
            find_balanced_boundaries(sample.as_py(), n_segments) for sample in samples
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    is_sampled = pmod(xxhash64("key", "line"), "bucket.n_rows") == 0
    return (
        entries.filter(col("bucket.is_left") & is_sampled)
        .groupBy("key")
        .agg(collect_set("line").alias("sample"))
        .select("key", find_boundaries.asNondeterministic()("sample").alias("cuts"))
        .filter(isnotnull("cuts"))
    )


@stored_step
def _reindex_lines(lines: DataFrame, entries: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket lines by their entries' ``cuts``, keeping those that still have candidate pairs."""
    id_columns = lines.drop("line").columns
    boundaries = col("cuts")

    def hash_segment(segment: int, shift: int) -> Column:
        start = boundaries[segment]
        end = boundaries[segment + 1]
        segment_text = substring("line", start + shift + 1, end - start)
        return xxhash64("key", lit(segment), segment_text)

    length_diff = F.length("line") - boundaries[max_edits + 1]
    probes = [
        when(length_diff == expected_diff, hash_segment(segment, shift))
        for expected_diff, segment, shift in segment_probes(max_edits)
    ]
    segments = [hash_segment(segment, 0) for segment in range(max_edits + 1)]
    keyed = with_optimizer_barrier(
        entries, probes=array(*probes), segments=array(*segments)
    )
    is_indexed = col("bucket.is_left") & array_contains("segments", col("key"))
    new_entries = store(
        keyed.withColumn("key", explode(array_distinct("probes")))
        .filter(isnotnull("key"))
        .select(*id_columns, "key", is_indexed.alias("is_indexed"))
    )
    return lines.join(assign_probed_buckets(new_entries, id_columns), id_columns)


def _is_oversized(bucket: Column) -> Column:
    return bucket["n_rows"] > _MAX_BUCKET_ROWS


def _filter_memberships(
    members: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    filtered = members.withColumn("memberships", F.filter("memberships", predicate))
    return filtered.filter(size("memberships") > 0)
