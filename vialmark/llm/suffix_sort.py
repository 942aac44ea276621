"""Sorting and repeat detection within one bucket of a sparse suffix array.

Each row holds a suffix, truncated to the maximum relevant length, and its preceding bytes. Windows
starting ``shift`` bytes before two suffixes are equal if and only if the suffixes share a prefix of
``length - shift`` bytes and are preceded by the same ``shift`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from vialmark.llm.batches import concat_ranges


class SortedStrings:
    """Sorted byte strings with their longest common prefix (LCP) array.

    ``shared[i]`` is the LCP length of the strings at ranks i - 1 and i.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        # Zero-pad each string and store its length in the last word, so that prefixes sort first.
        width = (int(self.lengths.max()) // 8 + 2) * 8
        padded = (
            np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
        )
        words = padded.view(">u8")
        words[:, -1] = self.lengths
        self.order = multikey_quicksort(words)
        self.rank = np.argsort(self.order)
        sorted_bytes = padded[self.order]
        lengths = self.lengths[self.order]
        mismatches = sorted_bytes[1:] != sorted_bytes[:-1]
        mismatches[:, -1] = True
        self.shared = np.full(len(strings) + 1, -1)
        self.shared[1:-1] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )

    def longest_match(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other string."""
        return np.maximum(self.shared[:-1], self.shared[1:])[self.rank]

    def match_with_ends(self) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last string in sort order."""
        lcp, (first_len, last_len) = (
            self.shared[1:-1],
            self.lengths[self.order[[0, -1]]],
        )
        lcp_with_first = np.minimum.accumulate(np.append(first_len, lcp))
        lcp_with_last = np.minimum.accumulate(np.append(last_len, lcp[::-1]))[::-1]
        return np.maximum(lcp_with_first, lcp_with_last)[self.rank]

    def classes(self, rows: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return equivalence class IDs for ``rows``, grouped by their first ``n_bytes`` bytes."""
        return np.cumsum(self.shared < n_bytes)[self.rank[rows]]


class Bucket:
    """The ``length``-byte windows of one or more rows, sorted by suffix and by preceding bytes."""

    def __init__(
        self, suffixes: Sequence[bytes], preceding: Sequence[bytes], length: int
    ):
        self._length = length
        self._forward = SortedStrings(suffixes)
        self._backward = SortedStrings([text[::-1] for text in preceding])

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's min and max shift of a window repeated in the bucket, or -1 if none."""
        min_shift, max_shift = np.full((2, len(self._forward.lengths)), -1)
        match_lengths = self._forward.longest_match(), self._backward.longest_match()
        for shift, rows, window_ids in self._windows_within(*match_lengths):
            _, inverse, counts = np.unique(
                window_ids, return_inverse=True, return_counts=True
            )
            repeated = rows[counts[inverse] > 1]
            min_shift[repeated[max_shift[repeated] < 0]] = shift
            max_shift[repeated] = shift
        return min_shift, max_shift

    def boundary_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that may match in another bucket, and how many suffix bytes may match.

        A prefix shared across buckets is also shared by every suffix sorted in between, so it must
        be a prefix of this bucket's first or last suffix.
        """
        boundary_lcp = self._forward.match_with_ends()
        rows = np.flatnonzero(self._backward.lengths + boundary_lcp >= self._length)
        return rows, boundary_lcp[rows]

    def boundary_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a row and shift for each distinct window that may also occur in another bucket."""
        limits = self._forward.match_with_ends(), self._backward.lengths
        rows_by_shift = [
            rows[np.unique(window_ids, return_index=True)[1]]
            for _, rows, window_ids in self._windows_within(*limits)
        ]
        return np.concatenate(rows_by_shift), np.arange(len(rows_by_shift)).repeat(
            list(map(len, rows_by_shift))
        )

    def _windows_within(
        self, max_after: np.ndarray, max_before: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shift, the rows whose window fits the byte limits, and window content IDs."""
        for shift in range(self._backward.lengths.max() + 1):
            rows = np.flatnonzero(
                (max_after >= self._length - shift) & (max_before >= shift)
            )
            prefix_ids = self._forward.classes(rows, self._length - shift)
            yield shift, rows, prefix_ids * (
                len(max_after) + 2
            ) + self._backward.classes(rows, shift)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, by Bentley-Sedgewick three-way radix quicksort.

    Each range is partitioned around a pivot in one column, and only rows equal to the pivot advance
    to the next column. All active ranges are partitioned in the same pass instead of recursively.
    """
    n_rows, n_columns = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < n_columns)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        values = keys[order[positions], depths[range_ids]]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
    return order
