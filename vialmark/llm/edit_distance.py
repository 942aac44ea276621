"""Bounded edit distance checks and segment probes for edit distance joins."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``.

    Uses Myers' bit-parallel algorithm on a diagonal band, following Hyyro (2003). Bit b of a vector
    represents the cell b - ``max_edits`` rows below the main diagonal, so each column takes a few
    operations on 2 * ``max_edits`` + 1 bits, regardless of string length.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    for _ in ("start", "end"):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    shorter, longer = sorted((left, right), key=len)
    band_mask = (1 << 2 * max_edits + 1) - 1
    distance = len(longer) - len(shorter)
    final_diagonal_bit = 1 << max_edits + distance
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    # Maps each character to the column where it last entered the band and its bitmask at the time.
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        last_column, mask = char_masks.get(char, (column, 0))
        return mask >> column - last_column

    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            char = longer[column + max_edits]
            char_masks[char] = column, get_match_mask(char, column) | 1 << 2 * max_edits
        if column < 0:
            continue
        match_mask = get_match_mask(shorter[column], column)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def segment_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield the positions to probe for the segments of a string at most ``max_edits`` edits away.

    When such a string is split into ``max_edits`` + 1 segments, at least one is unchanged. Each
    probe is (length difference, segment index, shift), where the segmented string is the shorter
    one. Follows the multi-match-aware selection of Li et al., "Pass-Join" (2011): at most
    ``segment`` edits occur before that segment and the rest after it.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            edits_after = max_edits - segment
            min_shift = max(-segment, length_diff - edits_after)
            max_shift = min(segment, length_diff + edits_after)
            for shift in range(min_shift, max_shift + 1):
                yield length_diff, segment, shift
