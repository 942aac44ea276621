"""Shingling, b-bit MinHash signatures, and a pigeonhole index for Hamming distance search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vialmark.llm.batches import (
    GOLDEN_RATIO_64,
    WHITESPACE_BYTES,
    hash_runs,
    is_run_start,
    mix64,
    flatten_text_bytes,
    text_slices,
)

SIGNATURE_DTYPE = np.dtype("<u2")

_WORD_BYTES = np.ones(256, np.uint8)
_WORD_BYTES[WHITESPACE_BYTES] = 0
_SHINGLE_BATCH_SIZE = 1024
_PROBE_BITS = 10
_PARITY_BITS = 2048


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``n_words`` words has one shingle, and a text with no words has none.
    """
    for part in text_slices(texts):
        word_hashes, offsets = hash_runs(
            *flatten_text_bytes(pc.ascii_lower(texts[part])), _WORD_BYTES
        )
        # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], n_words), 0)
        shingles = np.zeros(len(padded) - n_words + 1, np.uint64)
        for shift in range(n_words):
            shingles = mix64(shingles + padded[shift : shift + len(shingles)])
        starts = offsets[:-1] + n_words * np.arange(len(offsets) - 1)
        for start, count in zip(starts.tolist(), np.diff(offsets).tolist()):
            doc_shingles = np.sort(
                shingles[start : start + max(count - n_words + 1, min(count, 1))]
            )
            yield doc_shingles[is_run_start(doc_shingles)]


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Return a fixed-size bitmap with a bit set for each bin that has an odd shingle count."""
    counts = np.bincount(
        (shingles % _PARITY_BITS).astype(np.int64), minlength=_PARITY_BITS
    )
    return np.packbits(counts & 1).tobytes()


def parity_words(bitmaps: pa.Array) -> np.ndarray:
    return (
        flatten_text_bytes(bitmaps)[0].view(np.uint64).reshape(-1, _PARITY_BITS // 64)
    )


def can_be_similar(
    left: np.ndarray, right: np.ndarray, total_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Prefilter pairs of sets by their `parity_words` and summed sizes, with no false negatives.

    The number of differing bits is a lower bound on the size of the symmetric difference.
    """
    min_difference = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
    return (100 + min_percent) * min_difference <= (100 - min_percent) * total_sizes


class HammingIndex:
    """Index over 16-bit MinHash signatures in which any two within ``radius`` share a key.

    The radius is the smallest Hamming distance that two sets exactly at the similarity threshold
    exceed with probability at most ``miss_rate``. That probability drops quickly for more similar
    sets. Signatures are split into enough chunks that any pair within the radius has a chunk with
    at most one mismatch. Each chunk yields one key per position, omitting the symbol at that
    position.
    """

    def __init__(self, threshold: float, n_symbols: int, miss_rate: float):
        mismatch_prob = (1 - threshold) * (1 - 2.0 ** (-8 * SIGNATURE_DTYPE.itemsize))
        self.radius = _binomial_upper_bound(n_symbols, mismatch_prob, miss_rate)
        self.n_symbols, self._n_chunks = n_symbols, self.radius // 2 + 1
        self._chunk_symbols = n_symbols // self._n_chunks
        self.n_keys = self._n_chunks * self._chunk_symbols
        if self._chunk_symbols < 2 or n_symbols > 1 << _PROBE_BITS:
            raise ValueError(
                "The similarity is too low to index, or the signature too long"
            )
        coefficients = np.random.default_rng(0).integers(
            0, 2**32, (2, n_symbols, 1), np.uint32
        )
        self._factors = coefficients[0] | 1
        self._offsets = coefficients[1]

    def signature(self, shingles: np.ndarray) -> bytes:
        min_hashes = np.full(self.n_symbols, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += self._offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(SIGNATURE_DTYPE).tobytes()

    def symbols(self, signatures: pa.Array) -> np.ndarray:
        return (
            flatten_text_bytes(signatures)[0]
            .view(SIGNATURE_DTYPE)
            .reshape(-1, self.n_symbols)
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a row of keys per signature. Low bits encode the chunk and omitted position."""
        probes = np.arange(self.n_keys, dtype=np.uint64)
        terms = self._chunks(
            mix64(symbols[:, : self.n_keys] + (probes + 1) * GOLDEN_RATIO_64)
        )
        leave_one_out = mix64(terms.sum(axis=2, keepdims=True) - terms).reshape(
            -1, self.n_keys
        )
        return (leave_one_out << _PROBE_BITS | probes).view(np.int64)

    def first_meeting(
        self, keys: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs within the radius that matched on their first shared key."""
        mismatches = left != right
        near_idx = np.flatnonzero(np.count_nonzero(mismatches, axis=1) <= self.radius)
        mismatches = self._chunks(mismatches[near_idx, : self.n_keys])
        chunk = (mismatches.sum(axis=2) <= 1).argmax(axis=1)
        probe = chunk * self._chunk_symbols + mismatches[
            np.arange(len(near_idx)), chunk
        ].argmax(axis=1)
        return near_idx[probe == keys[near_idx] % (1 << _PROBE_BITS)]

    def _chunks(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, self._n_chunks, self._chunk_symbols)


def _binomial_upper_bound(trials: int, prob: float, miss_rate: float) -> int:
    """Return the smallest count that is exceeded with probability at most ``miss_rate``."""
    tail_prob = 0.0
    for count in range(trials, 0, -1):
        tail_prob += (
            math.comb(trials, count) * prob**count * (1 - prob) ** (trials - count)
        )
        if tail_prob > miss_rate:
            return count
    return 0
