"""NumPy views over Arrow batches, batching helpers and vectorized word hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE_BYTES = list(b" \t\n\x0b\x0c\r")

# Small enough that a slice's per-byte and per-word arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right"),
        )
        yield slice(start, int(stop))
        start = int(stop)


def batch_by_row_count(chunks: Iterable[Sized], min_rows: float) -> Iterator[list]:
    """Group chunks into non-empty batches of at least ``min_rows``. The last may be smaller."""
    batch, n_rows = [], 0
    for chunk in filter(len, chunks):
        batch.append(chunk)
        if (n_rows := n_rows + len(chunk)) >= min_rows:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a text column small enough to process at once, without splitting a text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and boundary offsets, treating nulls as empty."""
    binary_values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's bytes."""
    windows = sliding_uint64_windows(data)
    lengths = ends - starts
    head = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head ^ (lengths.astype(np.uint64) * GOLDEN_RATIO_64))
    medium_idx = np.flatnonzero((lengths > 8) & (lengths <= 16))
    tail = windows[starts[medium_idx] + 8] & _LOW_BYTE_MASKS[lengths[medium_idx] - 8]
    hashes[medium_idx] = mix64(hashes[medium_idx] ^ tail)
    long_idx = np.flatnonzero(lengths > 16)
    raw = data.tobytes()
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.array(
        [xxh3_64_intdigest(raw[start:end]) for start, end in spans], np.uint64
    )
    return hashes


def hash_runs(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of consecutive bytes of the same class, skipping class 0.

    Returns the hashes and the offsets that delimit each text's hashes.
    """
    classes = np.zeros(len(data) + 2, np.uint8)
    classes[1:-1] = np.frombuffer(
        data.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    is_boundary = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_idx = np.flatnonzero(classes[boundaries + 1])
    starts = boundaries[run_idx]
    return hash_spans(data, starts, boundaries[run_idx + 1]), np.searchsorted(
        starts, offsets
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no group spans two batches.

    Unlike a grouped map, this lets one call handle thousands of small groups. The caller is
    responsible for bounding the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
