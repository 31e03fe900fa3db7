"""NumPy ragged array and hashing utilities for vectorized processing of text batches.

A ragged array is stored as flat ``values`` plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants (all odd): the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers modulo 2**64. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element and every element that differs from its predecessor in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Given ascending pair start positions, keep every other one in each consecutive run."""
    index = np.arange(len(positions))
    is_start = run_starts(positions - index)
    if is_start.all():
        return positions
    return positions[(index - np.maximum.accumulate(index * is_start)) % 2 == 0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow list column. Null rows have length 0."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths, np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = concat_ranges(1, tail_counts) << 3
    tails = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    tails = mix64(tails + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += row_sums(
        tails.view(np.int64), lengths_to_offsets(tail_counts)
    ).view(np.uint64)
    return mix64(hashes + lengths.astype(np.uint64))


class RollingHasher:
    """Hash any contiguous span of 64-bit values in constant time using polynomial prefix sums.

    ``variant`` 0 and 1 produce independent hashes that combine into a 128-bit fingerprint.
    """

    def __init__(self, values: np.ndarray, variant: int = 0) -> None:
        base = int(HASH_MULTIPLIERS[variant])
        powers = np.full(len(values), base, np.uint64).cumprod()
        self._sums = lengths_to_offsets((values * powers).view(np.int64)).view(
            np.uint64
        )
        self._inverses = np.full(
            len(values), pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each non-empty span to a signed 64-bit integer, matching Spark's ``long``."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverses[starts]).view(np.int64)
