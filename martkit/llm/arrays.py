"""Vectorised NumPy helpers for hashing and ragged arrays over batches of texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Odd multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

ROLLED_AT_ONCE = 1 << 18


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_segments(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate (values, offsets) chunks: either one chunk of all segments, or consecutive chunks of one segment."""
    values, offsets = zip(*chunks, strict=True)
    return np.concatenate(values), sum(offsets)


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of `size` elements that is true inside any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    one = np.int32(1)
    np.add.at(deltas, starts, one)
    np.subtract.at(deltas, ends, one)
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def equal_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.flatnonzero(_run_boundary_mask(sorted_values))


def repeated_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and only the occurrences after the first."""
    order = np.argsort(keys)
    is_boundary = _run_boundary_mask(keys[order])
    in_duplicate_run = ~(is_boundary[:-1] & is_boundary[1:])
    order = order[in_duplicate_run]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order] = True
    seen_before = is_duplicate.copy()
    seen_before[
        np.minimum.reduceat(order, np.flatnonzero(is_boundary[:-1][in_duplicate_run]))
    ] = False
    return is_duplicate, seen_before


def matches_marked_key(keys: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that equal any key flagged in `is_marked`."""
    order = np.argsort(keys)
    run_ids = np.cumsum(_run_boundary_mask(keys[order])[:-1], dtype=np.int32)
    is_run_marked = np.zeros(len(keys) + 1, bool)
    is_match = np.empty(len(keys), bool)
    is_run_marked[run_ids[is_marked[order]]] = True
    is_match[order] = is_run_marked[run_ids]
    return is_match


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    lengths = ends - starts
    block_counts = (lengths >> 3) + 1
    offsets = sizes_to_offsets(block_counts)
    block_idx = np.arange(offsets[-1]) - np.repeat(offsets[:-1], block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[
        np.repeat(starts, block_counts) + (block_idx << 3)
    ]
    blocks[offsets[1:] - 1] &= LOW_BYTE_MASKS[lengths & 7]
    blocks ^= mix64(np.arange(block_counts.max(initial=0)))[block_idx]
    return mix64(
        np.add.reduceat(mix64(blocks), offsets[:-1]) + lengths.astype(np.uint64)
    )


class RollingHash:
    """Polynomial hash of any contiguous range of `values`, computed from two prefix sums. `base` must be odd."""

    def __init__(self, values: np.ndarray, base: np.uint64 = GOLDEN_RATIO_64) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(np.full(len(values), base)), out=self._sums[1:])
        self._shifts = np.cumprod(
            np.full(len(values), pow(int(base), -1, 1 << 64), np.uint64)
        )

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts]


def window_hashes(values: np.ndarray, is_start: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling hash of the `length` values at each flagged start, processing the input in chunks."""
    hashes = np.empty(np.count_nonzero(is_start), np.uint64)
    num_written = 0
    for chunk_start in range(0, len(is_start), ROLLED_AT_ONCE):
        starts = np.flatnonzero(is_start[chunk_start : chunk_start + ROLLED_AT_ONCE])
        rolling_hash = RollingHash(
            values[chunk_start : chunk_start + ROLLED_AT_ONCE + length]
        )
        hashes[num_written : num_written + len(starts)] = rolling_hash.at(
            starts, length
        )
        num_written += len(starts)
    return hashes


def window_mask(size: int, is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of `size` elements that is true for `length` positions from each flagged start."""
    starts = np.flatnonzero(is_start)
    return range_mask(size, starts, starts + length)


def _run_boundary_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Flag the boundaries of runs of equal values, with one entry before each value and one after the last."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary
