"""Hashing and ragged array utilities. A ragged array is a flat array of values plus row offsets (bounds)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values. Each seed gives an unrelated permutation."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine each hash in `left` with the corresponding integer in `right` into an order-sensitive hash."""
    return mix64(left * GOLDEN_GAMMA + right.astype(np.uint64, copy=False), seed)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window `hashes[i : i + width]`."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        hashes = combine_hashes(hashes[:-step], hashes[step:], current_width)
    return hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + sizes[i])`."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values[: bounds[-1]], bounds[nonempty_rows], dtype=dtype
        )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and each element that differs from its predecessor in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    order = np.argsort(values)
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(values[order])), append=len(values)
    )
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to flat values and bounds. Null lists become empty rows."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), sizes_to_bounds(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


class HashIndex:
    """Lookup index over a fixed set of hashes. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = value_counts(hashes)[0]
        self._shift = np.uint64(60 - len(self.hashes).bit_length())
        self._possible = np.zeros(2 ** (64 - int(self._shift)), bool)
        self._possible[self.hashes >> self._shift] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the matching hashes and their ranks in the sorted index."""
        positions = np.flatnonzero(
            self._possible[(hashes >> self._shift).view(np.int64)]
        )
        ranks = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self) - 1
        )
        is_match = self.hashes[ranks] == hashes[positions]
        return positions[is_match], ranks[is_match]
