"""Shingling, SuperMinHash signatures (Ertl, 2017) and LSH band keys."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    combine_hashes,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
    window_hashes,
)
from tallyhouse.llm.texts import Texts

_RANK_BITS = 16
_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased `width`-word shingles, and their row bounds.

    A text with fewer than `width` words forms a single shingle. A text with no words has no shingles.
    """
    words = texts.lower().words()
    window_counts = np.maximum(words.counts - width + 1, 0)
    bounds = sizes_to_bounds(np.maximum(window_counts, words.counts > 0))
    shingles = np.empty(bounds[-1], np.uint64)
    shingles[concat_ranges(bounds[:-1], window_counts)] = window_hashes(
        words.hashes, width
    )[words.window_starts(width)]
    for num_words in range(1, width):
        short_rows = np.flatnonzero(words.counts == num_words)
        word_hashes = words.hashes[
            concat_ranges(words.bounds[short_rows], words.counts[short_rows])
        ]
        shingles[bounds[short_rows]] = window_hashes(word_hashes, num_words)[
            ::num_words
        ]
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, bounds_to_row_indices(bounds))
    return shingles[distinct_mask], sizes_to_bounds(row_sums(distinct_mask, bounds))


def set_fingerprints(elements: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return a 128-bit fingerprint of each set."""
    return [
        row.tobytes()
        for row in np.column_stack(
            [row_sums(mix64(elements, seed), bounds) for seed in (0, 1)]
        )
    ]


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Compute a `size`-slot signature per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element visits the slots in its own pseudo-random order with the candidate value `rank + fraction`,
    and each slot keeps the minimum. An element has a low rank in only a few slots, so the minima tend to come
    from different elements, giving lower variance than independent hashes. A set is complete once all its slots
    are filled, because a higher rank cannot lower a minimum. A large set therefore costs one step per element.
    """
    if size & (size - 1) or not 0 < size <= 2**_RANK_BITS:
        raise ValueError(
            f"the signature size must be a power of two up to {2**_RANK_BITS}"
        )
    signatures = np.full((len(bounds) - 1, size), _UNSET)
    row_indices = bounds_to_row_indices(bounds)
    active_rows = np.flatnonzero(np.diff(bounds))
    # Each element steps through a shared slot permutation with an odd stride and XORs the result with its own mask.
    permutation = np.argsort(mix64(np.arange(size, dtype=np.uint64)))
    slot_mask = size - 1
    hashes = mix64(elements, size).view(np.int64)
    cursor = hashes & slot_mask
    stride = hashes >> 20 & slot_mask | 1
    origin = row_indices * size + (hashes >> 40 & slot_mask)
    for rank in range(size):
        candidates = mix64(elements, rank) >> np.uint64(_RANK_BITS) | np.uint64(
            rank << 64 - _RANK_BITS
        )
        np.minimum.at(signatures.reshape(-1), origin ^ permutation[cursor], candidates)
        cursor = cursor + stride & slot_mask
        has_unset_slots = signatures[active_rows].max(axis=1) == _UNSET
        if not has_unset_slots.any():
            break
        if not has_unset_slots.all():
            is_active = np.repeat(has_unset_slots, np.diff(bounds)[active_rows])
            elements = elements[is_active]
            cursor = cursor[is_active]
            stride = stride[is_active]
            origin = origin[is_active]
            active_rows = active_rows[has_unset_slots]
    return signatures


def band_keys(
    elements: np.ndarray, bounds: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return `num_bands` LSH keys per set. Two sets share a key if their signatures match across that band."""
    num_slots = num_bands * rows_per_band
    bands = compute_signatures(elements, bounds, 1 << (num_slots - 1).bit_length())[
        :, :num_slots
    ].reshape(-1, num_bands, rows_per_band)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys
