"""Recompression: parse word sequences so that identical passages get the same symbols regardless of position.

Each level replaces every run of a repeated symbol with a new symbol (block compression), then partitions the symbols
into left and right sets and replaces every adjacent left-right pair (pair compression). See Jeż, "Recompression: a
simple and powerful technique for word equations", 2016. A new symbol's id is a hash of what it replaces, and that id
determines its set, so all tasks in a cluster compute the same ids without a shared dictionary.

Only a passage's boundary symbols can merge with the surrounding text. Dropping them at every step leaves
its *interior*, which depends only on the passage itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    combine_hashes,
    mix64,
    concat_ranges,
    row_sums,
    window_hashes,
)

_POSITION_BITS = 32
# Expected fraction of symbols remaining after each level, since a quarter of adjacent pairs are left-right pairs.
_KEPT_SHARE = 0.75


@dataclass(frozen=True)
class Parse:
    """A word sequence parsed into symbols, with the interior of each tracked window.

    Symbol `i` covers the words from `edges[i]` to `edges[i + 1]`, exclusive. The interior of window `w` spans
    symbols `first[w]` to `last[w]`, inclusive, and is empty if `first[w] > last[w]`.
    """

    names: np.ndarray
    edges: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def name_runs(self, level: int) -> Parse:
        """Compress each run of equal symbols. Interiors drop their boundary runs, which may extend outside them."""
        is_start = run_start_mask(self.names)
        starts = np.flatnonzero(is_start)
        new_index = np.cumsum(is_start) - 1
        ids = self.names[starts]
        lengths = np.diff(starts, append=len(is_start))
        runs = np.flatnonzero(lengths > 1)
        ids[runs] = combine_hashes(ids[runs], lengths[runs], 2 * level)
        first = new_index.take(self.first, mode="clip") + 1
        last = new_index.take(self.last, mode="clip") - 1
        return Parse(ids, self.edges[np.append(starts, len(is_start))], first, last)

    def name_pairs(self, level: int) -> Parse:
        """Compress each left-right pair. Interiors drop boundary symbols that could pair with an outside symbol."""
        left = mix64(self.names, level).view(np.int64) < 0
        pairs = np.flatnonzero(left[:-1] & ~left[1:])
        ids = self.names.copy()
        is_start = np.ones(len(left), bool)
        ids[pairs], is_start[pairs + 1] = (
            combine_hashes(ids[pairs], ids[pairs + 1], 2 * level + 1),
            False,
        )
        starts = np.flatnonzero(is_start)
        new_index = np.cumsum(is_start) - 1
        first = (new_index + ~left).take(self.first, mode="clip")
        last = (new_index - left).take(self.last, mode="clip")
        return Parse(
            ids[starts], self.edges[np.append(starts, len(is_start))], first, last
        )

    def longest_interior_symbols(self) -> np.ndarray:
        """Return the index of each window's longest interior symbol, or -1. Break ties by id, then by position."""
        max_position = 2**_POSITION_BITS - 1
        priority = np.minimum(np.diff(self.edges), 2**11 - 1) << 20 | (
            self.names >> np.uint64(44)
        ).view(np.int64)
        range_max = priority << _POSITION_BITS | max_position - np.arange(len(priority))
        indices = np.full(len(self.first), -1)
        sizes = self.last - self.first + 1
        span = 1
        while span <= sizes.max():
            # Sparse table query: `range_max[i]` covers `span` symbols from `i`, so two ranges cover these interiors.
            windows = np.flatnonzero((sizes >= span) & (sizes < 2 * span))
            max_keys = np.maximum(
                range_max[self.first[windows]], range_max[self.last[windows] - span + 1]
            )
            indices[windows] = max_position - (max_keys & max_position)
            range_max = np.maximum(range_max[:-span], range_max[span:])
            span = 2 * span
        return indices


def recompression_levels(width: int) -> int:
    """Return how many levels can be applied while a window is still expected to have several interior symbols.

    Each level drops about three boundary symbols.
    """
    levels, n_symbols = 0, width
    while (n_symbols := (n_symbols - 3) * _KEPT_SHARE) >= 5:
        levels += 1
    return max(levels, 1)


def recompress(words: np.ndarray, starts: np.ndarray, width: int, levels: int) -> Parse:
    """Parse hashed words, tracking the windows of `width` words that begin at `starts`."""
    parse = Parse(words, np.arange(len(words) + 1), starts, starts + width - 1)
    for level in range(levels):
        parse = parse.name_runs(level).name_pairs(level)
    return parse


def find_anchors(
    words: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group windows into runs that share an anchor, and return each run's first window index and anchor hash.

    A window's anchor is its longest interior symbol after `recompression_levels` levels, plus the adjacent words
    guaranteed to be inside the window: one per level on each side. A window with an empty interior is its own
    anchor. Identical windows therefore have identical anchors, and the windows within a run are all distinct.
    """
    if not len(starts):
        return starts, words[:0]
    levels = recompression_levels(width)
    parse = recompress(words, starts, width, levels)
    symbols = parse.longest_interior_symbols()
    run_starts = np.flatnonzero(run_start_mask(symbols) | (symbols < 0))
    no_interior = symbols[run_starts] < 0
    symbols = symbols[run_starts][symbols[run_starts] >= 0]
    context_hashes = window_hashes(words, levels)
    before = context_hashes[parse.edges[symbols] - levels]
    after = context_hashes[parse.edges[symbols + 1]]
    anchor_hashes = np.empty(len(run_starts), np.uint64)
    anchor_hashes[~no_interior] = combine_hashes(
        combine_hashes(parse.names[symbols], before), after
    )
    anchor_hashes[no_interior] = window_fingerprints(
        words, starts[run_starts[no_interior]], width
    )
    return run_starts, anchor_hashes


def find_phrase_starts(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Group windows into runs that start in the same high-level symbol, and return each run's first window index.

    Recompression continues until symbols are about twice the window width. Duplicates of a long passage are
    then split at the same positions, except near its boundaries.
    """
    if not len(starts):
        return starts
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[
        recompress(
            words, starts[:0], width, round(math.log(2 * width, 1 / _KEPT_SHARE))
        ).edges
    ] = True
    return np.flatnonzero(
        is_boundary[starts] | run_start_mask(starts - np.arange(len(starts)))
    )


def span_fingerprints(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a hash of all the words in each variable-length span."""
    offsets = concat_ranges(np.zeros_like(sizes), sizes)
    return row_sums(
        combine_hashes(words[np.repeat(starts, sizes) + offsets], offsets, seed),
        sizes_to_bounds(sizes),
    )


def window_fingerprints(
    words: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Return a hash of each window, skipping words outside the windows. `starts` must be in ascending order."""
    steps = np.minimum(np.diff(starts, append=len(words) + width), width)
    return window_hashes(mix64(words[concat_ranges(starts, steps)], seed), width)[
        sizes_to_bounds(steps)[:-1]
    ]
