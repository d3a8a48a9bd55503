"""Benchmark decontamination: detect and remove benchmark passages from documents using a suffix automaton."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HashIndex,
    interval_mask,
    from_list_array,
    bounds_to_row_indices,
    row_sums,
    to_list_array,
    window_hashes,
)
from tallyhouse.llm.suffix_automaton import ROOT, SuffixAutomaton
from tallyhouse.llm.tasks import store, with_computed_columns
from tallyhouse.llm.texts import Spans, Texts

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, hit_words array<int>, item_ids array<string>, clean_text string"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Flag and remove spans of `text` that match at least `min_words` words or `min_coverage` of a benchmark item.

    `benchmark` must have `item_id` and `text` columns. Text is tokenized on non-alphanumeric ASCII characters,
    with A-Z lowercased. Adds or overwrites these columns: `n_words`; `n_hit` and `hit_words`, the count and
    positions of the matched words; `item_ids`, the matched items as sorted strings; `contaminated`; and
    `clean_text`, the text with the matched spans removed.

    Documents are never shuffled. Each task holds an automaton for about `block_bytes` of benchmark text. Larger
    benchmarks are hash-partitioned into blocks of that size, with one pass over the documents per block.

    Rows are processed independently, so ids may be null or duplicated. Null or empty text has no words and is
    left unchanged. Items with no words never match, items with a null id are removed but not listed, and
    duplicate items are listed once. An empty benchmark flags nothing, and empty input returns an empty result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    empty_array = F.array()
    result = docs.withColumns(
        {
            "hit_words": empty_array.cast("array<int>"),
            "item_ids": empty_array.cast("array<string>"),
        }
    )
    for block in range(n_blocks):
        block_items = items.filter(
            (F.length("text") > 0)
            & (F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        )
        ids, texts = (
            column.combine_chunks()
            for column in block_items.distinct().toArrow().columns
        )
        index = BenchmarkIndex(
            ids.to_pylist(), Texts.of(texts), min_words, min_coverage
        )
        # Materialize between passes so that a task only holds one block's automaton at a time.
        result = store(result) if block else result
        result = with_computed_columns(
            result,
            _CONTAMINATION_SCHEMA,
            partial(_decontaminate_batch, index),
            "hit_words",
            "item_ids",
        )
    contaminated = F.col("n_hit") > 0
    return result.withColumns(
        {"contaminated": contaminated, "clean_text": F.coalesce("clean_text", "text")}
    )


class BenchmarkIndex:
    """Suffix automaton over benchmark items, marking the states where a match reaches an item's minimum length."""

    def __init__(
        self,
        item_ids: Sequence[str | None],
        texts: Texts,
        min_words: int,
        min_coverage: float,
    ):
        words = texts.plain_words()
        sequences = [
            words.hashes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        min_lengths = np.clip(
            np.ceil(words.counts * min_coverage - 1e-9), 1, min_words
        ).astype(np.int64)
        self._automaton = automaton = SuffixAutomaton(sequences)

        # state -> minimum match length -> ids of the items that contain that span and match at that length.
        self._marks: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, sequence, min_length in zip(
            item_ids, sequences, min_lengths.tolist()
        ):
            for state, length in automaton.walk(sequence):
                if length >= min_length:
                    self._marks[automaton.suffix_state(state, min_length)].setdefault(
                        min_length, set()
                    ).add(item_id)
        self._nearest_mark = [ROOT] * len(automaton.link)
        for state in np.argsort(automaton.longest)[1:].tolist():
            self._nearest_mark[state] = (
                state
                if state in self._marks
                else self._nearest_mark[automaton.link[state]]
            )

        self._min_words = min_words
        self._pairs = HashIndex(window_hashes(words.hashes, 2)[words.window_starts(2)])
        in_short_item = min_lengths[words.owners] < min_words
        self._short_words = HashIndex(words.hashes[in_short_item])
        self._short_limits = np.full(len(self._short_words), min_words)
        np.minimum.at(
            self._short_limits,
            self._short_words.find(words.hashes[in_short_item])[1],
            min_lengths[words.owners[in_short_item]],
        )

    def matches(self, words: Spans) -> Iterator[tuple[int, int, set]]:
        """Yield `(start, end, item_ids)` for each word span that matches items at exactly their minimum length."""
        suffix_link = self._automaton.link
        nearest_mark = self._nearest_mark
        for start, stop in self._streams(words):
            for end, (state, length) in enumerate(
                self._automaton.walk(words.hashes[start:stop].tolist()), start + 1
            ):
                while (state := nearest_mark[state]) != ROOT:
                    for min_length, item_ids in self._marks[state].items():
                        if min_length <= length:
                            yield end - min_length, end, item_ids
                    state = suffix_link[state]

    def _streams(self, words: Spans) -> Iterator[tuple[int, int]]:
        """Return the candidate word ranges to scan with the automaton.

        A match cannot cross a bigram that is absent from the benchmark, so the input is split at those bigrams.
        Segments too short to match any item they share a word with are skipped.
        """
        continues_segment = np.zeros(len(words) + 1, bool)
        continues_segment[self._pairs.find(window_hashes(words.hashes, 2))[0] + 1] = (
            True
        )
        continues_segment[words.bounds] = False
        segment_bounds = np.flatnonzero(~continues_segment)
        min_lengths = np.full(len(segment_bounds) - 1, self._min_words)
        positions, ranks = self._short_words.find(words.hashes)
        np.minimum.at(
            min_lengths,
            np.searchsorted(segment_bounds, positions, "right") - 1,
            self._short_limits[ranks],
        )
        candidates = np.flatnonzero(np.diff(segment_bounds) >= min_lengths)
        return zip(
            segment_bounds[candidates].tolist(), segment_bounds[candidates + 1].tolist()
        )


def _decontaminate_batch(
    index: BenchmarkIndex, texts: Texts, earlier_hits: pa.Array, earlier_items: pa.Array
) -> tuple:
    words = texts.plain_words()
    matched_ids = [set(item_ids) for item_ids in earlier_items.to_pylist()]
    starts, ends = [], []
    for start, end, item_ids in index.matches(words):
        starts.append(start)
        ends.append(end)
        matched_ids[words.owners[start]] |= item_ids
    hit_mask = interval_mask(
        np.array(starts, np.int64), np.array(ends, np.int64), len(words)
    )
    positions, bounds = from_list_array(earlier_hits)
    hit_mask[words.bounds[bounds_to_row_indices(bounds)] + positions] = True

    n_hit = row_sums(hit_mask, words.bounds)
    hit_indices = np.flatnonzero(hit_mask)
    hit_words = to_list_array(
        hit_indices - words.bounds[words.owners[hit_indices]],
        np.searchsorted(hit_indices, words.bounds),
    )
    # Return null for unchanged texts to avoid sending them back to the JVM.
    changed_rows = pa.array(np.arange(len(texts)), mask=n_hit == 0)
    clean_texts = (
        Spans(texts, words.starts, words.ends).cut(hit_mask).take(changed_rows)
    )
    return (
        words.counts,
        n_hit,
        hit_words,
        [sorted(item_ids - {None}) for item_ids in matched_ids],
        clean_texts,
    )
