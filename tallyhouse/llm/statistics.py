"""Text statistics (counts and ratios) used by the quality rules."""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    run_start_mask,
    combine_hashes,
    interval_mask,
    occurrence_counts,
    row_sums,
    window_hashes,
)
from tallyhouse.llm.texts import Texts

# The characters counted as symbols, and the UTF-8 continuation bytes.
SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Maps each ratio name to its (numerator, denominator) fields.
RATIOS = {
    "repeats": ("n_repeat_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "line_ends": ("n_lines", "n_words"),
    "word_ends": ("n_words", "word_chars"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}

_REPEAT_WIDTH = 3
_SHORT_WORD_BYTES = 3


class Statistics(NamedTuple):
    """Arrays of counts, with one entry per text. Words are split on ASCII whitespace, and lines on line feeds."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_marks: np.ndarray
    n_short_words: np.ndarray
    n_top_word: np.ndarray
    n_distinct_words: np.ndarray
    n_doubled_words: np.ndarray

    def shares(self, names: Iterable[str] = tuple(RATIOS)) -> np.ndarray:
        """Return the named ratios, one row per text. Values are in [0, 1], and all 0 for a text with no words."""
        ratios = (RATIOS[name] for name in names)
        return np.column_stack(
            [
                getattr(self, numer) / np.maximum(getattr(self, denom), 1)
                for numer, denom in ratios
            ]
        )


def measure(texts: Texts) -> Statistics:
    """Compute statistics over the full content of each text.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words in a trigram that occurs more than once in the
    text. `n_marks` counts ASCII punctuation, `n_top_word` is the frequency of the most common word, and
    `n_doubled_words` counts words equal to the preceding word.
    """
    words, lines = texts.words(), texts.lines()
    doc_word_hashes = combine_hashes(words.hashes, words.owners)
    word_freqs = occurrence_counts(doc_word_hashes)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, words.owners, word_freqs)

    ngram_starts = words.window_starts(_REPEAT_WIDTH)
    repeat_starts = ngram_starts[
        occurrence_counts(window_hashes(doc_word_hashes, _REPEAT_WIDTH)[ngram_starts])
        > 1
    ]

    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, first_indices = np.unique(
        combine_hashes(lines.hashes, lines.owners)[has_words], return_index=True
    )
    n_lines = row_sums(has_words, lines.bounds)

    word_lengths = words.ends - words.starts
    return Statistics(
        n_words=words.counts,
        word_chars=row_sums(word_lengths, words.bounds)
        - texts.count(_UTF8_CONTINUATION_BYTES),
        n_symbols=texts.count(SYMBOLS),
        n_dup_lines=n_lines
        - np.bincount(lines.owners[has_words][first_indices], minlength=len(texts)),
        n_repeat_words=row_sums(
            interval_mask(repeat_starts, repeat_starts + _REPEAT_WIDTH, len(words)),
            words.bounds,
        ),
        n_lines=n_lines,
        n_capitals=texts.count(string.ascii_uppercase.encode()),
        n_digits=texts.count(string.digits.encode()),
        n_marks=texts.count(string.punctuation.encode()),
        n_short_words=row_sums(word_lengths <= _SHORT_WORD_BYTES, words.bounds),
        n_top_word=max_word_freq,
        n_distinct_words=np.rint(row_sums(1 / word_freqs, words.bounds)).astype(
            np.int64
        ),
        n_doubled_words=row_sums(~run_start_mask(doc_word_hashes), words.bounds),
    )
