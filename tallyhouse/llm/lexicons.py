"""Match lexicons of words and word stems against text, and learn lexicons from labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HashIndex,
    combine_hashes,
    mix64,
    bounds_to_row_indices,
)
from tallyhouse.llm.features import SparseVectors, collect_vectors
from tallyhouse.llm.tasks import flat_map_texts, store
from tallyhouse.llm.texts import Spans, Texts

_STEM_BYTES = range(4, 9)
_MAX_STEM_COUNT_PER_TEXT = 3
_MIN_STRENGTH = 0.05
_LEAK_PROBABILITY = 0.01
_ITERATIONS = 20


def word_terms(words: Iterable[str]) -> np.ndarray:
    """Return the whole-word term hashes of `words`."""
    return Texts.of(list(words)).plain_words().hashes


def iter_terms(words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(word_indices, term_hashes)` for each stem (prefix) length, then for whole words."""
    for stem_length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= stem_length)
        yield word_indices, mix64(
            Spans(
                words.texts,
                words.starts[word_indices],
                words.starts[word_indices] + stem_length,
            ).hashes
        )
    yield np.arange(len(words)), words.hashes


def count_terms(lexicon: HashIndex, texts: Texts) -> SparseVectors:
    """Count the occurrences of each lexicon term in each text."""
    words = texts.plain_words()
    word_indices, terms = map(np.concatenate, zip(*iter_terms(words)))
    positions, term_ids = lexicon.find(terms)
    return SparseVectors.counted(
        words.owners[word_indices[positions]], term_ids, len(texts)
    )


def count_longest_terms(lexicon: HashIndex, words: Spans) -> SparseVectors:
    """Count terms like `count_terms`, using only the longest lexicon match for each word."""
    longest_match = np.full(len(words), -1)
    for word_indices, terms in iter_terms(words):
        positions, term_ids = lexicon.find(terms)
        longest_match[word_indices[positions]] = term_ids
    return SparseVectors.counted(
        words.owners[longest_match >= 0],
        longest_match[longest_match >= 0],
        len(words.texts),
    )


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Learn the terms that predict the label in a bounded sample of `doc_id`, `text` and `mark` (a label in [0, 1]).

    Fits a noisy-OR model by expectation maximisation. Each term's strength is the probability that it causes
    a positive label on its own. Rare terms that merely co-occur with the true predictors are explained away,
    which raw counts alone cannot do.
    """
    candidates = HashIndex(select_significant_terms(sample, flukes=1))
    counts, metadata = collect_vectors(sample, partial(count_terms, candidates))
    term_presence = counts.with_values(np.ones_like(counts.values))
    labels = metadata["mark"].to_numpy()
    # Add one negative pseudo-document per term. This keeps strengths below 1 and shrinks rare terms the most.
    doc_frequencies = (
        term_presence.feature_sums(np.ones(len(labels)), len(candidates)) + 1
    )
    strengths = term_presence.feature_sums(labels, len(candidates)) / doc_frequencies
    for _ in range(_ITERATIONS):
        probabilities = 1 - (1 - _LEAK_PROBABILITY) * np.exp(
            term_presence.times(np.log1p(-strengths))
        )
        strengths = (
            strengths
            * term_presence.feature_sums(labels / probabilities, len(candidates))
            / doc_frequencies
        )
    return candidates.hashes[strengths >= _MIN_STRENGTH]


def select_significant_terms(sample: DataFrame, flukes: float = 0.01) -> np.ndarray:
    """Return the terms that occur mostly in positive documents and pass a log-likelihood ratio test.

    `flukes` is the expected number of false positives tolerated among terms of the same frequency.
    """
    total_count = F.col("uses")
    positive_count = F.col("marked")
    term_stats = store(
        flat_map_texts(
            sample,
            "term long, uses int, mark double",
            _extract_term_occurrences,
            "mark",
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("texts"),
            F.sum(total_count).alias("uses"),
            F.sum(total_count * F.col("mark")).alias("marked"),
        )
        .filter(F.col("texts") > 2)
    )
    base_rate = (
        term_stats.agg((F.sum(positive_count) + 1) / (F.sum(total_count) + 2)).first()[
            0
        ]
        or 0.5
    )

    def llr_contribution(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(count / (total_count * expected_rate)))

    # Safe to broadcast: one row per distinct term frequency, which is bounded by the sample size.
    terms_per_frequency = F.broadcast(
        term_stats.groupBy("uses").agg(F.count("*").alias("rivals"))
    )
    llr = llr_contribution(positive_count, base_rate) + llr_contribution(
        total_count - positive_count, 1 - base_rate
    )
    significant_terms = (
        term_stats.filter(2 * positive_count > total_count)
        .join(terms_per_frequency, "uses")
        .filter(llr > F.log1p(F.col("rivals") / flukes))
    )
    return significant_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)


def _extract_term_occurrences(texts: Texts, marks: pa.Array) -> tuple:
    """Return each text's terms with counts and labels. A stem counts once per distinct word it prefixes, up to a cap."""
    words = texts.plain_words()
    first_occurrences = np.sort(
        np.unique(combine_hashes(words.hashes, words.owners), return_index=True)[1]
    )
    words = Spans(
        words.texts, words.starts[first_occurrences], words.ends[first_occurrences]
    )
    word_indices, terms = map(np.concatenate, zip(*iter_terms(words)))
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    counts = SparseVectors.counted(words.owners[word_indices], term_ids, len(texts))
    capped_counts = np.minimum(counts.values, _MAX_STEM_COUNT_PER_TEXT).astype(np.int32)
    return (
        vocabulary[counts.features].view(np.int64),
        capped_counts,
        marks.take(bounds_to_row_indices(counts.bounds)),
    )
