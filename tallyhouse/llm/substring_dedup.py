"""Deduplicate substrings across a corpus, using recompression symbols to find repeated passages."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    run_start_mask,
    interval_mask,
    from_list_array,
    bounds_to_row_indices,
    row_sums,
)
from tallyhouse.llm.recompression import (
    find_anchors,
    window_fingerprints,
    find_phrase_starts,
    span_fingerprints,
)
from tallyhouse.llm.tasks import columns_except, flat_map_texts
from tallyhouse.llm.texts import Spans, Texts

_RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed")
# A 64- or 96-bit hash, with the document and the run of windows where it occurs.
_HASHED_RUNS_SCHEMA = "high long, low int, doc_id long, run long"
# A run is encoded as a single integer: size * _RUN_UNIT + start offset within its document.
_RUN_UNIT = 2**32


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove from `text` every word in a window of `width` words that duplicates an earlier window.

    Words are split on ASCII whitespace and compared without normalisation. Windows are ordered by `doc_id`,
    then by start position. Whitespace around removed passages is preserved. The result has the input columns
    plus `n_words` and `n_removed`, which overwrite any existing columns with those names.

    The first aggregation counts symbols at two recompression levels across the corpus. If a high-level symbol and
    the words following it occurred earlier, all its windows are marked as duplicates at once. A window whose
    anchor symbol occurs only once is unique. A second aggregation finds the first occurrence of each remaining
    candidate window. Every duplicate is verified with a 96-bit fingerprint of all its words.

    Only first occurrences are joined back to their documents. Even a passage shared by a third of the corpus
    is therefore aggregated map-side and cannot skew a join.

    Null or empty text is unchanged and has no words. Rows are deduplicated by `doc_id`, keeping the
    lexicographically greatest text and breaking ties by the greatest string value of the other columns.
    Rows with a null `doc_id` cannot be ordered, so they pass through unchanged. Empty input gives empty output.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    extra_cols = columns_except(docs, _RESULT_COLUMNS)
    df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*extra_cols).alias("others"),
    )
    df = df if extra_cols else df.drop("others")
    sort_cols = [F.col(name).cast("string").desc() for name in df.columns[1:]]
    # All three passes read every column of these rows, so Spark can reuse the exchange and shuffle the texts once.
    unique_df = (
        df.filter(F.col("doc_id").isNotNull())
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_cols)),
        )
        .filter(F.col("copy") == 1)
        .drop("copy")
    )
    symbols_df = _find_first_occurrences(
        flat_map_texts(
            unique_df, _HASHED_RUNS_SCHEMA, partial(_symbol_rows, width), "doc_id"
        )
    )
    is_phrase = F.col("low").isNotNull()
    annotated_df = _with_runs(
        unique_df, symbols_df, fresh=is_phrase, alone=~is_phrase & (F.col("uses") == 1)
    )
    candidates_df = flat_map_texts(
        annotated_df,
        _HASHED_RUNS_SCHEMA,
        partial(_candidate_window_rows, width),
        "doc_id",
        "fresh",
        "alone",
    )
    resolved_df = _with_runs(
        annotated_df, _find_first_occurrences(candidates_df), first=F.lit(True)
    )
    carried = df.drop("text").schema
    schema = StructType(
        [*StructType.fromDDL("text string, n_words long, n_removed long"), *carried]
    )
    deduped_df = flat_map_texts(
        resolved_df,
        schema,
        partial(_remove_duplicate_windows, width),
        "text",
        "fresh",
        "alone",
        "first",
        *carried.names,
    )

    n_words = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    null_id_df = df.filter(F.col("doc_id").isNull()).withColumns(
        {"n_words": n_words, "n_removed": F.lit(0)}
    )
    return deduped_df.unionByName(null_id_df).select(
        "doc_id", "text", *(["others.*"] if extra_cols else []), "n_words", "n_removed"
    )


def _find_first_occurrences(runs_df: DataFrame) -> DataFrame:
    """Return each hash's occurrence count (`uses`) and its run in the document with the smallest `doc_id`."""
    first = (F.min("doc_id").alias("doc_id"), F.min_by("run", "doc_id").alias("run"))
    return runs_df.groupBy("high", "low").agg(F.count("*").alias("uses"), *first)


def _with_runs(docs: DataFrame, runs_df: DataFrame, **filters: Column) -> DataFrame:
    """Add an array column of each document's matching runs per filter. The arrays are shorter than its text."""
    tagged_df = runs_df.select(
        "doc_id",
        *(F.when(cond, F.col("run")).alias(name) for name, cond in filters.items()),
    )
    # Each task has few runs per document, so partial aggregation before the shuffle would save nothing.
    partitioned_df = tagged_df.filter(F.coalesce(*filters).isNotNull()).repartition(
        "doc_id"
    )
    run_lists_df = partitioned_df.groupBy("doc_id").agg(
        *(F.collect_list(name).alias(name) for name in filters)
    )
    return docs.join(run_lists_df.hint("merge"), "doc_id", "left")


def _encode_runs(
    words: Spans, doc_ids: pa.Array, starts: np.ndarray, sizes: np.ndarray | int
) -> tuple:
    doc_indices = words.owners[starts]
    return (
        doc_ids.take(doc_indices),
        sizes * _RUN_UNIT + starts - words.bounds[doc_indices],
    )


def _window_start_mask(words: Spans, run_lists: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that start a window in one of the given runs."""
    runs, bounds = from_list_array(run_lists)
    starts = words.bounds[bounds_to_row_indices(bounds)] + runs % _RUN_UNIT
    return interval_mask(starts, starts + runs // _RUN_UNIT, len(words))


def _first_in_document(
    high: np.ndarray, low: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the index of each hash's first occurrence per document. Only these can be first in the corpus."""
    order = np.argsort(high, kind="stable")
    return np.sort(order[run_start_mask(high[order], low[order], doc_indices[order])])


def _symbol_rows(width: int, texts: Texts, doc_ids: pa.Array) -> tuple:
    """Return phrase rows keyed by fingerprint, followed by anchor rows, which have a null `low`."""
    words = texts.words()
    starts = words.window_starts(width)
    run_starts = find_phrase_starts(words.hashes, starts, width)
    offsets, sizes = starts[run_starts], np.diff(run_starts, append=len(starts))
    high, low = (
        span_fingerprints(words.hashes, offsets, sizes + width - 1, seed)
        for seed in (0, 1)
    )
    indices = _first_in_document(high, low, words.owners[offsets])

    run_starts, anchors = find_anchors(words.hashes, starts, width)
    offsets = np.concatenate((offsets[indices], starts[run_starts]))
    sizes = np.concatenate((sizes[indices], np.diff(run_starts, append=len(starts))))
    lows = pa.concat_arrays(
        [pa.array(low[indices].astype(np.int32)), pa.nulls(len(anchors), pa.int32())]
    )
    return (
        np.concatenate((high[indices], anchors)).view(np.int64),
        lows,
        *_encode_runs(words, doc_ids, offsets, sizes),
    )


def _candidate_window_rows(
    width: int, texts: Texts, doc_ids: pa.Array, fresh: pa.Array, alone: pa.Array
) -> tuple:
    words = texts.words()
    starts = np.flatnonzero(
        _window_start_mask(words, fresh) & ~_window_start_mask(words, alone)
    )
    high, low = (
        window_fingerprints(words.hashes, starts, width, seed) for seed in (0, 1)
    )
    indices = _first_in_document(high, low, words.owners[starts])
    return (
        high[indices].view(np.int64),
        low[indices].astype(np.int32),
        *_encode_runs(words, doc_ids, starts[indices], 1),
    )


def _remove_duplicate_windows(
    width: int,
    texts: Texts,
    given: pa.Array,
    fresh: pa.Array,
    alone: pa.Array,
    first: pa.Array,
    *carried: pa.Array,
) -> tuple:
    words = texts.words()
    starts = words.window_starts(width)
    is_first = _window_start_mask(words, fresh) & (
        _window_start_mask(words, alone) | _window_start_mask(words, first)
    )
    duplicate_starts = starts[~is_first[starts]]
    is_removed = interval_mask(duplicate_starts, duplicate_starts + width, len(words))
    cleaned_texts = pc.if_else(given.is_valid(), words.cut(is_removed), None)
    return cleaned_texts, words.counts, row_sums(is_removed, words.bounds), *carried
