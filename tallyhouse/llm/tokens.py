"""Tokenize documents with a `tokenizers` vocabulary and split the token ids into pieces of bounded length."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    sizes_to_bounds,
    from_list_array,
    bounds_to_row_indices,
    concat_ranges,
)
from tallyhouse.llm.tasks import flat_map_texts
from tallyhouse.llm.texts import Texts

# Token ids are stored as unsigned 32-bit integers, little-endian.
ID_TYPE = np.dtype("<u4")

_ID_LISTS = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 2**27
_TEXTS_PER_CALL = 256
# Larger slices have fewer distinct words per byte, and each distinct word costs a cache lookup.
_SLICE_BYTES = 2**22


class TokenEncoder:
    """Tokenizer wrapper that encodes texts without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently of its context. In that case ids are
    cached per word and only cache misses are tokenized, which is much faster. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *ids_per_word = self._encode(
            pa.array([b" One two,\n\n3\tfour. ", b"One", b"two,", b"3", b"four."])
        ).to_pylist()
        self._by_words = text_ids == sum(ids_per_word, [])
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their row bounds."""
        if not self._by_words:
            return from_list_array(self._encode(texts.whole().contents()))
        words = texts.words()
        dict_encoded = words.contents().dictionary_encode()
        ids, bounds = from_list_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, bounds[words.bounds]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, self._encode(new_words)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LISTS
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _ID_LISTS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_batches)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of `max_tokens`; only the last may be shorter.

    The output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (packed as `ID_TYPE`). The tokenizer file only needs to exist on the driver.

    Each row is treated as a separate document, so `doc_id` may be null or duplicated. A null or empty text
    produces one piece containing only `end_id`. Other columns are ignored, and empty input gives empty output.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return flat_map_texts(
        texts_df,
        schema,
        partial(_tokenize_batch, shared, end_id, max_tokens),
        "doc_id",
        slice_bytes=_SLICE_BYTES,
    )


def _tokenize_batch(
    shared: Broadcast, end_id: int, max_tokens: int, texts: Texts, doc_ids: pa.Array
) -> tuple:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TokenEncoder(shared.value["definition"])
    ids, bounds = shared.value["encoder"].encode(texts)
    ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE, copy=False)
    doc_lengths = np.diff(bounds) + 1

    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = bounds_to_row_indices(sizes_to_bounds(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_bounds(piece_lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_lengths), buffers)
    return (
        doc_ids.take(doc_indices),
        piece_indices,
        piece_indices * max_tokens,
        piece_lengths,
        packed_ids,
    )
