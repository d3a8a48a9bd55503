import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from tallyhouse.llm.texts import Texts
from tests.helpers import assert_same_rows, collect_dicts, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    prose,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9'. \t\n\v\x1c\x85\xa0 ̸́ΣİßⅫ한ᅡ😀<",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
]


def vocabulary_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100_000)
    rng = Random(name)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = tokens.TokenEncoder(tokenizer.to_str())
    for _ in range(6):
        texts = [
            "",
            prose(rng, 200),
            *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=20)) for _ in range(300)),
        ]
        ids, bounds = encoder.encode(Texts.of(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_best_two_fit_swaps_smallest_item_for_tighter_pair():
    assert [
        sorted(bin_items)
        for bin_items in best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)
    ] == [[2, 3, 5], [2, 4, 4]]
    assert list(best_two_fit(np.array([5, 4, 2, 2]), 10)) == [[5, 4], [2, 2]]


@limits(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_packs_all_items_with_no_improving_swap_left(lengths):
    unpacked = Counter(lengths)
    for bin_items in best_two_fit(np.array(lengths), 30):
        unpacked.subtract(bin_items)
        remaining, slack = list(unpacked.elements()), 30 - sum(bin_items)
        pair_sums = (a + b for i, a in enumerate(remaining) for b in remaining[:i])
        assert slack >= 0 and not any(
            min(bin_items) < pair_sum <= min(bin_items) + slack
            for pair_sum in pair_sums
        )
    assert not any(unpacked.values())


def test_sequences_preserve_all_documents_and_are_nearly_full(spark):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(prose(rng, rng.randrange(120)) for _ in range(500)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (4, texts[4]),
        *[(9999, "the same row")] * 250,
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "length", "piece"
    )
    with settings(spark, MULTI_PARTITION_CONF):
        pieces_df = with_conflicting_columns(
            tokens.tokenize_into_pieces(docs_df, vocabulary_path(), 1, 256),
            "offset",
            "shard",
            "number",
        )
        packed_df = pack_pieces(pieces_df, 256, shard_pieces=400)
        packed_rows = collect_dicts(packed_df)
        sequences = collect_dicts(assemble_sequences(packed_df))

    sequence_tokens = {
        row["sequence_id"]: np.frombuffer(row["ids"], tokens.ID_TYPE).tolist()
        for row in sequences
    }
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (
                row["doc_id"],
                row["piece"],
                row["start"],
                sequence_tokens[row["sequence_id"]][row["offset"] :][: row["length"]],
            )
            for row in packed_rows
        ],
        [
            (doc_id, start // 256, start, ids[start : start + 256])
            for doc_id, ids in encoded_docs
            for start in range(0, len(ids), 256)
        ],
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert (row["offset"], row["shard"]) == (
            sequence_lengths[row["sequence_id"]],
            "mine",
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) == 256 and sum(
        sequence_lengths.values()
    ) > 0.98 * 256 * len(sequence_lengths)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(spark.createDataFrame([(5,), (length,)], "length long"), 10)
