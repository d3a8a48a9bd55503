from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.recompression import find_anchors, find_phrase_starts, recompress
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    settings,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    apply_random_edits,
    split,
    table,
    with_conflicting_columns,
    words,
)


def deduplicate_brute_force(texts, width):
    seen, deduplicated = set(), []
    for doc_words in map(split, texts):
        removed_positions = set()
        for start in range(len(doc_words) - width + 1):
            if (ngram := tuple(doc_words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(doc_words) if i not in removed_positions]
        )
    return deduplicated


def hash_tokens(tokens):
    return mix64(np.array(tokens, np.uint64))


TOKEN_LIST_STRATEGY = st.lists(st.integers(0, 3), max_size=30)


@limits(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60),
    TOKEN_LIST_STRATEGY,
    TOKEN_LIST_STRATEGY,
    TOKEN_LIST_STRATEGY,
)
def test_passage_interior_and_anchor_do_not_depend_on_context(
    passage, prefix, gap, suffix
):
    token_hashes = hash_tokens(prefix + passage + gap + passage + suffix)
    width = len(passage)
    starts = np.array([len(prefix), len(prefix) + width + len(gap)])
    parse = recompress(token_hashes, starts, width, levels=3)
    first_interior, second_interior = (
        parse.names[first : max(first, last + 1)].tolist()
        for first, last in zip(parse.first, parse.last)
    )
    assert first_interior == second_interior
    run_starts, keys = find_anchors(token_hashes, starts, width)
    assert run_starts.tolist() == [0, 1] and keys[0] == keys[1]


def test_anchors_are_sparse_and_duplicates_share_phrase_boundaries():
    passage = Random(0).choices(range(10**6), k=5000)
    token_hashes = hash_tokens([*passage, 1, 2, 3, *passage])
    starts = np.arange(10_003 - 19)
    assert len(find_anchors(token_hashes, starts, 20)[0]) < 0.2 * len(starts)
    phrase_starts = find_phrase_starts(token_hashes, starts, 20)
    assert len(phrase_starts) < 0.05 * len(starts)
    assert len(set(phrase_starts) & set(phrase_starts - 5003)) > 0.45 * len(
        phrase_starts
    )


@pytest.mark.parametrize("width", [1, 4, 20, 50])
def test_retained_words_match_brute_force(spark, width):
    rng = Random(width)
    passage = words(rng, 400)
    long_doc = words(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        "\n".join(apply_random_edits(rng, long_doc, 900) + long_doc[:777]),
    ]
    for _ in range(60):
        start = rng.randrange(300)
        size = rng.choice([width - 1, width, width + 1, 90])
        texts.append(
            " ".join(
                words(rng, rng.randrange(30))
                + passage[start : start + size]
                + words(rng, 9)
            )
        )
        texts.append(" ".join(rng.choices("ab", weights=(5, 1), k=rng.randrange(120))))
        texts.append(" ".join(words(rng, rng.randint(1, 25)) * 5))
    with settings(spark, MULTI_PARTITION_CONF):
        result_rows = sorted(
            collect_tuples(
                remove_repeated_passages(
                    make_documents_df(spark, texts).select("doc_id", "text"), width
                )
            )
        )
    for (_, text, n_words, n_removed), original, expected in zip(
        result_rows, texts, deduplicate_brute_force(texts, width), strict=True
    ):
        assert (split(text), n_words, n_removed) == (
            expected,
            len(split(original)),
            len(split(original)) - len(expected),
        )


def test_handles_edge_case_ids_and_extra_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, None),
        (2, "c\na  b\td", "y"),
        (None, "a b"),
        (3, None),
        (-5, "c a"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "N_WORDS", "kept", "alone", "copy", "others"
    )
    result_df = remove_repeated_passages(docs_df, width=2)
    assert_same_rows(
        result_df.select("doc_id", "text", "lang", "n_words", "n_removed"),
        [
            (-5, "c a", None, 2, 0),
            (1, "a b", "x", 2, 0),
            (2, "\td", "y", 4, 3),
            (3, None, None, 0, 0),
            (None, "a b", None, 2, 0),
        ],
    )
    assert {
        (row["kept"], row["others"], row["odd.`name"])
        for row in collect_dicts(result_df)
    } == {("mine",) * 3}


@pytest.mark.parametrize("columns", [("doc_id", "text"), ("lang", "text", "doc_id")])
def test_texts_are_shuffled_once(spark, tmp_path, columns):
    make_documents_df(spark, ["a b c " * 30] * 9).write.parquet(
        path := str(tmp_path / "documents")
    )
    result_df = remove_repeated_passages(spark.read.parquet(path).select(*columns))
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .split("== Initial Plan ==")[0]
        .count("PushedFilters: [IsNotNull(doc_id)]")
        == 1
    )


@pytest.mark.parametrize("languages", ["xyz", "zyx", "xzy"])
def test_tie_break_does_not_depend_on_row_order(spark, languages):
    docs_df = table(
        spark, "documents", [(1, "a b", language) for language in languages]
    )
    result_df = remove_repeated_passages(
        docs_df.selectExpr("*", "map('pages', 1) AS unsortable")
    )
    assert collect_tuples(result_df.select("doc_id", "text", "lang")) == [
        (1, "a b", "z")
    ]
