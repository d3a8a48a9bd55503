import math
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows, get_physical_plan, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    table,
    with_conflicting_columns,
    words,
)


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_hits_brute_force(text, items, min_words, min_coverage):
    doc_words = normalise_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, normalise_words(item))
        for item_id, item in items
        if normalise_words(item)
    ):
        width = min(min_words, math.ceil(min_coverage * len(item)))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in ngrams:
                hits.update(range(start, start + width))
                matched_ids.add(item_id)
    return sorted(hits), sorted(map(str, matched_ids - {None}))


@limits(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(items)
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1
    for end, (_, length) in enumerate(automaton.walk(text), 1):
        match_lengths = [
            size
            for size in range(1, end + 1)
            if any(text[end - size : end] in item for item in items)
        ]
        assert length == max(match_lengths, default=0)


@pytest.mark.parametrize(
    ("min_words", "min_coverage", "block_bytes"),
    [(10, 1.0, 2**20), (10, 1.0, 700), (6, 0.5, 2**20), (1, 1.0, 2**20)],
)
def test_hits_match_brute_force(spark, min_words, min_coverage, block_bytes):
    rng = Random(min_words)
    passages = [words(rng, size) for size in (1, 2, 3, 9, 10, 11, 40, 60)]
    passages += [rng.choices("ab", k=size) for size in (4, 7, 12, 30)] + [
        passages[-1][5:30],
        passages[-1][7:12],
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, "?!"),
        (None, "One, word"),
        (3, "É é"),
    ] * 2
    texts = [*EDGE_CASE_TEXTS, " ".join(words(rng, 20_000) + passages[6]), *passages[1]]
    for passage in passages * 4:
        start = rng.choice([0, 0, 1, 3])
        excerpt = rng.choice([" ", ", ", "_\n"]).join(
            passage[start : start + rng.choice([9, 10, 60])]
        )
        texts.append(
            " ".join(
                [
                    *words(rng, rng.randrange(5)),
                    excerpt.upper(),
                    *rng.choices("ab", k=9),
                ]
            )
        )

    benchmark_df = table(spark, "benchmark", items)
    result_df = decontaminate(
        make_documents_df(spark, texts),
        benchmark_df,
        min_words,
        min_coverage,
        block_bytes,
    )
    for row in collect_dicts(result_df):
        hits, matched_ids = find_hits_brute_force(
            row["text"], items, min_words, min_coverage
        )
        doc_words, hit_set = normalise_words(row["text"]), set(hits)
        assert (row["hit_words"], row["item_ids"], row["contaminated"]) == (
            hits,
            matched_ids,
            bool(hits),
        )
        assert (row["n_words"], row["n_hit"]) == (len(doc_words), len(hits))
        assert normalise_words(row["clean_text"]) == [
            word for i, word in enumerate(doc_words) if i not in hit_set
        ]
        assert hits or row["clean_text"] == row["text"]
    assert result_df.count() == len(texts) and "Exchange" not in get_physical_plan(
        result_df
    )


def test_handles_edge_case_ids_extra_columns_and_empty_benchmark(spark):
    rows = [(None, "Say: Red Fox!"), (1, "red"), (1, "red"), (2, "fox")]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "item_ids", "N_HIT", "clean_text", "note"
    )
    result_df = decontaminate(docs_df, table(spark, "benchmark", [(9, "red fox")]))
    assert_same_rows(
        result_df.select("doc_id", "clean_text", "n_hit", "note"),
        [(None, "Say: !", 2, "mine"), *((*row, 0, "mine") for row in rows[1:])],
    )
    assert_same_rows(
        decontaminate(docs_df, table(spark, "benchmark", [])).select(
            "doc_id", "clean_text"
        ),
        rows,
    )
