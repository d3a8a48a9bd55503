"""Tests for the quality rules, their isolation forest, and the quality classifier."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.factorisation_machine import FactorisationMachine
from tallyhouse.llm.features import SparseVectors
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.quality_classifier import fit_quality_model, score_quality
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.samples import bounded_sample
from tallyhouse.llm.statistics import measure
from tallyhouse.llm.texts import Texts
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    split,
    table,
    with_conflicting_columns,
)

LABELLED_COUNT = 300


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (every eighth is junk) and labels for the first `LABELLED_COUNT` of them."""
    rng = Random(0)
    texts = [
        (prose if doc_id % 8 else junk)(rng, rng.randint(60, 300))
        for doc_id in range(500)
    ]
    labels = [(doc_id, int(doc_id % 8 > 0)) for doc_id in range(LABELLED_COUNT)] + [
        (1, None),
        (None, 0),
        (9999, 0),
    ]
    return make_documents_df(spark, texts), table(spark, "labels", labels)


def counts_by_brute_force(text):
    doc_words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_counts = Counter(zip(doc_words, doc_words[1:], doc_words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(doc_words))
        if trigram_counts[tuple(doc_words[i : i + 3])] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force():
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#<",
        "a long word",
        "\xa0",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *("".join(rng.choices(fragments, k=size % 70)) for size in range(900)),
    ]
    counts = np.column_stack(measure(Texts.of(texts))[:5])
    assert list(map(tuple, counts.tolist())) == list(map(counts_by_brute_force, texts))


def test_isolation_forest_ranks_outliers_highest_and_is_neutral_when_fit_on_identical_points():
    points = np.vstack(
        (np.random.default_rng(0).normal(size=(500, 3)), [[9, 0, 0], [0, -9, 9]])
    )
    scores = IsolationForest.grow(points, 100, 256, 0).scores(points)
    assert set(np.argsort(scores)[-2:]) == {500, 501} and np.median(scores) < 0.5
    assert IsolationForest.grow(np.ones((9, 3)), 5, 8, 0).scores(
        points
    ) == pytest.approx(0.5)


def test_isolation_forest_rejects_unlabelled_junk_and_keeps_prose(corpus):
    result_df = apply_quality_rules(*corpus).filter(f"doc_id >= {LABELLED_COUNT}")
    assert result_df.filter("NOT base_failed AND NOT kept").count() > 15
    assert result_df.filter("kept <> (doc_id % 8 > 0)").count() <= 2


def test_base_rule_thresholds_with_edge_case_rows_and_no_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = unique_words[:15] * 2 + unique_words[20:]
    expected_kept = {
        " ".join(unique_words): True,
        " ".join(unique_words[1:]): False,
        " ".join(half_repeated): True,
        " ".join(half_repeated[:-1]): False,
    }
    rows = [
        (doc_id, text)
        for text in [*expected_kept, *EDGE_CASE_TEXTS]
        for doc_id in (None, 1, 1)
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows), "kept", "n_words", "label"
    )
    assert_same_rows(
        apply_quality_rules(docs_df, table(spark, "labels", [])).select(
            "doc_id", "n_words", "base_failed", "kept"
        ),
        [
            (
                doc_id,
                len(split(text)),
                not expected_kept.get(text),
                expected_kept.get(text, False),
            )
            for doc_id, text in rows
        ],
    )


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine.of(0.5, rng.normal(size=30), rng.normal(size=(30, 4)))
    features = SparseVectors.counted(
        rng.integers(1, 5, 40), rng.integers(30, size=40), 6
    )
    for row_index, margin in enumerate(model.margins(features)):
        row = list(zip(*features.row(row_index)))
        pairwise_sum = sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        assert margin == pytest.approx(
            0.5 + sum(model.linear[i] * x for i, x in row) + pairwise_sum
        )


def test_factorisation_machine_learns_xor():
    bits = np.random.default_rng(0).integers(2, size=(400, 2))
    features = SparseVectors.dense(bits + [0, 2], np.ones((400, 2)))
    labels = bits[:, 0] ^ bits[:, 1]
    assert (
        (FactorisationMachine.fit(features, labels, 4, 2, 3, 0).margins(features) > 0)
        == labels
    ).all()


def test_held_out_predictions_are_correct_and_deterministic(corpus):
    docs_df, labels_df = corpus
    result_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, max_examples=200)
    )
    assert result_df.filter(
        f"doc_id >= {LABELLED_COUNT} AND predicted <> int(doc_id % 8 > 0)"
    ).isEmpty()
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df.filter("predicted = 1")).count(
            "ArrowEvalPython"
        )
        == 1
    )
    refit_model = fit_quality_model(
        docs_df.repartition(5), labels_df.repartition(2), max_examples=200
    )
    assert_same_rows(score_quality(docs_df, refit_model), result_df)


def test_classifier_learns_metadata_word_interactions(spark):
    cases = [
        (word, source) for word in ("red", "green") for source in ("left", None)
    ] * 100
    docs_df = table(
        spark,
        "documents",
        [(doc_id, word, None, source) for doc_id, (word, source) in enumerate(cases)],
    )
    labels = [
        (doc_id, int((word == "red") == (source is None)))
        for doc_id, (word, source) in enumerate(cases)
    ]
    model = fit_quality_model(
        docs_df, table(spark, "labels", labels), metadata=["source"], epochs=6
    )
    assert_same_rows(
        score_quality(docs_df, model).select("doc_id", "predicted"), labels
    )


def test_classifier_scores_edge_case_rows_and_does_not_truncate_text(spark, corpus):
    rng = Random(1)
    rows = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)]
    docs_df = table(
        spark, "documents", [*rows, (2, prose(rng, 2_000) + junk(rng, 200_000))]
    )
    result_rows = collect_dicts(
        score_quality(
            with_conflicting_columns(docs_df, "score", "metadata"),
            fit_quality_model(*corpus),
        )
    )
    assert len(result_rows) == len(rows) + 1 and all(
        0 <= row["score"] <= 1 and row["metadata"] == "mine" for row in result_rows
    )
    assert len({row["score"] for row in result_rows if not split(row["text"])}) == 1
    assert [row["predicted"] for row in result_rows if row["doc_id"] == 2] == [0]
    untrained_model = fit_quality_model(docs_df, table(spark, "labels", []))
    assert set(
        collect_tuples(score_quality(docs_df, untrained_model).select("score"))
    ) == {(0.5,)}


def test_bounded_sample_returns_limit_or_all_rows(spark):
    df = spark.range(5_000)
    assert (
        bounded_sample(df, 100).count() == 100
        and bounded_sample(df, 5_000).count() == 5_000
    )
    assert_same_rows(bounded_sample(df.repartition(3), 100), bounded_sample(df, 100))
