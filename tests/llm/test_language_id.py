from random import Random

import numpy as np
import pytest

from tallyhouse.llm.features import softmax
from tallyhouse.llm.language_id import (
    fit_temperature,
    fit_language_model,
    identify_languages,
    find_confidence_threshold,
    extract_subwords,
)
from tallyhouse.llm.texts import Texts
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    languages = rng.choices(list(SYLLABLES), weights=(8, 2, 1), k=500)
    rows = [
        (doc_id, prose(rng, rng.randint(3, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return table(
        spark,
        "documents",
        [*rows, rows[0], (-1, None, "void"), (-2, "12", "void"), (-3, "unlabelled")],
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(
        with_conflicting_columns(docs.filter("doc_id < 300"), "label", "view")
    )


def test_subwords_do_not_cross_word_or_text_boundaries():
    subwords = extract_subwords(Texts.of(["Ab, cd", "", "cd", "ab"]))
    combined_ids, empty_ids, cd_ids, ab_ids = (
        sorted(subwords.row(row)[0]) for row in range(4)
    )
    assert (
        combined_ids == sorted(cd_ids + ab_ids) and len(cd_ids) == 6 and not empty_ids
    )


def test_held_out_predictions_are_correct_and_deterministic(docs, model):
    result_df = identify_languages(docs.filter("doc_id >= 300"), model)
    assert model.languages == sorted(SYLLABLES)
    assert (
        result_df.filter("lang_pred <> lang").isEmpty()
        and result_df.filter("rejected").count() < 10
    )
    refit_model = fit_language_model(docs.filter("doc_id < 300").repartition(5))
    assert_same_rows(
        identify_languages(docs.filter("doc_id >= 300"), refit_model), result_df
    )


def test_calibration_corrects_overconfidence_and_meets_target_accuracy():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2.5, (20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    temperature = fit_temperature(4 * logits[:10_000], labels[:10_000])
    threshold = find_confidence_threshold(
        4 * logits[:10_000] / temperature, labels[:10_000], 0.95
    )
    assert temperature == pytest.approx(4, rel=0.1)
    accepted = softmax(4 * logits[10_000:] / temperature).max(axis=1) >= threshold
    assert (logits.argmax(axis=1) == labels)[10_000:][accepted].mean() == pytest.approx(
        0.95, abs=0.015
    )


def test_rejects_unknown_script_and_does_not_truncate_long_text(spark, model):
    rng = Random(1)
    texts = ["ζωή και φως", prose(rng, 5_000, "south") + prose(rng, 100_000, "east")]
    unknown_row, long_row = collect_dicts(
        identify_languages(make_documents_df(spark, texts), model).orderBy("doc_id")
    )
    assert (
        unknown_row["rejected"]
        and unknown_row["lang_pred"] in SYLLABLES
        and long_row["lang_pred"] == "east"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, "12 ²?", "中"]
        for doc_id in (None, 1, 1)
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, "documents", rows), "lang_pred", "score"
    )
    result_rows = collect_dicts(identify_languages(edge_case_df, model))
    assert len(result_rows) == len(rows)
    for row in result_rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter == (0 < row["score"] <= 1)
    untrained_result_df = identify_languages(
        edge_case_df, fit_language_model(edge_case_df)
    )
    assert set(
        collect_tuples(untrained_result_df.select("lang_pred", "score", "rejected"))
    ) == {("und", 0, True)}
