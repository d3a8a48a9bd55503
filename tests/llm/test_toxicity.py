"""Tests for toxicity scoring. The abusive words and sentences are synthetic test data."""

from random import Random

import numpy as np
import pytest

from tallyhouse.llm.label_model import LabelModel
from tallyhouse.llm.lexicons import word_terms
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.voters import LEXICONS, PATTERNS, Voters
from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
    words,
)

KNOWN_ABUSE = ["idiot", "Loser,", "vermin", "clown"]
LABELLED_ABUSE = ["grumblox", "SNARFLE", "wuzzock"]
UNSEEN_ABUSE = "plonk"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (every fifth is abusive) and labels for the first 300, which never contain `UNSEEN_ABUSE`."""
    rng = Random(0)

    def make_text(doc_id):
        abusive_terms = (KNOWN_ABUSE if doc_id % 2 else LABELLED_ABUSE) + [
            UNSEEN_ABUSE
        ] * (doc_id >= 300)
        doc_words = words(rng, rng.randint(20, 150)) + rng.choices(
            abusive_terms, k=0 if doc_id % 5 else 5
        )
        return " ".join(rng.sample(doc_words, len(doc_words)))

    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (1, 1, None),
        (None, 1, 1),
    ]
    return make_documents_df(spark, [*map(make_text, range(800)), None, ""]), table(
        spark, "labels", labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity_model(*corpus)


def test_each_voter_fires_only_on_matching_text():
    voters = Voters(
        {name: word_terms(lexicon) for name, lexicon in LEXICONS.items()}, PATTERNS
    )
    expected_voters = {
        "What an IDIOT!": ["stupidity"],
        "Shut up, clown.": ["mockery", "dismissal"],
        "You're such a f**k": ["name_calling", "masked_word"],
        "vile, vile": ["disgust", "repeated"],
        "YOU WILL PAY!": ["shouting"],
        "An idiom about foolscap.": [],
        "": [],
    }
    votes = voters.votes(voters.ballots(Texts.of(list(expected_voters))))
    assert [
        [name for name, vote in zip(voters.names, row) if vote] for row in votes
    ] == list(expected_voters.values())


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.2], [0.8, 0.7, 0.6, 0.75, 0.4]])
    votes = (rng.random((40_000, 5)) < rates[true_labels.astype(int)]).astype(int)
    correlated_votes = np.column_stack((votes, votes[:, 4], votes[:, 4]))
    vote_patterns, counts = np.unique(correlated_votes, axis=0, return_counts=True)
    label_model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))

    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.firing_rates[:, :5] == pytest.approx(rates, abs=0.03)
    assert label_model.accuracies[0] == pytest.approx(
        true_labels[votes[:, 0] == 1].mean(), abs=0.03
    )
    assert (
        label_model.correlations[4, 6] > 0.95
        and abs(label_model.correlations[0, 1]) < 0.05
    )
    correlated_posterior, independent_posterior = label_model.posteriors(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.8


def test_classifies_unlabelled_documents_accurately(corpus, model):
    result_df = score_toxicity(corpus[0], model).filter("doc_id BETWEEN 300 AND 799")
    assert result_df.filter("predicted <> int(doc_id % 5 = 0)").count() <= 2


def test_out_of_lexicon_abuse_increases_score(spark, model):
    texts = [f"{UNSEEN_ABUSE} " * 4, "plain " * 4]
    assert not model.voters.ballots(Texts.of(texts)).any()
    abusive_row, benign_row = collect_dicts(
        score_toxicity(make_documents_df(spark, texts), model).orderBy("doc_id")
    )
    assert abusive_row["score"] > 10 * benign_row["score"]


def test_detects_abuse_at_end_of_long_text(spark, model):
    long_text = prose(Random(1), 150_000)
    result_df = score_toxicity(
        make_documents_df(spark, [long_text, long_text + " ".join(LABELLED_ABUSE)]),
        model,
    )
    assert_same_rows(result_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_default_voters_train_accurate_model_without_labels(spark, corpus):
    docs_df = with_conflicting_columns(
        corpus[0].filter("doc_id % 2 = 1"), "mark", "ballot", "label"
    )
    result_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df.union(docs_df), table(spark, "labels", []))
    )
    assert result_df.filter("predicted <> int(doc_id % 5 = 0)").count() <= 2


def test_edge_case_rows_get_low_scores(spark, model):
    docs_df = table(
        spark,
        "documents",
        [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)],
    )
    result_rows = collect_dicts(
        score_toxicity(with_conflicting_columns(docs_df, "Score", "predicted"), model)
    )
    assert len(result_rows) == 3 * len(EDGE_CASE_TEXTS) and all(
        0 <= row["score"] < 0.1 and not row["predicted"] for row in result_rows
    )
