import numpy as np
import pytest

from tests.llm.corpus import documents, frame, text, with_conflicting_columns
from tests.support import values
from tillhouse.llm import quality_classifier
from tillhouse.llm.additive_model import fit_additive_model
from tillhouse.llm.quality_classifier import (
    score_quality,
    extract_text_features,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_corpus(spark):
    # Every third text is uppercased to make a synthetic low-quality example.
    texts = [text(i, 20 + i) for i in range(90)]
    rows = [(i, value if i % 3 else value.upper()) for i, value in enumerate(texts)]
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    edge_case_labels = [(None, 1), (1, None), (2, 1), (999, 0)]
    return documents(spark, rows + rows[:5]), frame(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.97
    assert accuracy(fit_additive_model(features[:4000], labels[:4000], pairs=0)) < 0.6


def test_held_out_scores_approximate_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (30_000, 2))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1 - np.sin(3 * features[:, 1])))
    model = fit_additive_model(
        features[:25_000], (rng.random(30_000) < true_probs)[:25_000] * 1.0
    )
    assert (
        np.abs(model.probabilities(features[25_000:]) - true_probs[25_000:]).mean()
        < 0.03
    )


def test_features_are_independent_of_other_texts_in_batch():
    batch_features = extract_text_features([b"go", b"go go GO 12!", b"", b"12!"])
    single_features = {
        name: column[0]
        for name, column in extract_text_features([b"go go GO 12!"]).items()
    }
    assert {
        name: column[1] for name, column in batch_features.items()
    } == single_features
    assert [
        single_features[name] for name in ("doubled_words", "commonest_word", "digits")
    ] == [
        1 / 4,
        2 / 4,
        2 / 12,
    ]


def test_unseen_and_edge_case_texts_are_scored_without_truncation(spark):
    model = train_quality_model(*make_labelled_corpus(spark))
    good_text = text("new", 50)
    text_with_bad_suffix = text(0, 1_000) + text(1, 50_000).upper()
    rows = [
        (None, good_text),
        (None, good_text),
        (1, good_text.upper()),
        (2, text_with_bad_suffix),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score label features")
    scores = values(score_quality(docs, model), "score")
    assert scores[0] == scores[1] > 0.9 and max(scores[2:4]) < 0.3
    assert 0 <= scores[4] == scores[5] <= 1
    assert score_quality(docs.limit(0), model).collect() == []


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda features, labels: len(features)
    )
    assert train_quality_model(*make_labelled_corpus(spark)) == 90
    assert train_quality_model(*make_labelled_corpus(spark), max_training_rows=20) in (
        19,
        20,
    )


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some words")])
    model = train_quality_model(docs, frame(spark, [], LABELS_SCHEMA))
    assert values(score_quality(docs, model), "score") == [pytest.approx(0.5)]
