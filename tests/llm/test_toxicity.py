"""Tests for toxicity classification. All abusive sentences are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import toxicity
from rollcall.llm.label_model import fit_label_model, sigmoid
from rollcall.llm.linear import SparseMatrix, fit_logistic
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed):
    """Generate text with synthetic toxic words that are not in any built-in lexicon."""
    suffixes = random.Random(seed).choices(["er", "ing", "ish", "o", "ery"], k=3)
    return random_text(seed, 100) + "".join(f" Grumbf{suffix}!" for suffix in suffixes)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 100) if seed % 8 else make_toxic_text(seed))
        for seed in range(100, 700)
    ]
    near_duplicates = [
        (1000 + i, f"{make_toxic_text(1)} innocent bystander {i}") for i in range(50)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(100, 400)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates] + [
        (None, 1),
        (5, None),
        (104, 0),
        (104, 1),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + near_duplicates + make_edge_case_rows())
    )
    return toxicity.train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.9, 0.7, 0.8, 0.6, 0.5], [0.02, 0.01, 0.1, 0.03, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)
    votes = np.column_stack([votes, correlated_votes]).astype(int)

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert label_model.prevalence == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies() == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.04
    )
    assert (
        label_model.correlations()[4, 5] > 0.9
        and abs(label_model.correlations()[0, 1]) < 0.1
    )
    accuracy = ((label_model.posterior(votes) > 0.5) == y_true).mean()
    assert accuracy > ((votes.sum(axis=1) >= 3) == y_true).mean() + 0.02


def test_logistic_regression_recovers_weights_from_soft_labels():
    values = np.random.default_rng(2).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.0])
    features = SparseMatrix(
        500, *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    fitted_weights = fit_logistic(
        [(features, sigmoid(values @ weights))], np.zeros(3), penalty=1e-3
    )
    assert fitted_weights == pytest.approx(weights, abs=0.01)


@pytest.mark.parametrize(
    "voter, text",
    [
        ("name_calling", "Well, you are such a total joke."),
        ("dismissal", "Oh SHUT UP."),
        ("threat", "I hope you die"),
        ("masked_swearing", "what the f**k"),
        ("rude_dense", "(Oafish) oaf!"),
    ],
)
def test_each_voter_type_flags_matching_text(voter, text):
    ensemble = toxicity.VoterEnsemble({"rude": ["oaf", "oafi*"]})
    toxic_votes, clean_votes = ensemble.unpack(
        ensemble.votes(pa.array([text, "a loaf for you"])).to_numpy()
    )
    assert toxic_votes[ensemble.voters.index(voter)] and not clean_votes.any()


def test_learns_new_toxic_terms_without_overfitting_to_duplicates(model):
    texts = [make_toxic_text(seed) for seed in range(2000, 2020)] + [
        random_text(2020, 100),
        "innocent bystander",
    ]
    assert (model.scores(pa.array(texts)).to_numpy() >= 0.5).tolist() == [True] * 20 + [
        False
    ] * 2
    assert "bystander" not in model.panel.lexicons["learned_words"]
    assert model.voter_accuracies()["learned_stems_dense"] > 0.95


def test_scores_are_independent_of_batching(model):
    texts = [make_toxic_text(3), random_text(4, 50), ""]
    individual_scores = [model.scores(pa.array([text]))[0].as_py() for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == individual_scores


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (50, make_toxic_text(50))])
    )
    assert all(
        0 < row.toxicity <= 1 for row in toxicity.score_toxicity(docs, model).collect()
    )
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:-1]


def test_built_in_voters_detect_toxicity_without_labels(spark):
    rows = [
        (seed, random_text(seed, 60) + " stupid idiot" * (seed < 20))
        for seed in range(200)
    ]
    docs = documents(spark, rows)
    unsupervised_model = toxicity.train_toxicity(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    clean_rows = toxicity.drop_toxic(docs, unsupervised_model).collect()
    assert [row.doc_id for row in clean_rows] == list(range(20, 200))


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = toxicity.train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert empty_model.scores(pa.array(["anything"]))[0].as_py() < 0.5
