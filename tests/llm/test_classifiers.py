"""Test the quality and toxicity models on held-out documents. Junk text and insults are synthetic."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_df, generate_words
from tillbook.llm import queries
from tillbook.llm.byte_network import ByteNetwork
from tillbook.llm.label_model import LabelModel
from tillbook.llm.quality import filter_by_quality, score_quality, train_quality_network
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model

LABEL_SCHEMA = {"doc_id": pa.int64(), "label": pa.int32()}
EDGE_CASE_ROWS = [
    (1, None),
    (1, ""),
    (None, "bado kilu"),
    (2, "bado kilu"),
    (2, "bado kilu"),
]


@pytest.mark.parametrize(
    ("query", "column", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_recall_and_false_positive_rate(spark, query, column, least_recall):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = query(spark, data_dir).filter("held_out").join(labels, "doc_id")
    positive_rates = dict(predictions_df.groupBy(column).avg("predicted").collect())
    assert positive_rates[1] >= least_recall and positive_rates[0] <= 0.03


@pytest.mark.parametrize("labelling", [queries.QUALITY, queries.TOXICITY])
def test_training_labels_exclude_held_out_fold(spark, sample_dir, labelling):
    training_rows = labelling.training_labels(spark, sample_dir).collect()
    folds = {
        zlib.crc32(str(row.doc_id).encode()) % labelling.folds for row in training_rows
    }
    assert folds == set(range(labelling.folds)) - {labelling.held_out_fold}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(13)
    network = ByteNetwork()
    network.weights = {
        name: values + 0.05 * rng.normal(size=values.shape)
        for name, values in network.weights.items()
    }
    texts = [rng.bytes(300), b"", rng.bytes(70)]
    labels = np.array([1, 0, 0])
    for name, gradient in network.gradients(texts, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        base_weights = network.weights[name]
        losses = []
        for sign in (1, -1, 0):
            network.weights[name] = base_weights + sign * step
            losses.append(-np.log(np.abs(1 - labels - network.score(texts))).mean())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_quality_scoring_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(14)
    texts = [
        (" " if i % 2 else "$$$ ").join(generate_words(rng, 60)) for i in range(100)
    ]
    labels = [*((i, i % 2) for i in range(100)), (3, 0), (4, None), (None, 1), (999, 1)]
    docs = make_df(spark, [*enumerate(texts), (7, None)])
    network = train_quality_network(
        docs, make_df(spark, labels, **LABEL_SCHEMA), steps=100
    )
    long_rows = [
        (3, texts[1] * 50 + texts[0] * 4000),
        (4, texts[0] * 50 + texts[1] * 4000),
    ]
    scores = [
        row.score
        for row in score_quality(make_df(spark, EDGE_CASE_ROWS), network).collect()
    ]
    assert (
        0 <= scores[0] == scores[1] <= 1
        and 0 <= scores[2] == scores[3] == scores[4] <= 1
    )
    filtered_df = filter_by_quality(make_df(spark, long_rows), network)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [4]


def test_label_model_estimates_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(15)
    true_labels = rng.random(60_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.1, 0.03], [0.7, 0.6, 0.8, 0.5]])
    votes = (rng.random((len(true_labels), 4)) < rates[true_labels.astype(int)]).astype(
        int
    )
    correlated_votes = votes[:, 2] ^ (rng.random(len(true_labels)) < 0.01)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )
    missing_labels = np.full(len(counts), np.nan)
    model = LabelModel.fit(
        patterns, counts, missing_labels, 1 - 0.99 * 0.5 ** patterns.sum(axis=1)
    )
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.firing_rates[:, :4] == pytest.approx(rates, abs=0.04)
    assert model.accuracies[0] == pytest.approx(
        true_labels[votes[:, 0] == 1].mean(), abs=0.03
    )
    assert model.dependence[2, 4] > 20 * model.dependence[0, 1]
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 1, 0, 0], [0, 0, 1, 0, 1]])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.1)


def test_learns_out_of_lexicon_insult_from_cooccurrence_without_labels(spark):
    rng = random.Random(16)
    insults = [
        ["idiot", "moron"],
        ["pathetic", "vile"],
        ["loser", "jerk"],
        ["scum", "trash"],
    ]
    texts = [generate_words(rng, 40) for _ in range(600)]
    for words in texts[:90]:
        words += [
            "grobnak",
            *(rng.choice(category) for category in rng.sample(insults, 2)),
        ]
    docs = make_df(spark, [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS])
    model = train_toxicity_model(docs, make_df(spark, [(5, None)], **LABEL_SCHEMA))
    long_text = " ".join(generate_words(rng, 200_000))
    rows = [
        *EDGE_CASE_ROWS,
        (3, long_text),
        (4, f"{long_text} Grobnak!"),
        (5, "you PATHETIC idiot, trash"),
    ]
    scores = [
        row.score for row in score_toxicity(make_df(spark, rows), model).collect()
    ]
    assert [score >= 0.3 for score in scores] == [False] * 6 + [True] * 2


def test_models_trained_on_empty_input_return_neutral_scores(spark):
    docs = make_df(spark, [])
    labels = make_df(spark, [], **LABEL_SCHEMA)
    single_doc_df = make_df(spark, [(1, "a")])
    network = train_quality_network(docs, labels)
    model = train_toxicity_model(docs, labels)
    assert (
        score_quality(docs, network).collect()
        == score_toxicity(docs, model).collect()
        == []
    )
    assert score_quality(single_doc_df, network).collect() == [(1, 0.5)]
    assert score_toxicity(single_doc_df, model).first().score == pytest.approx(
        model.label_model.prior
    )
