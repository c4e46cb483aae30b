"""Tests for factorisation machine scoring and quality classifier accuracy on held-out labels."""

import math
import zlib
from itertools import combinations

import numpy as np
import pytest

from staymart.llm import jobs
from staymart.llm.factorisation_machine import (
    FactorisationMachine,
    Features,
    TrainingConfig,
)
from staymart.llm.quality import fit_quality_model, quality_score, text_metadata
from tests.helpers import read_records
from tests.llm.corpus import make_edge_case_documents, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_TRAINING_CONFIG = TrainingConfig(slots=4096, steps=150)


def collect_quality_scores(spark, documents_df, model):
    return [
        row[0] for row in documents_df.select(quality_score(spark, model)).collect()
    ]


@pytest.fixture(scope="module")
def exclusive_or():
    """Return features, labels and a fitted model for XOR, which a linear model cannot learn."""
    rng = np.random.default_rng(1)
    slots = rng.integers(2, size=(400, 2)) + [0, 2]
    features = Features(
        rng.random((400, 2)), np.arange(401) * 2, slots.ravel(), np.ones(800)
    )
    labels = slots.sum(1) % 2
    return (
        features,
        labels,
        FactorisationMachine(features, labels, TrainingConfig(slots=4)),
    )


def test_learns_feature_interactions(exclusive_or):
    features, labels, model = exclusive_or
    assert np.abs(model.probabilities(features) - labels).max() < 0.1


def test_linear_time_score_matches_pairwise_sum(exclusive_or):
    features, _, model = exclusive_or
    for row_index, probability in enumerate(model.probabilities(features)[:20]):
        row_features = features.take(np.array([row_index]))
        values = np.concatenate(
            [model.standardise(row_features.dense)[0], row_features.values]
        )
        terms = (
            np.hstack([model.dense, model.sparse[:, row_features.slots]]) * values
        ).T
        pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        margin = model.bias[0] + terms[:, 0].sum() + pairwise_sum
        assert math.log(probability / (1 - probability)) == pytest.approx(margin)


def test_job_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    actual = jobs.quality_scores(spark, sample_dir).collect()
    assert len(actual) == len(read_records(sample_dir, "documents"))
    for row in actual:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label in (0, 1):
        predictions = [
            r.predicted for r in actual if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_model_learns_from_both_text_and_metadata_features(spark):
    schema = "doc_id long, text string, feed string"
    variants = [("", "good"), (" buy cheap pills", "good"), ("", None), ("", "good")]
    documents = [
        (n, generate_text(n, 20) + variants[n % 4][0], variants[n % 4][1])
        for n in range(500)
    ]
    labels_df = table(
        spark, [(n, int(n % 4 in (0, 3))) for n in range(400)], LABEL_SCHEMA
    )
    model = fit_quality_model(
        table(spark, documents, schema), labels_df, ["feed"], 300, SMALL_TRAINING_CONFIG
    )
    scores = collect_quality_scores(spark, table(spark, documents[400:], schema), model)
    assert (
        sum((score > 0.5) == (n % 4 in (0, 3)) for n, score in enumerate(scores)) >= 95
    )


def test_edge_case_scores_depend_only_on_text(spark):
    documents = make_edge_case_documents()
    labels = [
        (901, 0),
        (907, 1),
        (909, 1),
        (909, 0),
        (910, 1),
        (904, None),
        (None, 1),
        (77, 0),
    ]
    df = table(spark, documents)
    model = fit_quality_model(
        df,
        table(spark, labels, LABEL_SCHEMA),
        text_metadata(),
        training=SMALL_TRAINING_CONFIG,
    )
    score_by_text = {}
    for (_, text), score in zip(
        documents, collect_quality_scores(spark, df, model), strict=True
    ):
        assert 0 <= score <= 1 and score_by_text.setdefault(text or "", score) == score
    assert score_by_text[""] < 0.5 < score_by_text[generate_text(7, 30_000)]


def test_scores_default_to_prior_without_training_data(spark):
    model = fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert collect_quality_scores(
        spark, table(spark, [(1, "a"), (2, None)]), model
    ) == pytest.approx([0.8, 0.8])
    assert not collect_quality_scores(spark, table(spark, []), model)
