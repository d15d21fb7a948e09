"""Tests for the quality classifier, which is trained with positive-unlabelled (PU) learning."""

import zlib

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    create_documents,
    generate_text,
)
from venuepulse.llm import queries
from venuepulse.llm.pu_learning import estimate_prior, minimise_risk, sigmoid
from venuepulse.llm.quality_classifier import drop_low_quality, score_quality
from venuepulse.llm.text_profile import (
    BIN_EDGES,
    NUM_PROFILES,
    thermometer_encode,
    compute_profile,
    compute_signals,
)


def test_predicts_held_out_labels(spark, medium_tables):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_tables).collect()
    }
    labels = read_sample_rows(medium_tables, "labels")
    assert len(scores) == len(read_sample_rows(medium_tables))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    for quality in (0, 1):
        rows = [
            scores[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out]) >= 0.95
        )
    assert scores[0].class_prior == pytest.approx(
        np.mean([label["quality"] for label in labels]), abs=0.04
    )


def test_trusts_only_non_conflicting_positive_labels_outside_holdout(spark):
    rows = [(doc_id, 1) for doc_id in range(30)] + [(1, 0), (2, None), (40, None)]
    expected = [
        (doc_id,)
        for doc_id in range(30)
        if zlib.crc32(str(doc_id).encode()) % 5 and doc_id != 1
    ]
    assert_rows(
        queries.trusted_ids(create_dataframe(spark, "doc_id long, quality int", rows)),
        expected,
    )


def test_drops_low_quality_texts_without_negative_labels(spark):
    # Deliberately corrupt the generated text in four different ways.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 60,
        lambda text: text.encode().hex(" "),
    ]
    texts = [generate_text(seed) for seed in range(150)] + [
        corruptions[seed % 4](generate_text(seed)) for seed in range(150, 250)
    ]
    trusted_ids = create_dataframe(
        spark, "doc_id long", [(doc_id,) for doc_id in range(0, 150, 3)]
    )
    assert_rows(
        drop_low_quality(create_documents(spark, texts), trusted_ids, 0.3).select(
            "doc_id"
        ),
        [(n,) for n in range(150)],
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_classes_from_noisy_features(prior):
    rng = np.random.default_rng(3)
    is_positive = rng.random(6000) < prior
    features = (
        rng.random((6000, 12)) < np.where(is_positive, 0.1, 0.7)[:, None]
    ).astype(float)
    positives = (is_positive & (rng.random(6000) < 0.3)).astype(float)
    unlabelled = np.ones(6000)
    estimated_prior = estimate_prior(features, positives, unlabelled)
    bias, *weights = minimise_risk(features, positives, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert np.mean((features @ weights + bias > 0) == is_positive) > 0.96


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    positives = np.r_[np.ones(20), np.zeros(80)]
    unlabelled = np.ones(100)
    bias, *weights = minimise_risk(np.eye(100), positives, unlabelled, prior=0.8)
    # An unconstrained fit would classify only the 20 labelled rows as positive, making this risk estimate -0.6.
    assert (unlabelled / 100 - 0.8 * positives / 20) @ sigmoid(
        np.array(weights) + bias
    ) > -0.02


@pytest.mark.parametrize("text", ["", "word", generate_text(1), "A! " * 99, "😀" * 50])
def test_profile_encodes_bin_edges_reached_by_each_signal(text):
    expected = [
        value >= edge
        for name, value in compute_signals(text).items()
        for edge in BIN_EDGES[name]
    ]
    assert 0 <= compute_profile(text) < NUM_PROFILES
    assert thermometer_encode(np.int64(compute_profile(text))) == expected


def test_scores_all_edge_case_rows_using_only_text(spark):
    trusted_ids = create_dataframe(spark, "doc_id long", [(1,), (1,), (None,), (99,)])
    scored_rows = score_quality(
        documents(spark, EDGE_CASE_ROWS), trusted_ids, carry=["text"]
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )


def test_scores_default_to_one_half_without_trusted_documents(spark):
    scored = score_quality(
        create_documents(spark, [generate_text(1), None]),
        create_dataframe(spark, "doc_id long", []),
    )
    assert_rows(scored, [(0, 0.5, 0.5), (1, 0.5, 0.5)])
