"""Test the discriminant against the Gaussian log-density formula, and the classifier on unseen documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platework.llm import queries
from platework.llm.quality import (
    FEATURES,
    extract_features,
    fit_gaussians,
    score_quality,
    train_quality_model,
)
from platework.llm.tables import sample_labelled_docs
from tests.llm.corpus import (
    sorted_tuples,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import read_rows
from tests.support.fixtures import fixture_data_dir

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id):
    """Generate synthetic prose, or one of three kinds of junk text for every fourth ID."""
    text = random_text(doc_id, 30 + doc_id * 37 % 300)
    junk_variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(text.split()[:2] * 60),
    ]
    return text if doc_id % 4 else junk_variants[doc_id % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *((doc_id, make_document_text(doc_id)) for doc_id in range(100, 500)),
        *edge_case_documents(),
    ]
    edge_case_labels = [
        (1, 0),
        (2, 0),
        (6, 1),
        (6, 1),
        (7, None),
        (None, 1),
        (5, 7),
        (999, 1),
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 500)),
        *edge_case_labels,
    ]
    return train_quality_model(
        with_colliding_columns(table(spark, docs)),
        with_colliding_columns(table(spark, labels, LABEL_SCHEMA)),
    )


def test_log_density_matches_formula_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size / 80, 1, (size, 3)) @ rng.normal(size=(3, 3))
        for size in (40, 160)
    ]
    design_matrices = [np.insert(rows, 0, 1.0, axis=1) for rows in class_samples]
    model = fit_gaussians(
        np.array([matrix.T @ matrix for matrix in design_matrices]), 0.25, 0.1
    )

    covariances = [np.cov(rows.T, bias=True) for rows in class_samples]
    pooled_cov = 0.2 * covariances[0] + 0.8 * covariances[1]
    points = rng.normal(size=(5, 3))
    for gaussian, rows, class_cov in zip(
        (model.poor, model.good), class_samples, covariances
    ):
        shrunk_cov = 0.9 * (0.75 * class_cov + 0.25 * pooled_cov) + 0.1 * np.diag(
            pooled_cov.diagonal()
        )
        centered = points - rows.mean(axis=0)
        squared_distances = np.einsum(
            "ri,ij,rj->r", centered, np.linalg.inv(shrunk_cov), centered
        )
        expected = (
            np.log((len(rows) + 1) / 202)
            - (np.log(np.linalg.det(shrunk_cov)) + squared_distances) / 2
        )
        assert gaussian.log_density(points) == pytest.approx(expected, rel=1e-4)


@settings(deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=5))
def test_features_are_finite_and_independent_of_batching(texts):
    batch_features = extract_features(texts)
    assert (
        batch_features.shape == (len(texts), len(FEATURES))
        and np.isfinite(batch_features).all()
    )
    assert batch_features == pytest.approx(
        np.vstack([extract_features([text]) for text in texts])
    )


def test_classifier_separates_unseen_prose_from_all_junk_variants(spark, model):
    docs_df = table(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(500, 620)]
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 > 0)
        for row in score_quality(docs_df, model).collect()
    )


def test_preserves_edge_case_rows_and_scores_blank_text_zero(spark, model):
    rows = score_quality(
        with_colliding_columns(table(spark, edge_case_documents())), model
    ).collect()
    assert sorted_tuples(row[:2] for row in rows) == sorted_tuples(
        edge_case_documents()
    )
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    assert len({row.score for row in rows if row.doc_id == 6}) == 1
    assert score_quality(table(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = table(spark, [(1, random_text(1)), (2, "### ### a")])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_training_sample_size_is_bounded(spark):
    docs_df = table(spark, [(doc_id, "text") for doc_id in range(1000)])
    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(1000)], LABEL_SCHEMA
    )
    assert 70 <= sample_labelled_docs(docs_df, labels_df, "quality", 100).count() <= 100


def test_query_is_accurate_on_holdout_set(spark):
    rows = queries.quality_scores(spark, fixture_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(fixture_data_dir("sf0.1"), "labels")
    }
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert pairs.count((label, label)) > 0.97 * sum(
            true_label == label for true_label, _ in pairs
        )
