"""Test the maximal segment scan against a recursive reference, and the classifier on unseen documents."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platework.llm import queries
from platework.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    sorted_tuples,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import read_rows
from tests.support.fixtures import fixture_data_dir

LABEL_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for real insults.
INSULTS = ["grxx", "blxx", "snxx", "prxx"]


def reference_segments(scores, offset=0):
    """Find maximal segments by taking the shortest highest-scoring segment and recursing on both sides."""
    spans = [
        (start, stop)
        for start in range(len(scores))
        for stop in range(start + 1, len(scores) + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *reference_segments(scores[:start], offset),
        best_segment,
        *reference_segments(scores[stop:], offset + stop),
    ]


def make_toxic_text(seed):
    return " ".join(random.Random(seed).choices(INSULTS, k=4))


@pytest.fixture(scope="module")
def model(spark):
    toxic_passages = {
        doc_id: make_toxic_text(doc_id) if doc_id % 5 == 0 else ""
        for doc_id in range(100, 400)
    }
    docs = [
        (doc_id, f"{random_text(doc_id, 40)} {passage} {random_text(f'{doc_id}b', 40)}")
        for doc_id, passage in toxic_passages.items()
    ]
    edge_case_labels = [
        (1, 0),
        (2, 1),
        (6, 0),
        (6, 0),
        (7, None),
        (None, 1),
        (5, 7),
        (999, 1),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs),
        *edge_case_labels,
    ]
    docs_df = with_colliding_columns(table(spark, [*docs, *edge_case_documents()]))
    return train_toxicity_model(
        docs_df, with_colliding_columns(table(spark, labels, LABEL_SCHEMA))
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{random_text('a', 30_000)} {make_toxic_text(1)}. {random_text('b', 30_000)} {make_toxic_text(2).upper()}"
    toxic, clean = score_toxicity(
        table(spark, [(1, text), (2, random_text("c", 30_000))]), model
    ).collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        make_toxic_text(1),
        make_toxic_text(2).upper(),
    ]
    assert all(passage.e_value <= 0.01 for passage in toxic.passages)
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_preserves_edge_case_rows_and_scores_them_non_toxic(spark, model):
    rows = score_toxicity(
        with_colliding_columns(table(spark, edge_case_documents())), model
    ).collect()
    assert sorted_tuples(row[:2] for row in rows) == sorted_tuples(
        edge_case_documents()
    )
    assert all(
        0 <= row.score < 0.1 and row.passages == [] and row.length == "extra"
        for row in rows
    )
    assert score_toxicity(table(spark, []), model).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    untrained_model = train_toxicity_model(
        table(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    scored_df = score_toxicity(
        table(spark, [(1, make_toxic_text(1)), (2, None)]), untrained_model
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.5]


def test_query_has_high_precision_and_recall_on_holdout_set(spark):
    rows = queries.toxicity_scores(spark, fixture_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(fixture_data_dir("sf0.1"), "labels")
    }
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.9
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    )
