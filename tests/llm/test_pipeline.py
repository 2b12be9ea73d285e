"""Test each stage in isolation, and the pipeline end to end from documents to packed sequences."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    ascii_words,
    load_fixture_texts,
    sorted_tuples,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import read_rows
from tests.support.fixtures import fixture_data_dir

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
STAGES = dict(corpus_pipeline.STAGES)
CLEAN, COPY, JUNK, SHORT, LEAK = range(100, 105)


@pytest.fixture(scope="module")
def tables():
    return fixture_data_dir("sf0.01")


@pytest.fixture(scope="module")
def planted(tables):
    """Return a clean fixture document plus one synthetic document for each filter to drop."""
    texts = load_fixture_texts("sf0.01")
    benchmark_texts = [item["text"] for item in read_rows(tables, "benchmark")]
    good_texts = [
        texts[row["doc_id"]] for row in read_rows(tables, "labels") if row["quality"]
    ]
    clean, other, *_ = (
        text
        for text in good_texts
        if len(text) > 1500 and not any(item in text for item in benchmark_texts)
    )
    junk = random_text(1).upper().replace(" ", "!! ")
    return [
        (CLEAN, clean),
        (COPY, clean),
        (JUNK, junk),
        (SHORT, other[:200]),
        (LEAK, f"{other} {benchmark_texts[0]}"),
    ]


@pytest.mark.parametrize(
    ("name", "caught", "n_wordless"),
    [
        ("quality_classifier", JUNK, 0),
        ("quality_rules", SHORT, 0),
        ("simhash_near_dedup", COPY, 1),
        ("benchmark_decontamination", LEAK, 4),
    ],
)
def test_filter_drops_target_document_without_modifying_rows(
    spark, tables, planted, name, caught, n_wordless
):
    input_rows = [
        *((*doc, "a.example") for doc in planted),
        *((*doc, None) for doc in edge_case_documents()),
    ]
    docs_df = with_colliding_columns(table(spark, input_rows, SOURCED_DOCUMENT_SCHEMA))
    result_df = STAGES[name](spark, docs_df, tables)
    output_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and set(output_rows) <= set(
        docs_df.collect()
    )
    assert {doc_id for doc_id, _ in planted} - {row.doc_id for row in output_rows} == {
        caught
    }
    assert sum(not ascii_words(row.text) for row in output_rows) == n_wordless


def test_packing_includes_all_edge_case_rows(spark, tables):
    packed_df = STAGES["packing"](
        spark, with_colliding_columns(table(spark, edge_case_documents())), tables
    )
    first_chunks = packed_df.filter("start = 0").select("doc_id").collect()
    assert sorted_tuples(first_chunks) == sorted_tuples(
        doc[:1] for doc in edge_case_documents()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, tables, name):
    assert (
        STAGES[name](spark, table(spark, [], SOURCED_DOCUMENT_SCHEMA), tables).collect()
        == []
    )


def test_pipeline_packs_high_quality_deduplicated_decontaminated_documents(
    spark, tables
):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, tables).select("doc_id").collect()
    }
    texts = load_fixture_texts("sf0.01")
    benchmark_texts = [item["text"] for item in read_rows(tables, "benchmark")]
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    eligible_ids = {
        doc_id
        for text, doc_id in min_id_by_text.items()
        if len(ascii_words(text)) >= 50
        and not any(item in text for item in benchmark_texts)
    }
    labels = read_rows(tables, "labels")
    good_ids, poor_ids = (
        {row["doc_id"] for row in labels if row["quality"] == label} for label in (1, 0)
    )
    assert packed_ids <= eligible_ids
    assert len(packed_ids & good_ids) > 0.93 * len(eligible_ids & good_ids) and len(
        packed_ids & poor_ids
    ) < 0.05 * len(poor_ids)
