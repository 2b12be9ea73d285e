"""Test winnowing and banded alignment against reference implementations, and license detection on synthetic text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platework.llm import queries
from platework.llm.license_templates import TEMPLATES, LicenseTemplate
from platework.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from tests.llm.corpus import (
    load_fixture_texts,
    sorted_tuples,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.fixtures import fixture_data_dir

INDEX = TemplateIndex(TEMPLATES, min_coverage=0.8)
MIT = TEMPLATES[0].text.strip()


def license_matches(text):
    """Return the license, kind and coverage of each finding."""
    return [finding[:3] for finding in INDEX.findings([text])[0]]


def reference_score(template, doc, diagonal, band_radius):
    scores = {}
    for row, word in enumerate(template):
        for col in range(
            max(row + diagonal - band_radius, 0),
            min(row + diagonal + band_radius + 1, len(doc)),
        ):
            pair_score = scores.get((row - 1, col - 1), 0) + (
                MATCH if word == doc[col] else MISMATCH
            )
            scores[row, col] = max(
                0,
                pair_score,
                scores.get((row - 1, col), 0) + GAP,
                scores.get((row, col - 1), 0) + GAP,
            )
    return max(scores.values(), default=0)


short_word_lists = st.lists(st.integers(1, 3), min_size=1, max_size=20)


@given(short_word_lists, st.integers(1, 5))
def test_winnow_selects_rightmost_min_hash_per_window(hashes, window_size):
    windows = [
        range(len(hashes))[start:][:window_size]
        for start in range(max(len(hashes) - window_size, 0) + 1)
    ]
    expected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    assert winnow(np.array(hashes, np.uint64), window_size).tolist() == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(short_word_lists, short_word_lists, st.integers(-5, 15), st.integers(1, 4))
def test_banded_alignment_score_matches_reference(template, doc, diagonal, band_radius):
    score, positions = align(
        np.array(template, np.uint64), np.array(doc, np.uint64), diagonal, band_radius
    )
    assert (
        score
        == reference_score(template, doc, diagonal, band_radius)
        <= MATCH * len(positions)
    )
    remaining = iter(template)
    assert (
        all(doc[position] in remaining for position in positions)
        and (np.diff(positions) > 0).all()
    )


@settings(deadline=None, max_examples=300)
@given(
    short_word_lists,
    short_word_lists,
    st.integers(-5, 15),
    st.integers(1, 4),
    st.floats(0, 1),
)
def test_early_exit_preserves_alignments_meeting_min_coverage(
    template, doc, diagonal, band_radius, min_coverage
):
    align_args = (
        np.array(template, np.uint64),
        np.array(doc, np.uint64),
        diagonal,
        band_radius,
    )
    expected = align(*align_args).places.tolist()
    assert (
        len(expected) / len(template) < min_coverage
        or align(*align_args, min_coverage).places.tolist() == expected
    )


def test_finds_every_occurrence_of_repeated_notice():
    text = "Licensed under the Apache License, Version 2.0.\n" * 3000
    assert license_matches(text) == [("Apache-2.0", "notice", 1.0)] * 3000


def test_each_template_matches_only_itself():
    for template in TEMPLATES:
        text = f"{random_text(1)}\n{template.text}\n{random_text(2)}"
        assert license_matches(text) == [(template.license, template.kind, 1.0)]


def test_edits_reduce_coverage_and_split_spans():
    edited = MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE COMPANY").replace(
        "merge,", "merge, adapt,"
    )
    text = "# " + edited.replace("\n", "\n# ")
    [(name, _, coverage, start, end, spans)] = INDEX.findings([text])[0]
    assert (name, start, end) == ("MIT", 2, len(text) - 1) and 0.97 < coverage < 0.98
    gaps = [
        text[prev_span[1] : next_span[0]]
        for prev_span, next_span in zip(spans, spans[1:])
    ]
    assert gaps == [", adapt, ", " EXAMPLE COMPANY "]


def test_fragments_and_other_versions_are_not_reported():
    assert license_matches(MIT[: len(MIT) // 2]) == []
    assert (
        license_matches(
            "Licensed under CC BY-NC 9.0 and the GNU General Public License, version 7."
        )
        == []
    )


def test_reports_one_finding_per_occurrence():
    text = f"All rights reserved. All rights reserved. {MIT} {MIT}"
    assert [name for name, _, _ in license_matches(text)] == [
        "LicenseRef-all-rights-reserved"
    ] * 2 + ["MIT"] * 2


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([LicenseTemplate("Own", "notice", "two words")], 0.8)


def test_scan_preserves_edge_case_rows_and_searches_long_text_fully(spark):
    docs = [
        *edge_case_documents(),
        (20, f"{random_text(3, 60_000)} {MIT} or CC BY 4.0"),
    ]
    rows = scan_licenses(with_colliding_columns(table(spark, docs))).collect()
    assert sorted_tuples(row[:2] for row in rows) == sorted_tuples(docs)
    assert {row.doc_id: row.licenses for row in rows if row.findings} == {
        20: ["CC-BY-4.0", "MIT"]
    }
    assert scan_licenses(table(spark, [])).collect() == []


def test_query_matches_substring_search(spark):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    texts = load_fixture_texts("sf0.01")
    rows = queries.license_findings(spark, fixture_data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.findings for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        assert row.licenses == [
            name for name, notice in notices.items() if notice in text
        ]
        assert all(
            text[finding.start : finding.end] == notices[finding.license]
            for finding in row.findings
        )
