"""Test SimHash fingerprints, near-duplicate pairs and connected components against a brute-force Python reference."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from platework.llm import queries
from platework.llm.components import find_component_roots
from platework.llm.simhash import (
    HammingCode,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import (
    ascii_words,
    load_fixture_texts,
    sorted_tuples,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.fixtures import fixture_data_dir


def reference_fingerprint(text):
    words = ascii_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(docs):
    """Return each row's ID, unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = [{row} for row in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = components[left] | components[right]
            components = [
                merged if row in merged else component
                for row, component in enumerate(components)
            ]
    member_ids = [
        {docs[row][0] for row in component} - {None} for component in components
    ]
    return [
        (doc_id, fingerprint, min(ids, default=None))
        for (doc_id, _), fingerprint, ids in zip(docs, fingerprints, member_ids)
    ]


def documents_with_duplicates():
    base_text = random_text("copied", 4000)
    near_duplicates = [(30 - i, f"{base_text} {random_text(i, i)}") for i in range(10)]
    return [
        *edge_case_documents(),
        *near_duplicates,
        (40, "Two\tWORDS"),
        (41, "two words "),
        (42, "twÖ"),
        (43, "twö"),
    ]


@pytest.mark.parametrize(("checks", "max_distance"), [(4, 3), (5, 2), (6, 2), (5, 1)])
def test_finds_each_near_duplicate_pair_exactly_once(spark, checks, max_distance):
    rng = random.Random(checks)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 4}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        fingerprints |= {
            (fingerprint := fingerprint ^ 1 << rng.randrange(64)) for _ in range(8)
        }
    signed = sorted(
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist(), reverse=True
    )
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = table(spark, zip(signed), "fingerprint long")
    assert sorted(
        find_near_duplicate_pairs(
            fingerprints_df, max_distance, HammingCode(checks)
        ).collect()
    ) == sorted(expected)


def test_larger_corpus_uses_more_parity_checks():
    assert [HammingCode.for_size(size).checks for size in (0, 10**9, 10**11)] == [
        5,
        5,
        6,
    ]


def test_component_root_is_min_node_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    star = [(200, leaf) for leaf in range(100, 120)]
    edges = [(max(pair), min(pair)) for pair in [*pairwise(chain), *star]]
    roots = dict(
        find_component_roots(table(spark, edges, "high long, low long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 120), 200], 100
    )


def test_assigns_components_to_edge_case_rows_and_near_duplicates(spark):
    docs = documents_with_duplicates()
    rows = find_near_duplicates(with_colliding_columns(table(spark, docs))).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert sorted_tuples(actual) == sorted_tuples(reference_components(docs))
    assert len({row.fingerprint for row in rows if row.component_id == 21}) > 1
    assert {(row.rank, row.first, row.row) for row in rows} == {("extra",) * 3}


def test_deduplication_keeps_one_row_per_component(spark):
    docs = [*documents_with_duplicates(), (None, random_text("unnamed"))]
    expected = {
        doc
        for doc, (doc_id, _, component_id) in zip(docs, reference_components(docs))
        if doc_id == component_id
    }
    docs_df = with_colliding_columns(table(spark, docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(row[:2] for row in deduplicated_df.collect()) == sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force_reference(spark):
    components = reference_components(list(load_fixture_texts("sf0.01").items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in components
    ]
    assert sorted(
        queries.simhash_components(spark, fixture_data_dir("sf0.01")).collect()
    ) == sorted(expected)
