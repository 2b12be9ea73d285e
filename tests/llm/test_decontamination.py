"""Test string tiling against a brute-force reference, and contamination detection on synthetic documents."""

import random
import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from platework.llm import queries
from platework.llm.decontamination import find_contamination, greedy_string_tiling
from platework.llm.words import splitmix64
from tests.llm.corpus import (
    load_fixture_texts,
    sorted_tuples,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
)
from tests.support.compare import read_rows
from tests.support.fixtures import fixture_data_dir

ITEM_SCHEMA = "item_id long, text string"
QUESTION = random_text("question", 30).split()
ITEMS = [
    (1, " ".join(QUESTION)),
    (2, random_text("second", 20)),
    (3, None),
    (4, ""),
    (5, "too few words"),
]


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_pos, doc_pos):
        pairs = zip(
            [*item[item_pos:], "end of item"], [*doc[doc_pos:], "end of document"]
        )
        return next(
            length
            for length, (item_word, doc_word) in enumerate(pairs)
            if item_word != doc_word
        )

    while True:
        matches = [
            (-match_length(*starts), *starts)
            for starts in product(range(len(item)), range(len(doc)))
        ]
        neg_len, item_pos, doc_pos = min(matches, default=(0, 0, 0))
        if -neg_len < min_match:
            return tiles
        item[item_pos : item_pos - neg_len], doc[doc_pos : doc_pos - neg_len] = [
            "marked"
        ] * -neg_len, ["tiled"] * -neg_len
        tiles.append((item_pos, doc_pos, -neg_len))


short_word_lists = st.lists(st.integers(1, 3), max_size=25)


@settings(deadline=None, max_examples=300)
@given(short_word_lists, short_word_lists, st.integers(1, 4))
def test_running_karp_rabin_tiling_matches_brute_force(item, doc, min_match):
    hashes = [splitmix64(np.array(words, np.uint64)) for words in (item, doc)]
    assert greedy_string_tiling(*hashes, min_match) == reference_tiles(
        item, doc, min_match
    )


def contaminated_documents():
    thirds = [" ".join(QUESTION[start : start + 10]) for start in (0, 10, 20)]
    return [
        (10, f"{random_text(10)} {' '.join(QUESTION)} {random_text(11)}"),
        (
            11,
            f"{thirds[2]} {random_text(12)} {thirds[0].upper()}. {thirds[1].replace(' ', ', ')}",
        ),
        (12, f"{random_text(13, 50_000)} {' '.join(QUESTION[:15])}"),
        (
            13,
            f"{thirds[0]} {random_text(14)} {thirds[0]} {random_text(15)} {thirds[0]}",
        ),
        (14, " ".join(reversed(QUESTION))),
        (15, f"{ITEMS[1][1]} too few words {ITEMS[0][1]}"),
    ]


def test_detects_full_reordered_and_partial_leaks_with_spans(spark):
    docs = [*contaminated_documents(), *edge_case_documents()]
    benchmark = with_colliding_columns(table(spark, ITEMS * 2, ITEM_SCHEMA))
    rows = find_contamination(
        with_colliding_columns(table(spark, docs)), benchmark
    ).collect()
    assert sorted_tuples(row[:2] for row in rows) == sorted_tuples(docs)
    leaks = {
        row.doc_id: [(leak.item_id, leak.coverage) for leak in row.leaks]
        for row in rows
        if row.leaks
    }
    assert leaks == {
        10: [(1, 1.0)],
        11: [(1, 1.0)],
        12: [(1, 0.5)],
        15: [(1, 1.0), (2, 1.0)],
    }
    assert all(
        row.contaminated == (row.doc_id in leaks) == (row.coverage > 0) for row in rows
    )
    full_match = next(row for row in rows if row.doc_id == 10)
    assert [full_match.text[start:end] for start, end in full_match.leaks[0].tiles] == [
        ITEMS[0][1]
    ]


def test_tiling_restricted_to_seed_matches_finds_all_tiles(spark):
    rng = random.Random(3)
    items = [rng.choices("abc", k=rng.randint(4, 14)) for _ in range(6)]
    docs = [rng.choices("abcd", k=rng.randint(0, 50)) for _ in range(40)]
    corpus = table(spark, enumerate(map(" ".join, docs)))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    for row in find_contamination(corpus, benchmark, min_match=3).collect():
        tilings = [reference_tiles(item, docs[row.doc_id], 3) for item in items]
        assert {leak.item_id: list(map(tuple, leak.tiles)) for leak in row.leaks} == {
            item_id: sorted(
                (2 * start, 2 * (start + length) - 1) for _, start, length in tiles
            )
            for item_id, tiles in enumerate(tilings)
            if 2 * sum(length for _, _, length in tiles) >= len(items[item_id])
        }


def test_tiling_uses_first_occurrences_of_repeated_phrase_in_long_text():
    item = [1, 2] * 15
    doc = [1, 2, 3, 1, 2, 1, 2] * 100_000
    hashes = [splitmix64(np.array(words, np.uint64)) for words in (item, doc)]
    assert greedy_string_tiling(*hashes, 4) == reference_tiles(item, doc[:70], 4)


def test_results_are_independent_of_benchmark_block_size(spark):
    docs = with_colliding_columns(
        table(spark, [*contaminated_documents() * 2, *edge_case_documents()])
    )
    benchmark = table(spark, [*ITEMS, (None, random_text("twice"))], ITEM_SCHEMA)
    single_block_rows = find_contamination(docs, benchmark).collect()
    multi_block_rows = find_contamination(docs, benchmark, block_bytes=400).collect()
    assert sorted_tuples(
        sorted(row.asDict().items()) for row in multi_block_rows
    ) == sorted_tuples(sorted(row.asDict().items()) for row in single_block_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )
    result = find_contamination(
        table(spark, contaminated_documents()[:1]), table(spark, [], ITEM_SCHEMA)
    )
    assert [row[2:] for row in result.collect()] == [(False, 0.0, [])]


def test_query_flags_documents_containing_benchmark_items(spark):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(item["text"])
        for item in read_rows(fixture_data_dir("sf0.01"), "benchmark")
    ]
    texts = {
        doc_id: normalize(text) for doc_id, text in load_fixture_texts("sf0.01").items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    rows = queries.benchmark_leaks(spark, fixture_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.contaminated for row in rows} == expected and any(
        expected.values()
    )
