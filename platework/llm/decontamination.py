"""Detect benchmark items in documents using greedy string tiling, even when their parts are reordered.

The benchmark is indexed by word n-grams, in size-bounded blocks that are broadcast one at a time.
Joining a document's n-grams with the index yields seed matches. If an item's seeds could reach the coverage
threshold, the words they cover are tiled with running Karp-Rabin (Wise, 1993). Seeds are never shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.llm.tables import pack_columns, skew_safe_left_join, unpack_columns
from platework.llm.tasks import decode_texts, map_texts, utf8
from platework.llm.words import SPAN_TYPE, HashIndex, Words, rolling_hashes, iter_runs
from platework.scratch import materialize

LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(SPAN_TYPE)),
    ]
)


class Tile(NamedTuple):
    """A word sequence shared by a benchmark item and a document, with its start offset in each."""

    item_start: int
    doc_start: int
    length: int


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_coverage: float = 0.5,
    min_match: int = 4,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``contaminated``, ``coverage`` and ``leaks`` columns to ``docs_df``.

    An item in ``benchmark_df`` (``item_id``, ``text``) has leaked into a document if tiles of ``min_match``
    or more words cover at least ``min_coverage`` of its words, ignoring case and punctuation.
    ``leaks`` lists those items by id with their tiles as document spans, and ``coverage`` is their maximum
    coverage, or 0. A benchmark larger than ``block_bytes`` requires one pass over ``docs_df`` per block.

    Null or empty documents are not contaminated, and long documents are searched in full. Items that are
    null or shorter than ``min_match`` words never match, and items are deduplicated. Ties in match length
    go to the earliest match. Ids may be null, duplicate documents are kept, and either input may be empty.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), utf8("text").alias("text")
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    blocks = (
        _broadcast_block(items_df, block_id, n_blocks, min_match)
        for block_id in range(n_blocks)
    )
    if n_blocks == 1:
        return docs_df.withColumns(
            _build_result_columns(_find_block_leaks(next(blocks), min_coverage))
        )
    texts_df = docs_df.select(
        pack_columns(), "text", F.sha2(utf8("text"), 256).alias("digest")
    )
    joined_df = skew_safe_left_join(
        texts_df.drop("text"),
        _find_leaks_by_digest(texts_df, blocks, min_coverage),
        "digest",
    )
    result_cols = _build_result_columns(F.coalesce("leaks", F.array()))
    return unpack_columns(joined_df.withColumns(result_cols), list(result_cols))


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to a length of ``min_match``.

    Matches are never enumerated pairwise, so a phrase repeated in both texts adds no extra cost.
    """
    states = _TilingState(item), _TilingState(doc)
    tiles, max_length = [], min(len(item), len(doc))
    while length := _find_longest_match_length(*states, min_match, max_length):
        tiles += _mark_matches(*states, length)
        max_length = min(length - 1, *(int(state.free.sum()) for state in states))
    return tiles


class _TilingState:
    """A text's word hashes, and a ``free`` mask of the words not yet covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and Karp-Rabin hash of each window that has no marked words."""
        hashes = rolling_hashes(self.words, length)
        marked_cumsum = np.concatenate([[0], np.cumsum(~self.free)])
        offsets = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[: len(hashes)])
        return offsets, hashes[offsets]


def _find_longest_match_length(
    item: _TilingState, doc: _TilingState, min_match: int, max_length: int
) -> int:
    """Return the length of the longest unmarked match, or 0 if none reaches ``min_match``.

    Halves the search length until a window matches, then binary searches upwards for the maximum.
    """

    def has_no_match(length: int) -> bool:
        return not len(HashIndex(item.windows(length)[1]).known(doc.windows(length)[1]))

    search_length = max_length
    upper_bound = max_length + 1
    while upper_bound > min_match:
        if not has_no_match(search_length):
            return search_length + bisect_left(
                range(search_length + 1, upper_bound), True, key=has_no_match
            )
        search_length, upper_bound = max(search_length // 2, min_match), search_length
    return 0


def _mark_matches(item: _TilingState, doc: _TilingState, length: int) -> Iterator[Tile]:
    """Mark and yield a tile for each unmarked item window and its first unmarked match in the document."""
    (item_offsets, item_hashes), (doc_offsets, doc_hashes) = item.windows(
        length
    ), doc.windows(length)
    index = HashIndex(doc_hashes)
    for window_idx in index.known(item_hashes):
        item_slice = slice(item_offsets[window_idx], item_offsets[window_idx] + length)
        if not item.free[item_slice].all():
            continue
        for doc_start in doc_offsets[index.join(item_hashes[[window_idx]])[1]]:
            doc_slice = slice(doc_start, doc_start + length)
            if doc.free[doc_slice].all() and np.array_equal(
                item.words[item_slice], doc.words[doc_slice]
            ):
                item.free[item_slice] = doc.free[doc_slice] = False
                yield Tile(int(item_slice.start), int(doc_start), length)
                break


def _tile_seeded_regions(
    item: np.ndarray, doc: np.ndarray, seed_starts: np.ndarray, min_match: int
) -> list[Tile]:
    """Run ``greedy_string_tiling`` on only the words of ``doc`` covered by the seeds at ``seed_starts``.

    Tiles cannot occur elsewhere. Each skipped region is replaced by a zero sentinel, which is never a word hash.
    """
    offsets = np.unique(seed_starts[:, None] + np.arange(min_match))
    gaps = np.flatnonzero(np.diff(offsets) > 1) + 1
    tiles = greedy_string_tiling(item, np.insert(doc[offsets], gaps, 0), min_match)
    original_offsets = np.insert(offsets, gaps, -1)
    return [
        tile._replace(doc_start=int(original_offsets[tile.doc_start])) for tile in tiles
    ]


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items in the same layout as ``Words``, with an index of their seed n-grams."""

    item_ids: list[int | None]
    hashes: np.ndarray
    bounds: np.ndarray
    min_match: int
    seed_places: np.ndarray
    index: HashIndex

    @classmethod
    def of(cls, items: pa.Table, min_match: int) -> "_Block":
        words = Words.of(decode_texts(items["text"]))
        offsets, seeds = words.grams(min_match)
        item_ids = items["item_id"].to_pylist()
        return cls(
            item_ids, words.hashes, words.bounds, min_match, offsets, HashIndex(seeds)
        )

    def candidates(self, seeds: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return the indices of items whose coverage by ``seeds`` is at least ``min_coverage``.

        Tiles only cover words that seeds cover, so no other item can reach the threshold.
        """
        offsets = np.sort(self.seed_places[self.index.join(np.unique(seeds))[1]])
        new_word_counts = np.minimum(
            np.diff(offsets, append=len(self.hashes)), self.min_match
        )
        item_indices, group_starts = np.unique(
            np.searchsorted(self.bounds, offsets, "right") - 1, return_index=True
        )
        lengths = self.bounds[item_indices + 1] - self.bounds[item_indices]
        return item_indices[
            np.add.reduceat(new_word_counts, group_starts) / lengths >= min_coverage
        ]

    def leaks(self, texts: list[str], min_coverage: float) -> list[list[tuple]]:
        words = Words.of(texts)
        offsets, ngrams = words.grams(self.min_match)
        matched_indices = self.index.known(ngrams)
        offsets = offsets[matched_indices]
        seeds = ngrams[matched_indices]
        doc_indices = words.owners[offsets]
        leaks_by_doc = [[] for _ in texts]
        for run in iter_runs(doc_indices):
            doc_idx, candidates = doc_indices[run.start], self.candidates(
                seeds[run], min_coverage
            )
            if not len(candidates):
                continue
            seed_starts = offsets[run] - words.bounds[doc_idx]
            doc_seed_index = HashIndex(seeds[run])
            for item_idx in candidates:
                item_words = self.hashes[
                    self.bounds[item_idx] : self.bounds[item_idx + 1]
                ]
                hits = doc_seed_index.join(
                    np.unique(rolling_hashes(item_words, self.min_match))
                )[1]
                tiles = _tile_seeded_regions(
                    item_words,
                    words.of_text(doc_idx),
                    seed_starts[hits],
                    self.min_match,
                )
                coverage = sum(tile.length for tile in tiles) / len(item_words)
                if coverage >= min_coverage:
                    spans = sorted(
                        words.span(doc_idx, start, start + length)
                        for _, start, length in tiles
                    )
                    leaks_by_doc[doc_idx].append(
                        (self.item_ids[item_idx], coverage, spans)
                    )
        return leaks_by_doc


def _broadcast_block(
    items_df: DataFrame, block_id: int, n_blocks: int, min_match: int
) -> Broadcast:
    """Deduplicate, index and broadcast one block. Items are hash-partitioned, so duplicates share a block."""
    block_df = items_df.filter(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
    )
    return items_df.sparkSession.sparkContext.broadcast(
        _Block.of(block_df.distinct().toArrow(), min_match)
    )


def _find_block_leaks(block: Broadcast, min_coverage: float) -> Column:
    return map_texts(
        lambda texts: block.value.leaks(texts, min_coverage),
        pa.list_(LEAK_TYPE),
        "text",
    )


def _find_leaks_by_digest(
    texts_df: DataFrame, blocks: Iterable[Broadcast], min_coverage: float
) -> DataFrame:
    """Scan the texts once per block, materializing each result so the block's broadcast can be destroyed."""
    leak_dfs = []
    for block in blocks:
        leaks_df = texts_df.select(
            "digest", F.explode(_find_block_leaks(block, min_coverage)).alias("leak")
        )
        leak_dfs.append(materialize(leaks_df.distinct(), "leaks"))
        block.destroy()
    return (
        reduce(DataFrame.union, leak_dfs)
        .groupBy("digest")
        .agg(F.collect_list("leak").alias("leaks"))
    )


def _build_result_columns(leaks: Column) -> dict[str, Column]:
    coverage = F.coalesce(F.array_max(leaks["coverage"]), F.lit(0.0))
    return {
        "contaminated": F.size(leaks) > 0,
        "coverage": coverage,
        "leaks": F.sort_array(leaks),
    }
