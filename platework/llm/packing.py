"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from platework.llm.tables import skew_safe_left_join
from platework.llm.tasks import Batches, map_batches, utf8
from platework.llm.tokens import SharedTokenizer
from platework.scratch import materialize

_PIECE_FIELDS = [
    (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
]
_PIECE_SCHEMA = pa.schema([*_PIECE_FIELDS, ("ids", pa.binary()), ("copy", pa.int64())])
PACKED_SCHEMA = pa.schema(
    [
        *_PIECE_FIELDS,
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)

# A window filled to at least this fraction of its capacity, without overflowing, is not repacked.
TARGET_FILL_RATIO = 0.98

# Duplicate rows that would exceed this fraction of a pool form a hot key, which is salted across all pools.
HOT_KEY_FRACTION = 1 / 16

# A window's total length, tie-breaker and item indices.
type _Window = tuple[int, int, list[int]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    chunks_per_pool: int = 4096,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most ``capacity`` tokens.

    Each document is tokenized, terminated with ``eos_id`` and split only if it exceeds the capacity.
    Chunks are hash-partitioned into pools averaging at most ``chunks_per_pool``, and each pool is packed by
    ``pack_windows``. The result is therefore independent of how ``docs`` is partitioned, unless there are
    hot keys, whose salts depend on the input partition. ``start`` is the chunk's token offset in the
    document, ``offset`` is its token offset in the sequence, and ``ids`` holds little-endian 32-bit integers.

    Null or empty text produces only the EOS token. Every row is treated as a document, even if its
    ``doc_id`` is null or duplicated. Ties between chunks of equal length are broken by id. Other columns
    are ignored, and empty input gives empty output.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path, eos_id)
    id_type = tokenizer.id_type
    texts_df, max_chunks = _tag_hot_keys(
        docs, capacity, math.ceil(HOT_KEY_FRACTION * chunks_per_pool)
    )
    n_pools = math.ceil((max_chunks or 1) / chunks_per_pool)

    def split_into_chunks(batches: Batches) -> Batches:
        chunks = (
            (
                doc_id,
                start,
                min(capacity, len(ids) - start),
                len(ids),
                ids[start:][:capacity].tobytes(),
                salt,
            )
            for doc_id, ids, salt in _enumerate_duplicates(batches, tokenizer)
            for start in range(0, len(ids), capacity)
        )
        for rows in batched(chunks, 2048):
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    def pack_pool(pool: pa.Table) -> pa.Table:
        chunks = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        window_id, offset = _places(chunks["length"].to_pylist(), capacity)
        sequence_id = window_id * n_pools + pool["pool"][0].as_py()
        ids_u32 = [
            np.frombuffer(ids, id_type).astype("<u4").tobytes()
            for ids in chunks["ids"].to_pylist()
        ]
        return pa.table(
            [
                *(chunks[name] for name, _ in _PIECE_FIELDS),
                sequence_id,
                offset,
                ids_u32,
            ],
            schema=PACKED_SCHEMA,
        )

    pool_id = F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(n_pools))
    chunks_df = (
        map_batches(texts_df, split_into_chunks, _PIECE_SCHEMA)
        .withColumn("pool", pool_id)
        .drop("copy")
    )
    return chunks_df.groupBy("pool").applyInArrow(
        pack_pool, from_arrow_schema(PACKED_SCHEMA)
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    length = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length).cast("int")
    )
    pad_bytes = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", length, offsets, F.concat(ids, pad_bytes).alias("ids")
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Partition the indices of ``lengths`` into balanced windows whose totals are at most ``capacity``.

    Differencing starts with the minimum number of windows that could hold all items. If any overflow,
    enough windows are added to hold the excess, and every window that is over capacity or below
    ``TARGET_FILL_RATIO`` is repacked.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to the capacity of {capacity}")
    packed = [[item] for item, length in enumerate(lengths) if length == capacity]
    pending = {item: length for item, length in enumerate(lengths) if length < capacity}
    n_windows = math.ceil(sum(lengths) / capacity)
    while pending:
        windows = partition_by_differencing(pending, n_windows - len(packed))
        overflow = sum(max(total - capacity, 0) for total, _, _ in windows)
        n_windows += math.ceil(overflow / capacity)
        pending = {}
        for total, _, items in windows:
            if not overflow or TARGET_FILL_RATIO * capacity <= total <= capacity:
                packed.append(sorted(items))
            else:
                pending |= {item: lengths[item] for item in items}
    return packed


def partition_by_differencing(lengths: dict[int, int], n_windows: int) -> list[_Window]:
    """Return the non-empty windows produced by the largest differencing method (Karmarkar and Karp, 1982).

    Each item starts as its own partial partition. The two with the greatest imbalance are merged so
    that their imbalances offset each other, until one partition remains.
    """
    counter = count()
    partitions = [
        (-length, next(counter), length, [(length, item, [item])])
        for item, length in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        pair = heapq.heappop(partitions), heapq.heappop(partitions)
        (_, _, _, smaller), (_, _, max_total, larger) = sorted(
            pair, key=lambda partition: len(partition[3])
        )
        max_total = max(max_total, _merge_partitions(larger, smaller, n_windows))
        min_total = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, next(counter), max_total, larger)
        )
    return partitions[0][3] if partitions else []


def _tag_hot_keys(
    docs: DataFrame, capacity: int, max_copies: int
) -> tuple[DataFrame, int | None]:
    """Return ``doc_id``, ``text`` and the hot key column ``crowd``, plus an upper bound on the chunk count.

    ``crowd`` is set only for rows that occur more than ``max_copies`` times. The bound holds because
    every token covers at least one byte.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    texts_df = texts_df.withColumn("digest", F.xxhash64("doc_id", "text"))
    max_chunks = F.sum(1 + F.floor(F.octet_length("text") / capacity)).alias("n_pieces")
    counts_df = materialize(
        texts_df.groupBy("digest").agg(F.count("*").alias("n_rows"), max_chunks),
        "tally",
    )
    hot_keys_df = counts_df.where(F.col("n_rows") > max_copies).select(
        "digest", F.col("digest").alias("crowd")
    )
    return (
        skew_safe_left_join(texts_df, hot_keys_df, "digest").drop("digest"),
        counts_df.agg(F.sum("n_pieces")).first()[0],
    )


def _enumerate_duplicates(
    batches: Batches, tokenizer: SharedTokenizer
) -> Iterator[tuple[int | None, np.ndarray, int | None]]:
    """Yield each row's document id, token ids and salt, which is unique within a hot key and otherwise None.

    A retried task assigns the same salts regardless of row order.
    """
    base_salt = TaskContext.get().partitionId() << 32
    key_counts = Counter()
    for batch in batches:
        for (doc_id, ids), hot_key in zip(
            tokenizer.documents(iter([batch])), batch["crowd"].to_pylist()
        ):
            key_counts[hot_key] += 1
            yield doc_id, ids, (
                None if hot_key is None else base_salt + key_counts[hot_key]
            )


def _merge_partitions(heap: list[_Window], other: list[_Window], n_windows: int) -> int:
    """Merge the largest windows of ``other`` into the smallest of ``heap``; return the largest new total.

    Empty windows are not stored, so the cost scales with the size of ``other`` rather than ``n_windows``.
    """
    other.sort(reverse=True)
    n_empty = n_windows - len(heap)
    merged = other[:n_empty]
    for total, _, items in other[n_empty:]:
        min_total, tie_breaker, window_items = heapq.heappop(heap)
        window_items.extend(items)
        merged.append((min_total + total, tie_breaker, window_items))
    for window in merged:
        heapq.heappush(heap, window)
    return max(merged)[0]


def _places(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack the items and return each item's window index and its offset within that window."""
    window_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for window_id, items in enumerate(pack_windows(lengths, capacity)):
        offset = 0
        for item in items:
            window_ids[item], offsets[item] = window_id, offset
            offset += lengths[item]
    return window_ids, offsets
