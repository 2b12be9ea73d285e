"""SimHash near-duplicate detection using the anchor points algorithm (Afrati et al., 2014).

Anchors are the codewords of a covering code: every fingerprint is within the covering radius of one, its
home anchor. A near duplicate of that fingerprint is within the radius plus the distance threshold of the
same anchor. Each fingerprint is therefore replicated to all anchors in that range and compared with the
fingerprints assigned to them.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.llm.components import find_component_roots
from platework.llm.host_rules import WORD_PATTERN
from platework.llm.tables import (
    pack_columns,
    skew_safe_left_join,
    get_shuffle_partitions,
    unpack_columns,
)
from platework.llm.tasks import map_arrays
from platework.scratch import materialize

RESULT_COLUMNS = ("fingerprint", "component_id")

# Limit on the mean number of fingerprints per home anchor. Each replica there is compared with all of them.
MAX_MEAN_AT_HOME = 64

# Lookup table from a byte value to its eight bits, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class HammingCode:
    """A perfect code of ``2 ** checks - 1`` bits with covering radius 1.

    Fingerprints are XOR-folded to the code length, which never increases their Hamming distance. Five
    parity checks give 2**26 anchors and about 156 replicas per fingerprint at a distance threshold of 2;
    four give 2**11 and 36; six give 2**57 and 652.
    """

    checks: int

    @classmethod
    def for_size(cls, n_fingerprints: int) -> "HammingCode":
        """Use five parity checks, or six once per-anchor comparisons outweigh the extra replication."""
        return cls(5 if n_fingerprints <= MAX_MEAN_AT_HOME << 26 else 6)

    @property
    def length(self) -> int:
        """The codeword length in bits."""
        return 2**self.checks - 1

    def anchors(self, fingerprints: DataFrame, extra_radius: int) -> DataFrame:
        """Pair each ``fingerprint`` with every ``anchor`` within the covering radius plus ``extra_radius``.

        A bit-flip pattern produces a codeword if and only if its syndrome equals the fingerprint's.
        """
        folded = self._fold(F.col("fingerprint"))
        lookup = F.from_json(
            F.lit(json.dumps(self._patterns(1 + extra_radius))), "array<array<bigint>>"
        )
        words = fingerprints.select("fingerprint", folded.alias("folded"))
        flips = words.withColumn(
            "flips", F.explode(lookup[self._syndrome(F.col("folded"))])
        )
        return flips.select(
            "fingerprint", F.col("folded").bitwiseXOR(F.col("flips")).alias("anchor")
        )

    def _fold(self, fingerprint: Column) -> Column:
        parts = [
            F.shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        ]
        return reduce(Column.bitwiseXOR, parts).bitwiseAND(
            F.lit((1 << self.length) - 1)
        )

    def _syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of the set bits."""
        masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> check & 1)
            for check in range(self.checks)
        ]
        return sum(
            F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * 2**n
            for n, mask in enumerate(masks)
        )

    def _patterns(self, max_flips: int) -> list[list[int]]:
        by_syndrome = [[] for _ in range(2**self.checks)]
        for n_flips in range(max_flips + 1):
            for positions in combinations(range(1, self.length + 1), n_flips):
                by_syndrome[reduce(xor, positions, 0)].append(
                    sum(1 << pos - 1 for pos in positions)
                )
        return by_syndrome


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Assign every row of ``docs`` to a connected component of near duplicates.

    Returns the ``keep`` columns (all by default), ``fingerprint`` and ``component_id``: the smallest
    ``doc_id`` reachable over edges with a Hamming distance of at most ``max_distance``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Null or empty
    text has fingerprint 0, which is matched like any other; long text is hashed in full. A tied bit vote
    resolves to 0. Duplicate rows are preserved. Rows with a null id are matched too, and ``component_id``
    is null only if every id in the component is null. Empty input produces empty output.
    """
    ranked = _with_component_ranks(docs, shingle_words, max_distance, keep)
    return unpack_columns(
        ranked.withColumn("component_id", F.col("first.doc_id")), RESULT_COLUMNS
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id in each ``find_near_duplicates`` component, unchanged.

    Exactly one row is kept per component, even if several share that id or all ids are null.
    """
    ranked = _with_component_ranks(docs, shingle_words, max_distance, None)
    return unpack_columns(ranked.filter(F.col("first") == F.col("rank")))


def with_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than ``shingle_words`` words
    forms a single shingle. Spark hashes the shingles, with its seed of 42, and NumPy counts the bits.
    """
    lowered = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.col("words")

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *(F.get(words, start + shift) for shift in range(shingle_words))
            )
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    ).drop("text")
    return tokenized.withColumn(
        "fingerprint", map_arrays(_majority_bits, pa.int64(), hashes)
    ).drop("words")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` bits once, as ``high`` > ``low``."""
    replicas = code.anchors(fingerprints, max_distance).withColumnRenamed(
        "fingerprint", "high"
    )
    home_anchors = code.anchors(fingerprints, 0).withColumnRenamed("fingerprint", "low")
    high, low = F.col("high"), F.col("low")
    is_match = (high > low) & (F.bit_count(high.bitwiseXOR(low)) <= max_distance)
    # Force a sort-merge join: Spark underestimates the size of the replicas and might broadcast them.
    return (
        replicas.join(home_anchors.hint("merge"), "anchor")
        .filter(is_match)
        .select(high, low)
    )


def _with_component_ranks(
    docs: DataFrame, shingle_words: int, max_distance: int, keep: Sequence[str] | None
) -> DataFrame:
    """Add a unique ``rank`` that sorts by id, and ``first``, the minimum rank in the row's component."""
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    rank = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", tiebreaker).alias(
        "rank"
    )
    texts = docs.select(pack_columns(keep), rank, "text")
    fingerprinted = materialize(
        with_fingerprints(texts, shingle_words), "fingerprinted"
    )
    deduped = fingerprinted.groupBy("fingerprint").agg(
        F.min("rank").alias("rank"), F.count("*").alias("n_rows")
    )
    nodes = materialize(deduped, "fingerprints")

    repartitioned = nodes.select("fingerprint").repartition(
        get_shuffle_partitions(docs), "fingerprint"
    )
    edges = find_near_duplicate_pairs(
        repartitioned, max_distance, HammingCode.for_size(nodes.count())
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")

    with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("rank").alias("first"), F.sum("n_rows").alias("size")
    )
    members = skew_safe_left_join(
        with_roots, groups.filter(F.col("size") > 1), "root"
    ).filter(F.col("size").isNotNull())
    ranked = skew_safe_left_join(
        fingerprinted, members.select("fingerprint", "first"), "fingerprint"
    )
    return ranked.withColumn("first", F.coalesce("first", "rank"))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each row's hashes.

    Counting bytes by position and value takes an eighth of the work of counting individual bits.
    """
    bin_offsets = np.arange(8, dtype=np.uint16) << 8
    majorities = np.zeros((len(hashes), 8, 8), bool)
    for row, row_hashes in enumerate(hashes):
        bins = row_hashes.values.to_numpy().view(np.uint8).reshape(-1, 8) + bin_offsets
        counts = np.bincount(bins.ravel(), minlength=8 * 256)
        majorities[row] = 2 * (counts.reshape(8, 256) @ _BITS) > len(row_hashes)
    return pa.array(
        np.packbits(majorities, axis=2, bitorder="little").ravel().view(np.int64)
    )
