"""Store a tokenized corpus as sharded files with random access by document id.

The output folder contains ``shards``, range-partitioned by document id, and a Parquet ``manifest`` with one
row per shard. The manifest is written last, so a missing manifest indicates an incomplete write.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platework import storage
from platework.llm import files
from platework.llm.shards import Shard, ShardSummary, write_shard
from platework.llm.tasks import Batches, map_batches, utf8
from platework.llm.tokens import SharedTokenizer
from platework.llm.words import iter_runs
from platework.operators.ordering import sort_in_ranges

MANIFEST = "manifest"

_SUMMARY_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("shard", *ShardSummary._fields)]
)
_DOCUMENT_FIELDS = [(name, pa.int64()) for name in ("doc_id", "start", "n_tokens")]
DOCUMENT_SCHEMA = pa.schema([*_DOCUMENT_FIELDS, ("ids", pa.binary())])


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 48 << 20,
    level: int = 3,
) -> DataFrame:
    """Tokenize documents, write them to a new folder in ``doc_id`` order, and return the manifest.

    Each task encodes about ``shard_bytes`` of text into one shard. A shard gets its final name only once
    complete, so task retries are safe. Token ids take two bytes if the vocabulary fits, otherwise four.

    Each document ends with ``end_id`` and is one frame regardless of length. Null or empty text produces
    only ``end_id``. Null ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = files.require_empty_folder(spark, location)
    tokenizer = SharedTokenizer.load(spark, tokenizer_path, end_id)
    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0]
    n_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    ordered = sort_in_ranges(
        texts.withColumn("tie", F.xxhash64("text")), ["doc_id", "tie"], n_shards
    )

    def write(batches: Batches) -> Batches:
        documents = tokenizer.documents(batches)
        shard = TaskContext.get().partitionId()
        if first := next(documents, None):
            with files.create_file(shard_path(folder, shard)) as output:
                summary = write_shard(
                    output, chain([first], documents), tokenizer.id_type, level
                )
            yield pa.record_batch(
                [[value] for value in (shard, *summary)], schema=_SUMMARY_SCHEMA
            )

    # An unpartitioned window is safe here: its input is one row per task, regardless of document count.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    map_batches(ordered, write, _SUMMARY_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per ``shard``: its id range, ``n_docs``, ``n_tokens`` and token offset ``start``."""
    return spark.read.parquet(storage.escape_glob(f"{location}/{MANIFEST}"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read every document as ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. A checksum mismatch in any frame fails the job.
    """
    folder = storage.qualify(spark, location)
    manifest = read_manifest(spark, location)

    def read(batches: Batches) -> Batches:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(shard_path(folder, row["shard"]), row["start"])

    shard = F.col("shard").cast("int")
    return map_batches(
        manifest.repartitionById(max(manifest.count(), 1), shard), read, DOCUMENT_SCHEMA
    )


def fetch_documents(requested_ids: DataFrame, location: str) -> DataFrame:
    """Return the ``read_token_files`` rows whose ``doc_id`` is in ``requested_ids``.

    Only the matching frames are read. Requested ids are deduplicated, and null or unknown ids are ignored.
    """
    spark = requested_ids.sparkSession
    folder = storage.qualify(spark, location)
    manifest = read_manifest(spark, location)
    # Safe to collect to the driver: only four integers per shard.
    ranges = (
        manifest.dropna()
        .orderBy("shard")
        .select("shard", "start", "first_doc_id", "last_doc_id")
    )
    shards, starts, min_ids, max_ids = (
        column.to_numpy() for column in ranges.toArrow().columns
    )

    def fetch(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            lower_bounds = max_ids.searchsorted(doc_ids)
            upper_bounds = min_ids.searchsorted(doc_ids, "right")
            for run in iter_runs(lower_bounds + upper_bounds):
                for idx in range(lower_bounds[run.start], upper_bounds[run.start]):
                    yield from _read_shard(
                        shard_path(folder, shards[idx]), int(starts[idx]), doc_ids[run]
                    )

    unique_ids = requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    return map_batches(
        sort_in_ranges(unique_ids, ["doc_id"], max(len(shards), 1)),
        fetch,
        DOCUMENT_SCHEMA,
    )


def shard_path(location: str, shard: int) -> str:
    """Return the file path for a shard number."""
    return f"{location}/shards/{shard:08d}.zst"


def _read_shard(
    path: str, token_offset: int, doc_ids: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    with files.open_file(path) as source:
        shard = Shard(source)
        for documents in shard.read(
            np.arange(shard.n_docs) if doc_ids is None else shard.frames_of(doc_ids)
        ):
            rows = [
                (
                    doc_id,
                    token_offset + start,
                    len(token_ids),
                    token_ids.astype("<u4").tobytes(),
                )
                for doc_id, start, token_ids in documents
            ]
            yield pa.record_batch(list(zip(*rows)), schema=DOCUMENT_SCHEMA)
