"""WARC 1.1 archives of web pages: a deduplicating writer, and a reader that recovers from corruption.

Tasks stream their records, so memory usage depends on the largest record rather than on the file size.
"""

import hashlib
import io
import logging
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platework import storage
from platework.llm import files
from platework.llm.salvage import (
    BLANK_LINE,
    Gap,
    find_record,
    handover,
    recover_records,
)
from platework.llm.tables import skew_safe_left_join
from platework.llm.tasks import BATCH_BYTES, Batches, map_batches, utf8
from platework.scratch import materialize, materialize_with_count
from platework.sources.folders import list_objects

logger = logging.getLogger(__name__)

# Standard WARC profile for a revisit record that refers to an earlier record with the same payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC header fields exposed as separate columns. The last is an extension specific to this writer.
FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "original_record_id": "warc-refers-to",
    "page_id": "warc-page-id",
}

_ARCHIVE_SCHEMA = pa.schema(
    [("archive", pa.string()), ("n_records", pa.int64()), ("size_bytes", pa.int64())]
)
_OFFSET_FIELDS = [(name, pa.int64()) for name in ("cut", "next_cut", "start", "stop")]
_RANGE_SCHEMA = pa.schema(
    [("archive", pa.string()), *_OFFSET_FIELDS, ("settled", pa.bool_())]
)
_ENTRY_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("fault", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the archives written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id is written as a response and
    the rest as revisits of it. Each task writes one archive, with a gzip member per record if ``compress``.
    An archive gets its final name only once it is complete, so task retries are safe.

    Null html becomes an empty payload, long payloads are not truncated, and a null url becomes
    ``about:blank``. Rows with a null id, and all rows tied for the lowest id, are always responses.
    Duplicate rows are all written, other columns are ignored, and empty input produces no archives.
    """
    folder = files.require_empty_folder(pages.sparkSession, location)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    extension = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Batches) -> Batches:
        records = (
            _serialize_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        archive = f"{folder}/part-{TaskContext.get().partitionId():06d}{extension}"
        n_records = 0
        if first := next(records, None):
            with files.create_file(archive) as output:
                for record in chain([first], records):
                    output.write(
                        zlib.compress(record, wbits=31) if compress else record
                    )
                    n_records += 1
                size = output.tell()
            yield pa.record_batch(
                [[archive], [n_records], [size]], schema=_ARCHIVE_SCHEMA
            )

    return materialize(
        map_batches(
            _with_originals(pages, min_revisit_bytes), write_partition, _ARCHIVE_SCHEMA
        ),
        "archives",
    )


def find_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list each ``archive`` under ``location``, with its ``size_bytes``."""
    warc_files = list_objects(spark, location).filter(
        F.col("object_key").rlike(r"\.warc(\.gz)?\z")
    )
    archive = F.concat(F.lit(storage.qualify(spark, location) + "/"), "object_key")
    return warc_files.select(archive.alias("archive"), "size_bytes")


def read_archives(archives: DataFrame, split_bytes: int = 2 << 30) -> DataFrame:
    """Read each distinct ``archive``, returning one row per valid record or quarantined gap.

    All rows have ``archive`` and a byte ``offset`` and ``length`` within the file. Gaps have the ``fault``
    that caused them and are also logged. Records have a ``payload``, without HTTP headers, and ``fields``,
    some also exposed as ``FIELD_COLUMNS``. Corruption never fails the job, and empty files produce no rows.

    Archives whose ``size_bytes`` exceeds ``split_bytes`` are split across tasks, with identical results.
    Finding the split boundaries costs an extra read, so the default leaves typical 1 GB files unsplit.
    """
    ranges = _plan_byte_ranges(archives, split_bytes)
    entries = map_batches(
        ranges.repartition(max(ranges.count(), 1)), _read_entries, _ENTRY_SCHEMA
    )
    with_fields = entries.withColumns(
        {column: F.col("fields")[field] for column, field in FIELD_COLUMNS.items()}
    )
    return with_fields.withColumn("page_id", F.col("page_id").try_cast("long"))


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return ``archive``, ``offset``, ``length`` and ``fault`` for data ``read_archives`` could not recover."""
    return entries.filter(F.col("fault").isNotNull()).select(
        "archive", "offset", "length", "fault"
    )


def index_pages(entries: DataFrame) -> DataFrame:
    """Index the responses and revisits from ``read_archives`` with their full payload's size and SHA-256.

    A revisit takes both from the response it references, and ``refers_to`` is that response's ``page_id``.
    All three are null if the response is missing.
    """
    payload_stats = [
        F.length("payload").cast("long").alias("size"),
        F.sha2("payload", 256).alias("digest"),
    ]
    pages = entries.filter(F.col("record_type").isin("response", "revisit"))
    original_id = F.coalesce("original_record_id", "record_id").alias("original_id")
    page_metadata = F.struct("page_id", *payload_stats).alias("own")
    records = materialize(
        pages.select("record_type", original_id, page_metadata, "archive", "offset"),
        "records",
    )

    is_response = F.col("record_type") == "response"
    responses = records.filter(is_response)
    revisits = records.filter(~is_response)
    referenced = responses.join(
        revisits.select("original_id").distinct(), "original_id", "left_semi"
    )
    resolved = skew_safe_left_join(
        revisits,
        referenced.groupBy("original_id").agg(F.min("own").alias("full")),
        "original_id",
    )
    return resolved.unionByName(responses.withColumn("full", F.col("own"))).select(
        "own.page_id",
        F.col("full.size").alias("payload_bytes"),
        F.col("full.digest").alias("payload_digest"),
        "record_type",
        F.when(~is_response, F.col("full.page_id")).alias("refers_to"),
        "archive",
        "offset",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page to each revisit. Payloads are compared by digest and never aggregated."""
    page_id = F.col("page_id").cast("long")
    payloads = pages.select(
        page_id, utf8("url").alias("url"), utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    originals = (
        payloads.filter(
            page_id.isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
    )
    joined = skew_safe_left_join(
        payloads, originals.filter(F.col("n_pages") > 1).drop("n_pages"), "digest"
    )
    return joined.withColumn(
        "original", F.when(page_id > F.col("original.page_id"), F.col("original"))
    )


def _serialize_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"

    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return _serialize_header("WARC/1.1", fields) + block + BLANK_LINE


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _encode_target_uri(url: bytes) -> str:
    """Percent-encode characters that are not allowed in a URI, especially line breaks."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") or "about:blank"


def _plan_byte_ranges(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Split each ``archive`` into byte ranges from ``start`` to ``stop``; the last range has a null ``stop``.

    Each task speculatively starts at the first valid record after its split offset (``cut``) and scans to
    the next split. That start may fall inside a payload, so it is accepted only if the previous range stops
    at the same offset. Otherwise, the range is rescanned from where the previous one stopped.
    """
    size, split_offset = F.col("size"), F.col("cut")
    sizes = (
        archives.dropna(subset="archive")
        .groupBy("archive")
        .agg(F.max("size_bytes").alias("size"))
    )
    split_offsets = F.sequence(
        F.lit(0).cast("long"), F.greatest(size - 1, F.lit(0)), F.lit(split_bytes)
    )
    next_split_offset = F.when(
        split_offset + split_bytes < size, split_offset + split_bytes
    )
    ranges = sizes.withColumn("cut", F.explode(split_offsets)).select(
        "archive",
        split_offset,
        next_split_offset.alias("next_cut"),
        F.when(split_offset == 0, split_offset).alias("start"),
        F.lit(None).cast("long").alias("stop"),
        ((split_offset == 0) & next_split_offset.isNull()).alias("settled"),
    )
    preceding_window = (
        Window.partitionBy("archive")
        .orderBy(split_offset)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_stop = F.zeroifnull(F.max("stop").over(preceding_window))
    column_updates = {
        "settled": F.col("start").eqNullSafe(prev_stop),
        "start": prev_stop,
    }
    while True:
        ranges, n_pending = materialize_with_count(ranges, "ranges", ~F.col("settled"))
        if not n_pending:
            return ranges.filter(~F.col("start").eqNullSafe(F.col("stop")))
        scanned = map_batches(
            ranges.filter(~F.col("settled")).repartition(n_pending),
            _scan_ranges,
            _RANGE_SCHEMA,
        )
        ranges = scanned.unionByName(ranges.filter("settled")).withColumns(
            column_updates
        )


def _scan_ranges(batches: Batches) -> Batches:
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = byte_range["start"]
        next_split_offset = byte_range["next_cut"]
        with _open_archive(byte_range["archive"]) as source:
            if start is None:
                start = find_record(
                    source,
                    byte_range["cut"],
                    next_split_offset or source.seek(0, io.SEEK_END),
                )
            stop = (
                None
                if start is None or next_split_offset is None
                else handover(source, start, next_split_offset)
            )
        yield pa.RecordBatch.from_pylist(
            [byte_range | {"start": start, "stop": stop}], _RANGE_SCHEMA
        )


def _read_entries(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _iter_archive_entries(
            byte_range["archive"], byte_range["start"], byte_range["stop"]
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _iter_archive_entries(archive: str, start: int, stop: int | None) -> Iterator[dict]:
    with _open_archive(archive) as source:
        for entry in recover_records(source, start):
            if stop is not None and entry.offset >= stop:
                return
            if isinstance(entry, Gap):
                logger.warning(
                    "%s: from byte %d, %d bytes are quarantined: %s", archive, *entry
                )
            yield {"archive": archive, **entry._asdict()}


def _open_archive(archive: str) -> io.BufferedReader:
    return io.BufferedReader(files.open_file(archive), BATCH_BYTES)
