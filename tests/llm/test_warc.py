"""Test WARC round trips and recovery from corrupt archives, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from platework.llm import queries
from platework.llm.salvage import Gap, Record, recover_records
from platework.llm.warc import (
    find_archives,
    index_pages,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from tests.llm.corpus import sorted_tuples, random_text, table, with_colliding_columns
from tests.support.compare import assert_equals_sql, read_rows, write_tree
from tests.support.fixtures import fixture_data_dir

PAGE_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [random_text(seed, 30).encode() for seed in range(6)]
FILLER_BYTES = [b"", b"x", b"\x1f\x8b\x08", b"WARC/1.1\r\n"]


def record(payload, length=None):
    """Build a WARC record in the style of third-party writers, with a folded header and a Base32 SHA-1 digest."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"Note: one\r\n two\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"Content-Length: {length or len(payload)}\r\n"
    )
    return header.encode() + b"\r\n" + payload + b"\r\n\r\n"


def recover_entries(content):
    """Recover a file's entries and assert that they cover every byte exactly once."""
    entries = list(recover_records(io.BytesIO(content)))
    assert [*(entry.offset for entry in entries), len(content)] == [
        0,
        *accumulate(e.length for e in entries),
    ]
    return entries


def payloads(entries):
    return [entry.payload for entry in entries if isinstance(entry, Record)]


def reference_index(pages):
    index = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        ]
        is_revisit = (
            len(payload) >= 100 and page_id is not None and page_id > min(matching_ids)
        )
        type_and_original_id = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        index.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original_id,
            )
        )
    return sorted_tuples(index)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2200), st.integers(0, 400), st.sampled_from(FILLER_BYTES))
@example(1550, 0, b"x")
def test_recovers_all_intact_records(pack, start, length, filler):
    records = [pack(record(payload)) for payload in PAYLOADS]
    content = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    recovered = payloads(
        recover_entries(content[:start] + filler + content[start + length :])
    )
    intact = [
        payload
        for payload, record_bytes, end in zip(PAYLOADS, records, end_offsets)
        if end <= start or end - len(record_bytes) >= start + length
    ]
    assert set(intact) <= set(recovered) and recovered == [
        payload for payload in PAYLOADS if payload in recovered
    ]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (record(b"abc").replace(b"abc", b"abd"), "digest"),
        (record(b"abc", length=2), "length"),
        (record(b"abc", length=10**14), "length"),
        (record(b"abc").replace(b"WARC-Date", b"WARC-Fate"), "warc-date is missing"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"no record"), "no version line"),
        (bytes(200_000), "no version line"),
        (record(b"abc")[:30] + bytes(200_000), "malformed"),
    ],
    ids=[
        "digest",
        "short",
        "huge",
        "field",
        "member",
        "content",
        "zeros",
        "zeroed header",
    ],
)
def test_validation_failure_quarantines_only_corrupt_bytes(damaged, fault):
    before = record(b"before")
    after = gzip.compress(record(b"after"))
    first, gap, last = recover_entries(before + damaged + after)
    assert (first.payload, first.fields["note"], last.payload) == (
        b"before",
        "one two",
        b"after",
    )
    assert (gap.offset, gap.length) == (
        len(before),
        len(damaged),
    ) and fault in gap.fault


def test_record_nested_in_valid_payload_is_not_parsed_separately():
    assert payloads(recover_entries(record(record(b"inner")))) == [record(b"inner")]


def test_single_member_gzip_is_read_up_to_truncation():
    expected = [random_text(seed, 2000).encode() for seed in range(8)]
    compressed = gzip.compress(b"".join(map(record, expected)))
    assert payloads(recover_records(io.BytesIO(compressed))) == expected
    *records, gap = recover_records(io.BytesIO(compressed[:-100]))
    assert payloads(records) == expected[:-1] and gap == Gap(
        0, len(compressed) - 100, "the gzip member is cut off"
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path, compress):
    duplicate_html = "ü" * 50
    pages = [
        *[
            (9, "http://a.example/ä b", duplicate_html),
            (3, None, duplicate_html),
            (3, None, duplicate_html),
            (None, "", duplicate_html),
        ],
        *[
            (4, "http://a.example/\r\nWARC-Type: revisit", "x" * 99),
            (5, "http://a.example/5", "x" * 99),
        ],
        *[
            (6, "u" * 100_000, None),
            (7, None, ""),
            (8, None, record(b"inner").decode() + random_text(8, 60_000)),
        ],
    ]
    write_archives(
        with_colliding_columns(table(spark, pages, PAGE_SCHEMA)),
        str(tmp_path),
        compress=compress,
    )
    entries_df = read_archives(find_archives(spark, str(tmp_path)))
    assert sorted_tuples(
        row[:5] for row in index_pages(entries_df).collect()
    ) == reference_index(pages)
    urls = {row.page_id: row.url for row in entries_df.collect()}
    assert (urls[9], urls[3]) == ("http://a.example/%C3%A4%20b", "about:blank")


def test_corrupt_record_is_skipped_and_its_byte_range_quarantined(spark, tmp_path):
    pages = [
        (page_id, "http://a.example", random_text(page_id % 4)) for page_id in range(5)
    ]
    archives_df = write_archives(
        table(spark, pages, PAGE_SCHEMA).coalesce(1), str(tmp_path)
    )
    [path] = Path(tmp_path).iterdir()
    content = path.read_bytes()
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == 5
    path.write_bytes(content[:200] + bytes(20) + content[220:])

    entries_df = read_archives(archives_df)
    assert [gap[1:3] for gap in get_quarantined_gaps(entries_df).collect()] == [
        (0, recover_entries(content)[0].length)
    ]
    sizes = {
        row.page_id: row.payload_bytes for row in index_pages(entries_df).collect()
    }
    assert sizes == {
        **{page_id: len(random_text(page_id).encode()) for page_id in (1, 2, 3)},
        4: None,
    }


def test_archives_split_across_tasks_match_sequential_read(spark, tmp_path):
    records = list(map(record, PAYLOADS))
    uncompressed = b"".join(records)
    gzip_members = b"".join(map(gzip.compress, records))
    contents = {
        "nested.warc": records[0] + record(uncompressed) + uncompressed,
        "damaged.warc.gz": bytes(900)
        + gzip_members[:1000]
        + bytes(1500)
        + gzip_members
        + gzip_members[:50],
        "single.warc.gz": gzip.compress(
            uncompressed + record(random_text(9, 600).encode())
        ),
        "small.warc": records[0],
        "empty.warc": b"",
    }
    entries_df = read_archives(
        find_archives(spark, write_tree(tmp_path, contents)), split_bytes=800
    )
    rows = entries_df.selectExpr("*", "spark_partition_id() AS task").collect()
    for name, content in contents.items():
        archive_rows = [row for row in rows if row.archive.endswith(name)]
        actual = [
            (row.offset, row.length, row.fault or bytes(row.payload))
            for row in archive_rows
        ]
        expected = [
            (*entry[:2], entry[-1]) for entry in recover_records(io.BytesIO(content))
        ]
        assert sorted_tuples(actual) == sorted_tuples(expected)
    assert len({row.task for row in rows if row.archive.endswith("nested.warc")}) > 2


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        index_pages(read_archives(archives_df)).collect()
        == []
        == list(tmp_path.iterdir())
        == recover_entries(b"")
    )


def test_query_round_trips_all_pages(spark):
    pages = [
        tuple(row.values()) for row in read_rows(fixture_data_dir("sf0.001"), "pages")
    ]
    rows = queries.archived_pages(spark, fixture_data_dir("sf0.001")).collect()
    assert sorted_tuples(rows) == reference_index(pages)


def test_query_matches_reference_sql(spark):
    data_dir = fixture_data_dir("sf0.01")
    assert_equals_sql(
        queries.archived_pages(spark, data_dir), queries.ARCHIVED_PAGES_SQL, data_dir
    )
