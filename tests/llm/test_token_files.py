"""Test token file round trips with this library's reader and a standard Zstandard decoder."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from platework.llm import queries
from platework.llm.shards import DamagedShardError, Shard, write_shard
from platework.llm.token_files import (
    fetch_documents,
    read_token_files,
    shard_path,
    write_token_files,
)
from platework.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    as_bytes,
    load_fixture_texts,
    sorted_tuples,
    edge_case_documents,
    reference_token_ids,
    table,
    with_colliding_columns,
)
from tests.support.fixtures import fixture_data_dir

TOKENIZER = "word_bpe_49k.json"
DOCUMENTS = [(None, [1]), (4, list(range(300))), (9, [7, 8, 2]), (9, [2])]


def small_shard():
    output = pa.BufferOutputStream()
    write_shard(
        output,
        [(doc_id, np.array(token_ids, "<u2")) for doc_id, token_ids in DOCUMENTS],
        np.dtype("<u2"),
        3,
    )
    return bytearray(output.getvalue())


def read(content, frame_indices):
    batches = Shard(pa.BufferReader(bytes(content))).read(np.array(frame_indices))
    return [
        (doc_id, token_ids.tolist())
        for batch in batches
        for doc_id, _, token_ids in batch
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens") / "odd [name] 100%")
    write_token_files(
        with_colliding_columns(table(spark, edge_case_documents())),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        2,
    )
    return output_dir


def test_shard_conforms_to_zstd_seekable_format():
    content = small_shard()
    n_frames, flags, magic = struct.unpack("<IBI", content[-9:])
    assert (n_frames, flags, magic) == (len(DOCUMENTS) + 1, 0x80, 0x8F92EAB1)
    entries = list(struct.iter_unpack("<III", content[-9 - 12 * n_frames : -9]))
    offset = 0
    for (compressed_size, decompressed_size, checksum), (_, token_ids) in zip(
        entries, DOCUMENTS
    ):
        frame = zstandard.decompress(content[offset : offset + compressed_size])
        assert frame == np.array(token_ids, "<u2").tobytes()
        assert (decompressed_size, checksum) == (
            len(frame),
            xxhash.xxh64_intdigest(frame) % 2**32,
        )
        offset += compressed_size
    assert struct.unpack_from("<II", content, offset + entries[-1][0]) == (
        0x184D2A5E,
        12 * n_frames + 9,
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(content), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for _, token_ids in DOCUMENTS for token in token_ids
    ]


def test_corrupt_frame_fails_only_reads_that_include_it():
    content = small_shard()
    content[100] ^= 1  # Flip a bit in the second frame to simulate corruption.
    assert read(content, [0, 2, 3]) == [DOCUMENTS[0], *DOCUMENTS[2:]]
    with pytest.raises(DamagedShardError, match="frame 1"):
        read(content, [1])


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(5, None)])
def test_rejects_truncated_shard(kept):
    with pytest.raises(DamagedShardError):
        read(small_shard()[kept], [0])


def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(spark, folder):
    rows = read_token_files(spark, folder).orderBy("start").collect()
    expected = [
        (doc_id, as_bytes([*reference_token_ids(TOKENIZER, text), 2]))
        for doc_id, text in edge_case_documents()
    ]
    assert sorted_tuples((row.doc_id, bytes(row.ids)) for row in rows) == sorted_tuples(
        expected
    )
    non_null_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list(Path(shard_path(folder, 0)).parent.iterdir())) > 1


def test_fetches_only_requested_documents(spark, folder):
    requested_df = table(
        spark, [(7,), (7,), (2,), (6,), (None,), (8,), (2**63 - 1,)], "doc_id long"
    )
    expected = (
        read_token_files(spark, folder)
        .filter(f"doc_id IN (2, 6, 7, {2**63 - 1})")
        .collect()
    )
    assert sorted_tuples(
        fetch_documents(requested_df, folder).collect()
    ) == sorted_tuples(expected)
    assert len(expected) == 6


def test_rejects_directory_with_existing_output(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, []), folder, resolve_tokenizer_path(TOKENIZER), 2
        )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert fetch_documents(table(spark, [(1, "")]), str(tmp_path)).collect() == []


def test_query_round_trips_all_documents(spark):
    expected, start = [], 0
    for doc_id, text in sorted(load_fixture_texts().items()):
        token_ids = [*reference_token_ids(TOKENIZER, text), 2]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(as_bytes(token_ids)))
        )
        start += len(token_ids)
    assert (
        sorted(
            queries.token_file_documents(spark, fixture_data_dir("sf0.001")).collect()
        )
        == expected
    )
