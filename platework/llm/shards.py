"""Read and write token id shards in the Zstandard seekable format, with one frame per document.

    frame, frame, ...   each document's token ids as little-endian integers, compressed independently
    skippable frame     the index: token id width in bytes, document ids, and a checksum of both
    skippable frame     the seek table: compressed size, decompressed size and checksum of each prior frame

Any Zstandard decoder skips the last two frames and outputs the raw stream of token ids.
"""

import struct
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from platework.llm.words import iter_runs

# Magic numbers for the skippable frames and the seek table footer, and the footer's checksum flag.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

# Adjacent frames are coalesced into reads of roughly this size.
READ_BYTES = 2 << 20

_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class DamagedShardError(ValueError):
    """Raised when a shard's seek table, index or one of its frames fails validation."""


class ShardSummary(NamedTuple):
    """A shard's document id range and counts. The bounds are None if no document has an id."""

    first_doc_id: int | None
    last_doc_id: int | None
    n_docs: int
    n_tokens: int


def write_shard(
    output: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    id_type: np.dtype,
    level: int,
) -> ShardSummary:
    """Write ``(doc_id, token_ids)`` pairs, which must be sorted by ascending ``doc_id`` with None first."""
    compressor = zstandard.ZstdCompressor(level)
    entries = bytearray()
    doc_ids = array("q")
    n_tokens = 0
    for doc_id, token_ids in documents:
        frame = compressor.compress(token_ids)
        output.write(frame)
        entries += _ENTRY.pack(len(frame), token_ids.nbytes, _checksum(token_ids))
        n_tokens += len(token_ids)
        if doc_id is not None:
            doc_ids.append(doc_id)
    n_docs = len(entries) // _ENTRY.size

    index = np.append(id_type.itemsize, doc_ids).astype("<i8").tobytes()
    index_frame = _build_skippable_frame(
        INDEX_MAGIC, index + _checksum(index).to_bytes(4, "little")
    )
    entries += _ENTRY.pack(len(index_frame), 0, _checksum(b""))
    footer = _FOOTER.pack(n_docs + 1, HAS_CHECKSUMS, SEEKABLE_MAGIC)
    output.write(
        index_frame + _build_skippable_frame(SEEK_TABLE_MAGIC, entries + footer)
    )
    return ShardSummary(
        min(doc_ids, default=None), max(doc_ids, default=None), n_docs, n_tokens
    )


class Shard:
    """Shard reader that loads the seek table and index up front and reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        compressed_sizes, decompressed_sizes, self._checksums = (
            self._read_seek_table().T
        )
        self._offsets = np.append(0, np.cumsum(compressed_sizes))
        width, self._doc_ids = self._read_index()
        self._id_type = np.dtype(f"<u{width}")
        self._starts = np.append(0, np.cumsum(decompressed_sizes // width))
        self.n_docs = len(decompressed_sizes) - 1
        self._n_unnamed = self.n_docs - len(self._doc_ids)

    def frames_of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the frames that match ``doc_ids``, in ascending order."""
        return np.flatnonzero(np.isin(self._doc_ids, doc_ids)) + self._n_unnamed

    def read(
        self, frames: np.ndarray
    ) -> Iterator[list[tuple[int | None, int, np.ndarray]]]:
        """Yield one list per read, with each frame's document id, token offset in the shard and token ids."""
        decompressor = zstandard.ZstdDecompressor()
        for run in iter_runs(
            frames - np.arange(len(frames)) + self._offsets[frames] // READ_BYTES
        ):
            frame_indices = frames[run].tolist()
            offsets = self._offsets[frame_indices[0] : frame_indices[-1] + 2].tolist()
            buffer = memoryview(
                self._source.read_at(offsets[-1] - offsets[0], offsets[0])
            )
            yield [
                self._document(
                    frame_idx,
                    buffer[start - offsets[0] : end - offsets[0]],
                    decompressor,
                )
                for frame_idx, start, end in zip(frame_indices, offsets, offsets[1:])
            ]

    def _document(
        self,
        frame_idx: int,
        frame: memoryview,
        decompressor: zstandard.ZstdDecompressor,
    ) -> tuple[int | None, int, np.ndarray]:
        try:
            content = decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedShardError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_idx]:
            raise DamagedShardError(f"frame {frame_idx} fails its checksum")
        doc_id = (
            int(self._doc_ids[frame_idx - self._n_unnamed])
            if frame_idx >= self._n_unnamed
            else None
        )
        return (
            doc_id,
            int(self._starts[frame_idx]),
            np.frombuffer(content, self._id_type),
        )

    def _read_seek_table(self) -> np.ndarray:
        end = self._source.size() - _FOOTER.size
        footer = self._source.read_at(_FOOTER.size, max(end, 0)).ljust(_FOOTER.size)
        n_frames, flags, magic = _FOOTER.unpack(footer)
        start = end - n_frames * _ENTRY.size
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC) or not 0 < start < end:
            raise DamagedShardError("the file does not end in a seek table")
        table = (
            np.frombuffer(self._source.read_at(end - start, start), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        if table[:, 0].sum() + _FRAME_HEADER.size != start:
            raise DamagedShardError(
                "the seek table does not add up to the size of the file"
            )
        return table

    def _read_index(self) -> tuple[int, np.ndarray]:
        start, end = self._offsets[-2:].tolist()
        frame = self._source.read_at(end - start, start)
        index = frame[_FRAME_HEADER.size : -4]
        if _checksum(index) != int.from_bytes(frame[-4:], "little"):
            raise DamagedShardError("the index of documents fails its checksum")
        values = np.frombuffer(index, "<i8")
        return int(values[0]), values[1:]


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes | np.ndarray) -> int:
    """Return the low 32 bits of the XXH64 hash, as the seekable format specifies."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
