"""Fault-tolerant reader that recovers the valid records from a corrupt WARC file.

Each record's gzip member, version line, header fields, length, terminator and digest are validated. When
validation fails, the reader resynchronizes at the next gzip member or version line that starts a valid
record. The skipped bytes are reported as a gap.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_VERSION_PREFIX = b"WARC/"
_VERSION_LINE = re.compile(_VERSION_PREFIX + rb"\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n")
_LONGEST_START = len(b"WARC/0.18\r\n")
_INFLATE_BYTES = 1 << 13
_READ_BYTES = 1 << 16


class Record(NamedTuple):
    """A valid record with lowercase field names. If compressed, its offset is that of its gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error raised in it."""

    offset: int
    length: int
    fault: str


class _InvalidRecordError(Exception):
    """Raised when the bytes being parsed are not a valid record."""


def recover_records(source: BinaryIO, start: int = 0) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file, plain or compressed, in order from offset ``start``.

    If the file is uncompressed or has one gzip member per record, they cover every byte exactly once. For a
    corrupt multi-record member, records before the corruption are yielded and the whole member is a gap.
    """
    size = source.seek(0, io.SEEK_END)
    offset, gap = start, None
    while offset < size:
        try:
            for record in _read_records_at(source, offset):
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                    gap = None
                yield record
            offset = source.tell()
        except (_InvalidRecordError, zlib.error) as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_candidate(source, offset + 1, size)
    if gap:
        yield gap._replace(length=size - gap.offset)


def find_record(source: BinaryIO, start: int, stop: int) -> int | None:
    """Find the offset of the first valid record in ``start:stop``, even inside another record's payload."""
    offset = _find_next_candidate(source, start, stop)
    while offset < stop:
        try:
            return next(_read_records_at(source, offset)).offset
        except (_InvalidRecordError, zlib.error):
            offset = _find_next_candidate(source, offset + 1, stop)
    return None


def handover(source: BinaryIO, start: int, split_end: int) -> int:
    """Read from ``start`` and return the first record offset at or after ``split_end``, or the file size."""
    if start >= split_end:
        return start
    size = source.seek(0, io.SEEK_END)
    offsets = (
        entry.offset
        for entry in recover_records(source, start)
        if isinstance(entry, Record)
    )
    return next((offset for offset in offsets if offset >= split_end), size)


def _read_records_at(source: BinaryIO, offset: int) -> Iterator[Record]:
    """Yield the uncompressed record at ``offset``, or every record in the gzip member that starts there."""
    source.seek(offset)
    is_gzip = source.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    source.seek(offset)
    stream = io.BufferedReader(_GzipMemberReader(source)) if is_gzip else source
    has_more = True
    while has_more:
        fields, payload = _read_record(stream)
        has_more = is_gzip and _has_more_data(stream)
        yield Record(offset, source.tell() - offset, fields, payload)


def _has_more_data(member: io.BufferedReader) -> bool:
    """Return whether bytes remain. Unless they start a record, drain the member to verify its checksum."""
    lookahead = member.peek(1)[: len(_VERSION_PREFIX)]
    if not _VERSION_PREFIX.startswith(lookahead):
        while member.read(_READ_BYTES):
            pass
    return bool(lookahead)


def _find_next_candidate(source: BinaryIO, start: int, stop: int) -> int:
    """Return the offset of the first gzip magic or version line in ``start:stop``, or ``stop`` if none."""
    for offset in range(start, stop, _READ_BYTES):
        source.seek(offset)
        if match := _RECORD_START.search(source.read(_READ_BYTES + _LONGEST_START)):
            return min(offset + match.start(), stop)
    return stop


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not _VERSION_LINE.fullmatch(stream.readline(_LONGEST_START)):
        raise _InvalidRecordError("no version line")
    fields = _read_fields(stream)
    block = _read_block(stream, int(fields["content-length"]))
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return fields, payload


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := _read_line(stream)) != b"\r\n":
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            # A truncated header runs into the next record's header, which repeats the required fields.
            if name in fields and name in REQUIRED_FIELDS:
                raise _InvalidRecordError(f"the field {name} is repeated")
            fields[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            raise _InvalidRecordError("a header line is malformed")
    if missing := [name for name in REQUIRED_FIELDS if name not in fields]:
        raise _InvalidRecordError(f"the field {missing[0]} is missing")
    if not re.fullmatch("[0-9]{1,15}", fields["content-length"]):
        raise _InvalidRecordError("the content length is not a number")
    return fields


def _read_line(stream: BinaryIO) -> bytes:
    """Read a header line of any length, failing early on zero-filled regions to avoid exhausting memory."""
    chunks = [stream.readline(_READ_BYTES)]
    while chunks[-1] and not chunks[-1].endswith(b"\n"):
        if b"\0" in chunks[-1]:
            raise _InvalidRecordError("a header line is malformed")
        chunks.append(stream.readline(_READ_BYTES))
    return b"".join(chunks)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a content block in chunks. Nothing is preallocated, since ``length`` itself may be corrupt."""
    if stream.seekable() and not _has_record_terminator(stream, length):
        raise _InvalidRecordError("the record does not end where its length says")
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _InvalidRecordError("the record does not end where its length says")
    return b"".join(chunks)


def _has_record_terminator(source: BinaryIO, length: int) -> bool:
    start = source.tell()
    if length <= _READ_BYTES:
        return True
    source.seek(min(start + length, source.seek(0, io.SEEK_END)))
    terminator = source.read(len(BLANK_LINE))
    source.seek(start)
    return terminator == BLANK_LINE


def _check_digest(labelled_digest: str, content: bytes) -> None:
    """Verify ``content`` against a hex or Base32 digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _InvalidRecordError("the content does not match its digest")


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current position, leaving ``source`` just past its end."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _INFLATE_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or data):
                raise _InvalidRecordError("the gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
