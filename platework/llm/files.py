"""Streaming writes and range reads inside tasks, on a mounted path or any filesystem PyArrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from platework import storage

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def require_empty_folder(spark: SparkSession, location: str) -> str:
    """Return the fully qualified ``location``, or raise ``FileExistsError`` if it is not empty."""
    if any(storage.list_names_descending(spark, location)):
        raise FileExistsError(f"{location} is not empty")
    return storage.qualify(spark, location)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``location`` on success, so task retries are safe."""
    file_system, path = _resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    output = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with output:
            yield output
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = location.partition(":/")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{_SCHEME_ALIASES.get(scheme, scheme)}:/{rest}")
