"""File system helpers for any path or Hadoop URI that the session can access."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders created by this process. Only these may be deleted.
_created_folders: set[str] = set()


def hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def qualify(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, unescaped path, including its scheme."""
    return _resolve(spark, location)[1].toString()


def uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified, escaped URI."""
    return _resolve(spark, location)[1].toUri().toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat ``location`` as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.isDirectory(path)


def list_names_descending(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the entry names in ``location`` in descending order, or its own name if it is a file."""
    file_system, path = _resolve(spark, location)
    pattern = (
        escape_glob(location)
        if file_system.isFile(path)
        else f"{escape_glob(location)}/*"
    )
    for entry in reversed(file_system.globStatus(_resolve(spark, pattern)[1]) or []):
        yield entry.getPath().getName()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    output = file_system.create(path, False)
    try:
        output.write(content)
    finally:
        output.close()


def temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent``. Only the new folder is deleted on JVM exit."""
    file_system, path = _resolve(spark, f"{parent}/platework-{uuid.uuid4().hex}")
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if ``location`` does not exist. Only newly created folders are tracked for cleanup."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path) and file_system.mkdirs(path):
        _created_folders.add(path.toString())


def remove_if_created(spark: SparkSession, location: str) -> None:
    """Delete a folder only if ``make_folder`` created it in this process."""
    file_system, path = _resolve(spark, location)
    if path.toString() in _created_folders:
        file_system.delete(path, True)
        _created_folders.remove(path.toString())


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(hadoop_conf(spark))
    return file_system, file_system.makeQualified(path)
