"""Helpers for running this package's Python code in Spark tasks on size-bounded batches of text."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from platework import storage
from platework.scratch import application_scratch_path

type Batches = Iterator[pa.RecordBatch]

# Spark defaults to 64 MB Arrow batches, and both the JVM and Python keep several copies off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

# Bytes of text expanded into arrays at a time. The arrays use about 30 times as much memory.
SLICE_BYTES = 1 << 18


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def decode_texts(values: pa.Array) -> list[str]:
    """Decode the values of a ``utf8`` column, replacing invalid UTF-8 with U+FFFD."""
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


def map_texts(
    func: Callable[[list[str]], Sequence], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to a text column in batches from ``iter_slices``, treating null as empty."""

    def apply(values: pa.Array) -> pa.Array:
        results = [
            pa.array(func(decode_texts(values[part])), return_type)
            for part in iter_slices(values)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return map_arrays(apply, return_type, utf8(text))


def map_arrays(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, values: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, shipping this package to the executors first."""
    _prepare_workers(SparkSession.active())
    return F.arrow_udf(func, from_arrow_type(return_type))(values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size and ship this package to the executors.

    Spark only supports setting the batch size session-wide, so a value set by the caller is preserved.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    """Make the library importable in Python workers, even where it is not installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("platework"), "platework"
        ):
            archive.writestr(name, source)
    spark = SparkSession.active()
    location = application_scratch_path(spark, "library") + ".zip"
    storage.write_bytes(spark, location, buffer.getvalue())
    context.addPyFile(storage.uri(spark, location))


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
