"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing ``temporary_scratch`` block, or else to the application."""
    scoped_dir = _scoped_scratch_dir.get()
    return (
        _unique_path(scoped_dir, prefix)
        if scoped_dir
        else application_scratch_path(spark, prefix)
    )


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused location below ``spark.checkpoint.dir`` that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    return _unique_path(
        _application_scratch_dir(sc, checkpoint_dir or _default_scratch_dir(spark)),
        prefix,
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, freezes non-deterministic values and gives the optimizer
    accurate size statistics.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, prefix))


def materialize_with_count(
    df: DataFrame, prefix: str, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(F.lit(condition)).alias("n_rows")), prefix
    )
    return materialized_df, observation.get["n_rows"]


@contextmanager
def temporary_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Scope scratch storage to the ``with`` block and delete it on exit.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    results_dir = scratch_path(spark, "results")
    scoped_dir = application_scratch_path(spark, "work")
    storage.make_folder(spark, scoped_dir)
    token = _scoped_scratch_dir.set(scoped_dir)
    try:
        yield lambda df, prefix: _write_and_reload(
            df, _unique_path(results_dir, prefix)
        )
    finally:
        _scoped_scratch_dir.reset(token)
        storage.remove_if_created(spark, scoped_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(path))


def _unique_path(base_dir: str, prefix: str) -> str:
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex}"


def _default_scratch_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _application_scratch_dir(sc: SparkContext, base_dir: str) -> str:
    return storage.temporary_folder(SparkSession.active(), base_dir)
