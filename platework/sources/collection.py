"""Sample collections: annotation files, each paired with a ``.jpg`` image at the same base path.

Images make up nearly all of the data volume, so the two storage layouts differ in how images reach
the decoding task: fetched by path from a folder, or joined from a table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from platework import storage
from platework.errors import NothingToProcessError
from platework.functions import paths
from platework.schemas import BOX_SCHEMA, STORE_OBJECT_SCHEMA
from platework.sources import folders
from platework.sources.tables import CATALOG_PREFIX, load_table, table_path

ANNOTATION_TABLE = "annotation_files"
IMAGE_TABLE = "image_files"

# Limits the work lost on task failure to a minute or two of decoding full-size images.
SAMPLES_PER_TASK = 500

# Approximate number of crops or annotations that can be read in the time it takes to process one image.
SMALL_FILES_PER_SAMPLE = 20

# Broadcast thresholds: the size in bytes of the validated samples, or the number of path hashes.
BROADCAST_BYTES = 128 * 2**20
MAX_BROADCAST_PATHS = 4_000_000


@dataclass(frozen=True)
class ImageFolder:
    """Images stored as files under ``root``. They are fetched by path and never shuffled."""

    root: str

    def only(self, predicate: Callable[[Column], Column]) -> Self:
        """Return ``self`` unfiltered, since images are only read when a sample references them."""
        return self

    def attach(self, samples_df: DataFrame) -> DataFrame:
        """Add an ``image`` column read from each sample's ``image_path``, null if the file is missing."""
        return self.fetch(repartition_files(samples_df, "path"))

    def attach_in_tasks(self, samples_df: DataFrame, num_partitions: int) -> DataFrame:
        """Attach images as in ``attach``, using the integer ``task`` column as the partition ID."""
        return self.fetch(samples_df.repartitionById(num_partitions, "task"))

    def fetch(self, samples_df: DataFrame) -> DataFrame:
        """Fetch each sample's ``image`` without repartitioning, recording read errors in ``image_refusal``."""
        fetched_df = samples_df.withColumn(
            "image", folders.fetch_file(self.root, F.col("image_path"))
        )
        return fetched_df.withColumns(
            {"image": F.col("image.content"), "image_refusal": F.col("image.refusal")}
        )


@dataclass(frozen=True)
class ImageTable:
    """Images stored in a table with a unique ``path`` column and a ``content`` column."""

    files: DataFrame

    def only(self, predicate: Callable[[Column], Column]) -> Self:
        """Filter images at scan time to those whose annotation path satisfies ``predicate``."""
        return replace(
            self,
            files=self.files.filter(predicate(paths.annotation_path(F.col("path")))),
        )

    def attach(self, samples_df: DataFrame) -> DataFrame:
        """Add an ``image`` column by joining on ``image_path``, null if the image is missing.

        Uses a broadcast join to avoid shuffling images if the scan has a split for every core, no split
        exceeds ``SAMPLES_PER_TASK`` images, and the samples' estimated size is within ``BROADCAST_BYTES``.
        Otherwise uses a shuffle hash join with the samples as the build side, which shuffles images once
        without sorting. A table bucketed by ``path`` avoids that shuffle at any size.
        """
        images_df, stats = self._within_reach(samples_df)
        if (stats.n_bytes or 0) <= BROADCAST_BYTES and _has_enough_splits(
            images_df, SAMPLES_PER_TASK
        ):
            # A struct of arrays is half the size of an array of structs.
            struct_of_arrays = F.struct(
                *(F.col("labels")[name].alias(name) for name in BOX_SCHEMA.names)
            )
            array_of_structs = F.arrays_zip(
                *(F.col("labels")[name].alias(name) for name in BOX_SCHEMA.names)
            )
            matched_df = images_df.join(
                F.broadcast(samples_df.withColumn("labels", struct_of_arrays)),
                "image_path",
            )
            unmatched_df = samples_df.join(images_df, "image_path", "left_anti")
            return matched_df.withColumn("labels", array_of_structs).unionByName(
                unmatched_df, allowMissingColumns=True
            )
        partitioned_df = samples_df.repartition(
            _target_partition_count(samples_df, stats.n_samples), "image_path"
        )
        return partitioned_df.hint("shuffle_hash").join(images_df, "image_path", "left")

    def attach_in_tasks(self, samples_df: DataFrame, num_partitions: int) -> DataFrame:
        """Attach images as in ``attach``, using the integer ``task`` column as the partition ID.

        For up to ``MAX_BROADCAST_PATHS`` samples, the lookup from path hash to task is broadcast, so
        referenced images are shuffled once and the rest are dropped before the shuffle.
        """
        images_df, stats = self._within_reach(samples_df)
        path_hash = F.xxhash64("image_path").alias("route")
        task_lookup_df = samples_df.filter(F.col("image_path").isNotNull()).select(
            path_hash, "task"
        )
        task_lookup_df = (
            F.broadcast(task_lookup_df)
            if stats.n_samples <= MAX_BROADCAST_PATHS
            else task_lookup_df
        )
        routed_df = (
            images_df.select("*", path_hash).join(task_lookup_df, "route").drop("route")
        )
        union_df = samples_df.unionByName(
            routed_df, allowMissingColumns=True
        ).repartitionById(num_partitions, "task")
        image = F.first("image", ignorenulls=True).over(
            Window.partitionBy("task", "image_path")
        )
        return union_df.withColumn("image", image).filter(F.col("path").isNotNull())

    def _within_reach(self, samples_df: DataFrame) -> tuple[DataFrame, Row]:
        """Return the images in the samples' path range (to enable data skipping) and the sample statistics."""
        string_bytes = F.octet_length(
            F.concat_ws("", "path", "image_path", "other_keys", "labels.class")
        )
        stats = samples_df.agg(
            F.count("*").alias("n_samples"),
            F.sum(string_bytes + 32 * F.zeroifnull(F.array_size("labels")) + 300).alias(
                "n_bytes"
            ),
            F.min("image_path").alias("first"),
            F.max("image_path").alias("last"),
        ).first()
        in_range_df = self.files.filter(
            F.col("path").between(stats.first or "", stats.last or "")
        )
        return (
            in_range_df.select(
                F.col("path").alias("image_path"), F.col("content").alias("image")
            ),
            stats,
        )


@dataclass(frozen=True)
class Collection:
    """Annotation files as rows of ``path`` and ``content``, together with their image source."""

    annotation_files: DataFrame
    images: ImageFolder | ImageTable

    def non_empty(self) -> Self:
        """The collection itself. Raises ``NothingToProcessError`` if it has no annotation."""
        if self.annotation_files.isEmpty():
            raise NothingToProcessError(
                "no annotation was found; check the location and prefix"
            )
        return self


def from_tables(spark: SparkSession, data_dir: str, prefix: str = "") -> Collection:
    """Load the samples under ``prefix`` from the ``annotation_files`` and ``image_files`` tables."""
    path = F.col("path")
    annotations_df = load_files(spark, data_dir, ANNOTATION_TABLE).filter(
        paths.is_annotation(path, prefix)
    )
    images_df = load_table(spark, data_dir, IMAGE_TABLE).filter(
        paths.is_image(path, prefix)
    )
    return Collection(annotations_df, ImageTable(images_df))


def from_folder(
    spark: SparkSession, root: str, prefix: str = "", hidden: bool = True
) -> Collection:
    """Load the samples under ``prefix`` from a folder or bucket, including hidden paths if ``hidden`` is true."""
    objects_df = folders.list_objects(spark, root, prefix)
    return from_inventory(
        (
            objects_df
            if hidden
            else objects_df.filter(~paths.is_hidden(F.col("object_key")))
        ),
        root,
    )


def from_inventory(objects_df: DataFrame, root: str, prefix: str = "") -> Collection:
    """Load the samples under ``prefix`` listed in the ``object_key`` column of a bucket inventory.

    An annotation that cannot be fetched has an error in ``refusal`` instead of its content.
    """
    key = F.col("object_key")
    paths_df = repartition_files(
        objects_df.filter(paths.is_annotation(key, prefix)).select(key.alias("path")),
        "path",
    )
    files_df = paths_df.withColumn(
        "file", folders.fetch_file(root, F.col("path"))
    ).select("path", "file.*")
    return Collection(files_df, ImageFolder(root))


def open_collection(spark: SparkSession, location: str, prefix: str = "") -> Collection:
    """Load the samples at ``location`` from its annotation and image tables, falling back to raw files."""
    loader = from_tables if _has_tables(spark, location) else from_folder
    return loader(spark, location, prefix)


def open_with_listing(
    spark: SparkSession, location: str, prefix: str = ""
) -> tuple[Collection, DataFrame]:
    """Load a collection and its file inventory. Tables must have ``length`` and ``modified_at`` columns."""
    if not _has_tables(spark, location):
        objects_df = folders.list_objects(spark, location, prefix)
        return from_inventory(objects_df, location), objects_df
    annotations_df, images_df = (
        load_table(spark, location, name).select("path", "length", "modified_at")
        for name in (ANNOTATION_TABLE, IMAGE_TABLE)
    )
    return from_tables(spark, location, prefix), annotations_df.union(images_df).toDF(
        *STORE_OBJECT_SCHEMA.names
    )


def load_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``path`` and ``content`` from a table of files, with enough partitions to use every core.

    Decoding costs far more than reading, so a table with too few or oversized splits is repartitioned first.
    """
    files_df = load_table(spark, data_dir, name).select("path", "content")
    files_per_sample = SMALL_FILES_PER_SAMPLE if name == ANNOTATION_TABLE else 1
    if _has_enough_splits(files_df, SAMPLES_PER_TASK * files_per_sample):
        return files_df
    return repartition_files(files_df, "path", files_per_sample)


def repartition_files(
    files_df: DataFrame, key: str, files_per_sample: int = 1
) -> DataFrame:
    """Repartition on ``key`` based on file count, since sizing by row bytes would yield far too few tasks.

    ``files_per_sample`` is the number of files that take about as much work to process as one image.
    """
    return files_df.repartition(
        _target_partition_count(
            files_df, math.ceil(files_df.count() / files_per_sample)
        ),
        key,
    )


def _target_partition_count(df: DataFrame, n_files: int) -> int:
    return max(_default_parallelism(df) * 2, math.ceil(n_files / SAMPLES_PER_TASK))


def _has_tables(spark: SparkSession, location: str) -> bool:
    return location.startswith(CATALOG_PREFIX) or storage.exists(
        spark, table_path(location, ANNOTATION_TABLE)
    )


def _has_enough_splits(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at least one input split per core and none with more than ``max_rows`` rows.

    Spark sizes splits by bytes on disk, a poor proxy for processing cost: thousands of well-compressed
    images can fit in one split. Counting rows does not read the file content.
    """
    counts_df = df.select(F.lit(1)).groupBy(F.spark_partition_id()).count()
    return (
        df.rdd.getNumPartitions() >= _default_parallelism(df)
        and counts_df.filter(F.col("count") > max_rows).isEmpty()
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
