"""File store jobs: save an inventory, upload a folder, and pack samples into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.functions import paths
from platework.scratch import materialize, temporary_scratch
from platework.sources import folders
from platework.sources.collection import ImageFolder, from_folder, repartition_files
from platework.sources.tables import save_table


def save_inventory(
    spark: SparkSession, root: str, location: str, prefix: str = ""
) -> DataFrame:
    """Overwrite the table at ``location`` with the complete listing of ``root``, and return it."""
    with temporary_scratch(spark):
        return save_table(folders.list_objects(spark, root, prefix), location)


def upload_folder(spark: SparkSession, source: str, store: str, prefix: str) -> int:
    """Copy files from ``source`` to ``prefix`` plus their relative path in ``store``; return the number copied.

    A file is skipped if the store has a newer copy of the same size, so a repeated or resumed run
    copies only missing, incomplete or changed files. Nothing is deleted.
    """
    storage.make_folder(spark, store)
    with temporary_scratch(spark):
        relative_key = paths.strip_prefix(F.col("object_key"), prefix)
        existing_df = (
            folders.list_objects(spark, store, prefix)
            .withColumn("object_key", relative_key)
            .alias("copy")
        )
        is_current = F.expr(
            "file.object_key = copy.object_key AND file.size_bytes = copy.size_bytes"
            " AND file.modified_at < copy.modified_at"
        )
        pending_df = (
            folders.list_objects(spark, source)
            .alias("file")
            .join(existing_df, is_current, "left_anti")
        )
        return folders.copy_files(
            repartition_files(materialize(pending_df, "uploads"), "object_key"),
            source,
            store,
            prefix,
        )


def pack_samples(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with one row per annotation under ``root``, and return it.

    Each row has the annotation's ``path`` and ``content`` and its ``image`` (null if missing).
    Both files are stored as is, without validation. If a read fails, the error goes in ``refusal`` or
    ``image_refusal`` instead. This table is the only input that ``datasets.prepare_sample_table`` needs.
    """
    with temporary_scratch(spark):
        annotations_df = from_folder(spark, root).annotation_files
        samples_df = annotations_df.withColumn(
            "image_path", paths.sidecar_path(F.col("path"))
        )
        return save_table(
            ImageFolder(root).fetch(samples_df).drop("image_path"), location
        )
