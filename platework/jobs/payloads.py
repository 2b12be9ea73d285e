"""Produce results as table rows instead of files. Output keys are not used, so duplicate names are kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.functions import paths
from platework.functions.images import CROP_QUALITY
from platework.operators.samples import (
    OK,
    OutputConfig,
    crop_rows,
    validate_samples,
    render_samples,
)
from platework.scratch import materialize
from platework.sources.collection import Collection
from platework.sources.tables import save_table


def encode_payloads(
    collection: Collection, recipe: OutputConfig = OutputConfig()
) -> DataFrame:
    """Return one row of encoded outputs per annotation, leaving storage to the caller.

    Each row has ``path``, ``filename``, ``ok`` and either ``error`` or the new ``document``, the
    ``resized`` JPEG and the JPEG ``crops`` in box order. ``OutputConfig(crops=False)`` skips cropping.
    """
    return _render_collection(collection, recipe).select(
        "path",
        F.col("stem").alias("filename"),
        (F.col("status") == OK).alias("ok"),
        "document",
        "resized",
        "crops",
        "error",
    )


def extract_crops(collection: Collection, quality: int = CROP_QUALITY) -> DataFrame:
    """Return one row per box of each valid annotation with a readable image, in the ``crop_rows`` schema."""
    return crop_rows(
        _render_collection(
            collection, OutputConfig(segmentation=False, crop_quality=quality)
        )
    )


def save_crop_table(
    collection: Collection, location: str, quality: int = CROP_QUALITY
) -> DataFrame:
    """Overwrite the table at ``location`` with all crops, partitioned by class, and return it.

    Prefer this format for training at scale: it has a few large files, whereas the classification dataset
    has one per colony. Each task writes its own crops, so a frequent class causes no skew. The
    partition column is ``class_folder``, since not every ``class`` value is a safe folder name.
    """
    crops_df = extract_crops(collection, quality).withColumn(
        "class_folder", paths.sanitize_name(F.col("class"))
    )
    return save_table(crops_df, location, partition_by=["class_folder"])


def _render_collection(collection: Collection, recipe: OutputConfig) -> DataFrame:
    samples_df = materialize(
        validate_samples(collection.annotation_files, recipe), "samples"
    )
    return render_samples(collection.images.attach(samples_df), recipe)
