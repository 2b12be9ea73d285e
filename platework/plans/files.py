"""Queries on the raw files in a single table, either ``annotation_files`` or ``image_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.functions import images
from platework.functions.boxes import ASSUMED_SOURCE_SIZE
from platework.operators import annotations, photographs
from platework.operators.outputs import parse_output_labels
from platework.schemas import BOX_SCHEMA
from platework.sources.collection import ANNOTATION_TABLE, IMAGE_TABLE, load_files


def read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each annotation's top-level fields into typed columns; ``parsable`` is false if malformed."""
    return _load_annotations(spark, data_dir).select(
        "path",
        "parsable",
        "sample_id",
        "background",
        F.array_join("classes", ",").alias("classes"),
        "colonies_number",
        F.array_size("labels").alias("n_boxes"),
    )


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each annotation and report any failure reason, without reading images."""
    return annotations.validate(_load_annotations(spark, data_dir)).select(
        "path", "verdict", "box_pos"
    )


def rewrite_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each valid annotation's boxes by half and list the keys and boxes in the rewritten JSON."""
    valid_df, _ = annotations.split_valid(_load_annotations(spark, data_dir))
    box_strings = F.transform(
        parse_output_labels(F.col("document")),
        lambda box: F.concat_ws(":", *(box[name] for name in BOX_SCHEMA.names)),
    )
    return annotations.rescale_annotations(valid_df, ASSUMED_SOURCE_SIZE).withColumns(
        {
            "top_keys": F.array_join(F.sort_array(F.json_object_keys("document")), ","),
            "boxes": F.array_join(box_strings, ";"),
        }
    )


def output_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned output files for each valid annotation."""
    valid_df, _ = annotations.split_valid(_load_annotations(spark, data_dir))
    return annotations.output_keys(valid_df)


def map_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each image's compression settings with a Python UDF that captures exceptions per row.

    Use this pattern for custom checks that Spark's built-in functions cannot express.
    """
    return photographs.describe_compression(load_files(spark, data_dir, IMAGE_TABLE))


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's size and brightness, or an error if it is unreadable."""
    return photographs.describe_images(load_files(spark, data_dir, IMAGE_TABLE))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each readable image and return the new JPEG's size and mean grey level per quadrant."""
    resized_df = photographs.resize(load_files(spark, data_dir, IMAGE_TABLE))
    quadrant_means = (
        images.mean_grey(F.col("measures"), cell).alias(f"grey_{quadrant}")
        for cell, quadrant in enumerate(["tl", "tr", "bl", "br"])
    )
    return resized_df.withColumn(
        "measures", images.compute_image_stats(F.col("content"), grid=2)
    ).select(
        "path",
        "measures.width",
        "measures.height",
        "measures.channels",
        F.length("content").cast("bigint").alias("n_bytes"),
        *quadrant_means,
    )


def _load_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.read_annotations(load_files(spark, data_dir, ANNOTATION_TABLE))
