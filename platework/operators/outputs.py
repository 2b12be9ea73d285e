"""Read a run's output files back from storage to inspect and validate them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.functions import boxes, images, paths
from platework.functions.boxes import TARGET_SIZE, Size
from platework.sources.collection import SMALL_FILES_PER_SAMPLE, repartition_files
from platework.sources.folders import list_objects, read_file

# Box geometry uses bigint because upscaled values can overflow 32 bits.
_OUTPUT_ANNOTATION_SCHEMA = (
    "labels array<struct<id: int, class: string, "
    "x: bigint, y: bigint, width: bigint, height: bigint>>"
)


def describe_folder(spark: SparkSession, output_root: str) -> DataFrame:
    """Run ``describe_files`` on every file under ``output_root``, including files no run wrote."""
    storage.make_folder(spark, output_root)
    keys_df = list_objects(spark, output_root).select(
        F.col("object_key").alias("output_key")
    )
    return describe_files(keys_df, output_root)


def describe_files(keys_df: DataFrame, output_root: str) -> DataFrame:
    """Read the file at each ``output_key`` and return its ``kind`` and ``n_bytes`` (null if missing).

    Also returns the decoded ``width``, ``height`` and ``mean_grey`` for JPEGs, and ``labels`` for
    annotations. These columns are null for unreadable files.
    """
    key = F.col("output_key")
    content = F.col("content")
    is_annotation = paths.output_kind(key) == "labels"
    return (
        repartition_files(keys_df, "output_key", SMALL_FILES_PER_SAMPLE)
        .withColumn("content", read_file(output_root, key))
        .withColumn(
            "measures", images.compute_image_stats(F.when(~is_annotation, content))
        )
        .select(
            "output_key",
            paths.output_kind(key).alias("kind"),
            F.length(content).cast("bigint").alias("n_bytes"),
            "measures.width",
            "measures.height",
            images.mean_grey(F.col("measures")).alias("mean_grey"),
            F.when(is_annotation, parse_output_labels(content)).alias("labels"),
        )
    )


def validate_outputs(
    outcomes_df: DataFrame, output_root: str, size: Size = TARGET_SIZE
) -> DataFrame:
    """Validate a run's output files and return one row per ``output_key`` and ``finding``.

    Any file can be ``missing``, ``empty`` or ``unreadable``. A resized image that does not match
    ``size`` is ``wrong_size``. An annotation is ``off_canvas`` if a box is out of bounds, and
    ``collapsed`` if a box has no area.
    """
    has_expected_size = (F.col("width") == size[0]) & (F.col("height") == size[1])
    is_readable = F.col("width").isNotNull() | F.col("labels").isNotNull()
    checks = {
        "missing": F.col("n_bytes").isNull(),
        "empty": F.col("n_bytes") == 0,
        "unreadable": (F.col("n_bytes") > 0) & ~is_readable,
        "wrong_size": (F.col("kind") == "image") & ~has_expected_size,
        "off_canvas": F.exists("labels", lambda box: boxes.is_out_of_bounds(box, size)),
        "collapsed": F.exists("labels", lambda box: ~boxes.has_positive_size(box)),
    }
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in checks.items())
    )
    files_df = describe_files(
        outcomes_df.select(F.explode("output_keys").alias("output_key")), output_root
    )
    return files_df.select(
        "output_key", F.explode(F.array_compact(findings)).alias("finding")
    )


def read_output_boxes(outcomes_df: DataFrame, output_root: str) -> DataFrame:
    """Read the boxes from a run's output annotations, with ``stem``, ``pos`` and the source image size.

    An annotation without boxes produces one row with ``pos`` 0 and null box fields.
    """
    key = paths.labels_key(F.col("stem"))
    exploded_boxes = F.posexplode_outer(parse_output_labels(F.col("content"))).alias(
        "place", "box"
    )
    pos = F.coalesce(F.col("place") + 1, F.lit(0))
    return (
        repartition_files(outcomes_df, "path")
        .filter(F.array_contains("output_keys", key))
        .withColumn("content", read_file(output_root, key))
        .filter(F.col("content").isNotNull())
        .select("stem", "img_w", "img_h", exploded_boxes)
        .select("stem", pos.alias("pos"), "img_w", "img_h", "box.*")
    )


def parse_output_labels(document: Column) -> Column:
    """Parse the boxes from an annotation written by this library."""
    return F.from_json(document.cast("string"), _OUTPUT_ANNOTATION_SCHEMA)["labels"]
