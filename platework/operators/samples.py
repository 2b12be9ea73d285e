"""Pipeline stages that turn annotation files into dataset files: plan, render and save.

Every stage keeps one row per annotation, so failed samples remain as rows with a failure reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.functions import boxes, documents, images, paths
from platework.functions.boxes import TARGET_SIZE, Size
from platework.functions.status import format_status_line
from platework.operators.annotations import VALID, read_annotations, validate
from platework.scratch import materialize
from platework.sources.folders import write_file_group

OK = "ok"

# Image and storage failures, which may resolve without any change to the annotation.
RECOVERABLE_STATUSES = ("no_image", "read_refused", "bad_image", "write_refused")


@dataclass(frozen=True)
class OutputConfig:
    """Configuration for the outputs generated from each sample.

    ``segmentation`` outputs the image resized to ``target_size`` with its rescaled annotation.
    ``crops`` outputs one full-resolution image per box. Boxes are scaled from each image's actual
    size unless ``source_size`` overrides it. Resizing is bilinear unless ``bicubic`` is set.
    """

    segmentation: bool = True
    crops: bool = True
    target_size: Size = TARGET_SIZE
    source_size: Size | None = None
    resized_quality: int = images.RESIZED_QUALITY
    crop_quality: int = images.CROP_QUALITY
    bicubic: bool = False

    def __post_init__(self) -> None:
        if not (self.segmentation or self.crops):
            raise ValueError("a recipe must ask for segmentation, crops or both")
        if min(*self.target_size, *(self.source_size or ())) < 1:
            raise ValueError("sizes must be positive")


def plan_samples(annotation_files_df: DataFrame, config: OutputConfig) -> DataFrame:
    """Read and validate annotations and flag output key collisions, without reading any images.

    ``key_clash`` is true for a valid annotation with an output key that is duplicated, either
    within that annotation or by another valid annotation.
    """
    validated_df = materialize(
        validate_samples(annotation_files_df, config), "annotations"
    )
    keys = F.when(F.col("verdict") == VALID, _output_keys(config)).otherwise(F.array())
    # Count each sample's non-colliding keys so that partial aggregation reduces a hot key with
    # millions of rows within each task. Joining back to the duplicate keys would be skewed.
    unique_key_counts_df = (
        validated_df.select("path", F.explode(keys).alias("output_key"))
        .groupBy("output_key")
        .agg(F.count("*").alias("n_claims"), F.min("path").alias("path"))
        .filter(F.col("n_claims") == 1)
        .groupBy("path")
        .agg(F.count("*").alias("n_uncontested"))
    )
    has_collision = F.size(keys) > F.coalesce("n_uncontested", F.lit(0))
    flagged_df = validated_df.join(unique_key_counts_df, "path", "left").withColumn(
        "key_clash", has_collision
    )
    return flagged_df.drop("n_uncontested")


def validate_samples(
    annotation_files_df: DataFrame, config: OutputConfig, *passthrough_cols: str
) -> DataFrame:
    """Read and validate annotations, keeping only ``passthrough_cols`` and the columns rendering needs.

    The raw text is dropped. Valid annotations keep their ``labels`` and, if they will be rewritten,
    ``other_keys`` as a small JSON document. ``refusal`` holds the read error, if any.
    """
    if "refusal" not in annotation_files_df.columns:
        annotation_files_df = annotation_files_df.withColumn(
            "refusal", F.lit(None).cast("string")
        )
    is_valid = F.col("verdict") == VALID
    json_without_boxes = documents.set_json_key(F.col("content"), "labels", F.array())
    return validate(
        read_annotations(annotation_files_df, "refusal", *passthrough_cols)
    ).select(
        "path",
        "stem",
        paths.sidecar_path(F.col("path")).alias("image_path"),
        "refusal",
        "verdict",
        "box_pos",
        "sample_id",
        "colonies_number",
        F.when(is_valid, F.col("labels")).alias("labels"),
        F.when(is_valid & F.lit(config.segmentation), json_without_boxes).alias(
            "other_keys"
        ),
        *passthrough_cols,
    )


def render_samples(samples_df: DataFrame, config: OutputConfig) -> DataFrame:
    """Build output payloads from validated annotations and their ``image``, decoding each image once.

    Adds ``status``, ``error``, ``img_w``, ``img_h``, ``scaled_labels``, the new ``document``, and
    the JPEGs ``resized`` and ``crops``. ``status`` is the first match among ``no_image``,
    ``read_refused``, ``bad_annotation``, ``key_clash``, ``bad_image`` and ``ok``. Only ``ok`` samples
    have a payload, and only failed samples have an ``error``.
    """
    image_read_error = _column_or_null(samples_df, "image_refusal", "string")
    read_error = F.coalesce("refusal", image_read_error)
    missing_image_error = F.concat(F.lit("no image at "), "image_path")
    validation_error = F.concat_ws(
        " at box ", F.concat(F.lit("bad annotation, "), "verdict"), "box_pos"
    )
    collision_error = F.lit("an output key is claimed more than once")
    precheck_failure = F.coalesce(
        _failure_when(
            F.col("image").isNull() & image_read_error.isNull(),
            "no_image",
            missing_image_error,
        ),
        _failure_when(read_error.isNotNull(), "read_refused", read_error),
        _failure_when(F.col("verdict") != VALID, "bad_annotation", validation_error),
        _failure_when(
            _column_or_null(samples_df, "key_clash", "boolean"),
            "key_clash",
            collision_error,
        ),
    )
    render_result = images.render_image(
        F.when(F.col("obstacle").isNull(), F.col("image")),
        config.target_size if config.segmentation else None,
        F.col("labels") if config.crops else None,
        config.resized_quality,
        config.crop_quality,
        config.bicubic,
    )
    rendered_df = samples_df.withColumn("obstacle", precheck_failure).withColumn(
        "rendering", render_result
    )

    failure = F.coalesce(
        "obstacle",
        _failure_when(F.col("error").isNotNull(), "bad_image", F.col("error")),
    )
    source_size = config.source_size or (F.col("img_w"), F.col("img_h"))
    scaled_labels = boxes.rescale_labels(
        F.col("labels"), source_size, config.target_size
    )
    document = documents.set_json_key(
        F.col("other_keys"), "labels", F.col("scaled_labels")
    )
    has_resized = F.col("resized").isNotNull()
    return (
        rendered_df.select("*", "rendering.*")
        .withColumns(
            {
                "status": F.coalesce(failure["status"], F.lit(OK)),
                "error": failure["error"],
            }
        )
        .withColumn("scaled_labels", F.when(has_resized, scaled_labels))
        .withColumn("document", F.when(has_resized, document))
        .drop("image", "other_keys", "obstacle", "rendering")
    )


def save_samples(
    payloads_df: DataFrame,
    output_root: str,
    config: OutputConfig,
    *passthrough_cols: str
) -> DataFrame:
    """Write each payload's files as a side effect of computing its outcome row.

    All of a sample's files are in memory before the first write. The annotation is written last and
    acts as the completion marker. When ``image_last`` is true, the resized image is written last
    instead. If storage rejects a sample's keys, its status is ``write_refused``.

    Each outcome has ``passthrough_cols``, ``path``, ``stem``, ``status``, ``error``, the status ``line``,
    ``img_w``, ``img_h``, ``n_boxes``, ``label_area``, the distinct ``output_keys`` written and their
    count, ``n_files``.
    """
    is_ok = F.col("status") == OK
    image_last = _column_or_null(payloads_df, "image_last", "boolean")
    segmentation_files = F.array("resized", F.col("document").cast("binary"))
    contents = _concat_in_write_order(
        config, F.col("crops"), segmentation_files, image_last
    )
    write_error = F.when(
        is_ok, write_file_group(output_root, _output_keys(config, image_last), contents)
    )
    status = F.when(F.col("refusal").isNotNull(), "write_refused").otherwise(
        F.col("status")
    )
    return (
        payloads_df.withColumn("refusal", write_error)
        .withColumns({"status": status, "error": F.coalesce("error", "refusal")})
        .withColumn(
            "output_keys",
            F.when(is_ok, F.array_distinct(_output_keys(config))).otherwise(F.array()),
        )
        .select(
            *passthrough_cols,
            "path",
            "stem",
            "status",
            "error",
            format_status_line(F.col("stem"), F.col("error")).alias("line"),
            "img_w",
            "img_h",
            F.when(is_ok, F.size("labels")).alias("n_boxes"),
            F.when(is_ok, boxes.total_area(F.col("scaled_labels"))).alias("label_area"),
            "output_keys",
            F.size("output_keys").alias("n_files"),
        )
    )


def crop_rows(payloads_df: DataFrame) -> DataFrame:
    """Explode payloads into one row per crop, with its sample, box, 1-based ``pos`` and JPEG ``content``.

    ``n_outside`` counts the crop's pixels that fall outside the source image.
    """
    size_cols = ("img_w", "img_h")
    exploded_crops = F.posexplode(F.arrays_zip("labels", "crops")).alias(
        "place", "entry"
    )
    box = F.col("entry.labels")
    return (
        payloads_df.filter(F.col("status") == OK)
        .select("path", "sample_id", *size_cols, exploded_crops)
        .select(
            "path",
            (F.col("place") + 1).alias("pos"),
            "sample_id",
            *size_cols,
            "entry.labels.*",
            boxes.count_out_of_bounds_pixels(
                box, (F.col("img_w"), F.col("img_h"))
            ).alias("n_outside"),
            F.col("entry.crops").alias("content"),
        )
    )


def _output_keys(config: OutputConfig, image_last: Column | bool = False) -> Column:
    crop_keys = paths.crop_keys(F.col("sample_id"), F.col("labels"))
    return _concat_in_write_order(
        config, crop_keys, paths.segmentation_keys(F.col("stem")), F.lit(image_last)
    )


def _concat_in_write_order(
    config: OutputConfig, crops: Column, image_and_labels: Column, image_last: Column
) -> Column:
    segmentation_files = F.when(image_last, F.reverse(image_and_labels)).otherwise(
        image_and_labels
    )
    file_groups = [(config.crops, crops), (config.segmentation, segmentation_files)]
    return F.concat(*(files for is_enabled, files in file_groups if is_enabled))


def _column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(data_type)


def _failure_when(condition: Column, status: str, error: Column) -> Column:
    return F.when(
        condition, F.struct(F.lit(status).alias("status"), error.alias("error"))
    )
