"""Parse annotation files into typed rows, validate and rescale them, and derive their output keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.functions import boxes, documents, paths
from platework.functions.boxes import TARGET_SIZE, Size
from platework.schemas import ANNOTATION_SCHEMA, BOX_SCHEMA

VALID = "valid"


def read_annotations(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the ``.json`` files in a DataFrame with ``path`` and ``content`` columns.

    Returns ``path``, ``stem``, ``content``, the ``passthrough_cols``, ``parsable`` and the annotation fields.
    A file is parsable if it is a single JSON object in plain UTF-8 whose known keys are missing, null or
    of the expected type; otherwise its fields are null. Missing ``labels`` default to an empty list.
    """
    documents.allow_duplicate_keys(files.sparkSession)
    path = F.col("path")
    document = F.col("document")
    annotation = F.col("annotation")
    is_object = document.isNotNull() & ~F.is_variant_null(document)
    typed_annotation = F.when(
        is_object & documents.matches_schema(document, ANNOTATION_SCHEMA),
        document.cast(ANNOTATION_SCHEMA),
    )
    is_missing_labels = (
        annotation.isNotNull()
        & F.try_variant_get(document, "$.labels", "variant").isNull()
    )
    return (
        files.filter(paths.is_annotation(path))
        .withColumn(
            "document",
            _pushdown_barrier(
                documents.parse_document(F.col("content"), ANNOTATION_SCHEMA)
            ),
        )
        .withColumn("annotation", _pushdown_barrier(typed_annotation))
        .select(
            "path",
            paths.stem(path).alias("stem"),
            "content",
            *passthrough_cols,
            annotation.isNotNull().alias("parsable"),
            *(
                annotation[name].alias(name)
                for name in ANNOTATION_SCHEMA.names
                if name != "labels"
            ),
            F.when(is_missing_labels, F.array())
            .otherwise(annotation["labels"])
            .alias("labels"),
        )
    )


def validate(annotations: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation check that an annotation fails, or ``valid``.

    For box-level failures, ``box_pos`` is the 1-based position of the first box that fails that check.
    """
    labels = F.col("labels")
    invalid_box_positions = {
        "incomplete_box": boxes.first_invalid_position(
            labels, lambda box: boxes.has_non_null_fields(box, BOX_SCHEMA.names)
        ),
        "bad_size": boxes.first_invalid_position(labels, boxes.fits_jpeg),
        "unsafe_class": boxes.first_invalid_position(labels, boxes.has_safe_class),
    }
    validation_result = F.coalesce(
        _validation_failure(~F.col("parsable"), "not_parsable"),
        _validation_failure(labels.isNull(), "null_labels"),
        *(
            _validation_failure(position > 0, reason, position)
            for reason, position in invalid_box_positions.items()
        ),
        _validation_failure(
            (F.size(labels) > 0) & F.col("sample_id").isNull(), "no_sample_id"
        ),
        _validation_failure(F.lit(True), VALID),
    )
    return annotations.select("*", F.inline(F.array(validation_result)))


def split_valid(annotations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid annotations, and the ``path``, ``verdict`` and ``box_pos`` of the rejected ones."""
    validated = validate(annotations)
    is_valid = F.col("verdict") == VALID
    rejected = validated.filter(~is_valid).select("path", "verdict", "box_pos")
    return validated.filter(is_valid), rejected


def rescale_annotations(
    valid_annotations: DataFrame, source_size: Size, target_size: Size = TARGET_SIZE
) -> DataFrame:
    """Rescale the boxes of each valid annotation and return its ``path`` and updated ``document``."""
    labels = boxes.rescale_labels(F.col("labels"), source_size, target_size)
    document = documents.set_json_key(F.col("content"), "labels", labels)
    return valid_annotations.select("path", document.alias("document"))


def output_keys(valid_annotations: DataFrame) -> DataFrame:
    """List the output files of each valid annotation as ``path``, ``kind``, ``pos`` and ``output_key``.

    ``pos`` is the 1-based box position for crops, and 0 for the two segmentation files.
    """
    keys = F.concat(
        paths.segmentation_keys(F.col("stem")),
        paths.crop_keys(F.col("sample_id"), F.col("labels")),
    )
    return valid_annotations.select(
        "path", F.posexplode(keys).alias("place", "output_key")
    ).select(
        "path",
        paths.output_kind(F.col("output_key")).alias("kind"),
        F.greatest(F.col("place") - 1, F.lit(0)).alias("pos"),
        "output_key",
    )


def _validation_failure(
    condition: Column, reason: str, box_pos: Column | None = None
) -> Column:
    position = F.lit(box_pos).cast("int")
    return F.when(
        condition, F.struct(F.lit(reason).alias("verdict"), position.alias("box_pos"))
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, so downstream filters do not recompute it."""
    return F.explode(F.array(value))
