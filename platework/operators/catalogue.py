"""Reports on a plate catalogue with one row per annotation upload (see ``schemas.PLATE_SCHEMA``).

Each report requires only the box fields it reports on, so ``load_plates`` may prune the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.functions import boxes, paths
from platework.functions.boxes import ASSUMED_SOURCE_SIZE, TARGET_SIZE, RowSize, Size
from platework.operators.joins import left_join_aggregate
from platework.operators.ranking import latest_per_key

# Columns that order uploads of the same path; greater values are newer.
VERSION_COLUMNS = ("modified_at", "upload_id")


def get_latest_versions(plates: DataFrame) -> DataFrame:
    """Return the latest upload for each path."""
    return latest_per_key(plates, ["path"], VERSION_COLUMNS)


def get_rows_to_upsert(plates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest upload for each path, unless ``existing`` has the same or a newer version.

    ``existing`` must have one row per path. The row being replaced is added as ``previous``.
    """
    previous_rows = existing.select(
        "path", F.struct(*existing.drop("path").columns).alias("previous")
    )
    previous_version = F.struct(*(f"previous.{name}" for name in VERSION_COLUMNS))
    is_newer = F.col("previous.upload_id").isNull() | (
        F.struct(*VERSION_COLUMNS) > previous_version
    )
    return (
        get_latest_versions(plates).join(previous_rows, "path", "left").filter(is_newer)
    )


def explode_boxes(plates: DataFrame) -> DataFrame:
    """Explode ``labels`` into one row per ``box`` with a 1-based ``pos``, keeping the other columns."""
    exploded = plates.select("*", F.posexplode("labels").alias("pos", "box"))
    return exploded.withColumn("pos", F.col("pos") + 1).drop("labels")


def rescale_boxes(
    plates: DataFrame, source_size: Size | None = None, target_size: Size = TARGET_SIZE
) -> DataFrame:
    """Apply ``explode_boxes`` and rescale each ``box`` from ``source_size`` to ``target_size``.

    If ``source_size`` is omitted, each plate's actual size is used and plates of unknown size are dropped.
    """
    scalable_plates = plates if source_size else plates.filter(_has_size())
    scaled_box = boxes.rescale_box(
        F.col("box"), source_size or _actual_image_size(), target_size
    )
    return explode_boxes(scalable_plates).withColumn("box", scaled_box)


def crop_rectangles(plates: DataFrame) -> DataFrame:
    """Return each complete box's corners and whether it is ``inside`` the image (null for unknown sizes)."""
    box = F.col("box")
    is_inside = boxes.has_positive_size(box) & ~boxes.is_out_of_bounds(
        box, _actual_image_size()
    )
    return (
        explode_boxes(plates)
        .filter(boxes.has_non_null_fields(box))
        .withColumn("corners", boxes.corners(box))
        .select(
            "upload_id",
            "pos",
            "corners.*",
            F.when(_has_size(), is_inside).alias("inside"),
        )
    )


def scaled_area_by_class(
    plates: DataFrame, target_size: Size = TARGET_SIZE
) -> DataFrame:
    """Compute the box count, plate count and total rescaled box area per background and class."""
    box = F.col("box")
    scaled_area = boxes.area(
        boxes.rescale_box(box, _actual_image_size(), target_size, ["width", "height"])
    )
    return (
        explode_boxes(plates.filter(_has_size()))
        .groupBy("background", box["class"].alias("class"))
        .agg(
            F.count("*").alias("n_boxes"),
            F.count_distinct("upload_id").alias("n_plates"),
            F.sum(F.when(boxes.has_positive_size(box), scaled_area).otherwise(0)).alias(
                "scaled_area"
            ),
        )
    )


def mean_box_size(plates: DataFrame) -> DataFrame:
    """Compute the box count and mean box width and height per background and class."""
    return (
        plates.select("background", F.inline("labels"))
        .groupBy("background", "class")
        .agg(
            F.count("*").alias("n_boxes"),
            F.avg("width").alias("avg_width"),
            F.avg("height").alias("avg_height"),
        )
    )


def box_area_quantiles(plates: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return an observed box ``area`` per class and ``percent``, with a rank error of at most about 0.1%.

    Only boxes with positive width and height are included; ``n_boxes`` is their exact count.
    """
    box_size = F.struct("width", "height")
    # The KLL sketch preserves 64-bit values, whereas percentile_approx would round them to doubles.
    sketch = F.kll_sketch_agg_bigint(boxes.area(box_size), 4096)
    areas = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percent / 100 for percent in percentiles])
    )
    return (
        plates.select(F.inline("labels"))
        .filter(boxes.has_positive_size(box_size))
        .groupBy("class")
        .agg(F.count("*").alias("n_boxes"), areas.alias("area"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("class", "n_boxes", F.inline(F.arrays_zip("percent", "area")))
        .select("class", "percent", "n_boxes", "area")
    )


def count_rescaling_errors(
    plates: DataFrame,
    assumed_size: Size = ASSUMED_SOURCE_SIZE,
    target_size: Size = TARGET_SIZE,
) -> DataFrame:
    """Count boxes that are out of bounds or degenerate after rescaling, per background and ``scaling``.

    Comparing the ``assumed`` and ``real`` rows shows the errors caused by not using actual image sizes.
    """
    source_sizes = {"assumed": assumed_size, "real": _actual_image_size()}

    def count_errors(scaling: str) -> Column:
        scaled_box = boxes.rescale_box(
            F.col("box"), source_sizes[scaling], target_size, boxes.GEOMETRY
        )
        return F.struct(
            F.lit(scaling).alias("scaling"),
            "background",
            F.count("*").alias("n_boxes"),
            F.count_if(boxes.is_out_of_bounds(scaled_box, target_size)).alias(
                "n_off_canvas"
            ),
            F.count_if(~boxes.has_positive_size(scaled_box)).alias("n_collapsed"),
        )

    return (
        explode_boxes(plates.filter(_has_size()))
        .filter(boxes.has_non_null_fields(F.col("box")))
        .groupBy("background")
        .agg(F.array(*map(count_errors, source_sizes)).alias("faults"))
        .select(F.inline("faults"))
    )


def find_annotation_mismatches(plates: DataFrame) -> DataFrame:
    """Return one ``finding`` per mismatch between an upload's metadata and its boxes or file name."""
    declared_count = F.nullif("colonies_number", F.lit(-1))
    declared_classes = F.coalesce("classes", F.array())
    undeclared_classes = F.array_compact(
        F.array_except("labels.class", declared_classes)
    )
    checks = {
        "count": declared_count != F.coalesce(F.array_size("labels.id"), F.lit(0)),
        "undeclared_class": F.array_size(undeclared_classes) > 0,
        "repeated_box_id": _has_duplicate_box_ids(),
        "sample_id": ~F.col("sample_id")
        .cast("string")
        .eqNullSafe(paths.stem(F.col("path"))),
    }
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in checks.items())
    )
    return plates.select(
        "upload_id", F.explode(F.array_compact(findings)).alias("finding")
    )


def expected_output_keys(plates: DataFrame) -> DataFrame:
    """Return ``path`` and ``output_key`` for each file expected from a path's latest upload."""
    return _explode_output_keys(get_latest_versions(plates), F.col("labels"))


def find_key_collisions(plates: DataFrame) -> DataFrame:
    """Return duplicate ``expected_output_keys`` with their ``n_claims``, ``n_paths`` and ``first_path``.

    Crop keys can collide only if a sample id is duplicated or a plate has duplicate box ids. Those few
    samples are identified first to avoid exploding the boxes of all other samples.
    """
    may_collide = (F.count("*") > 1) | F.bool_or(_has_duplicate_box_ids())
    candidates = (
        plates.groupBy("sample_id")
        .agg(may_collide.alias("may_clash"))
        .filter("may_clash")
    )
    latest_plates = left_join_aggregate(
        get_latest_versions(plates), candidates, "sample_id"
    )
    return (
        _explode_output_keys(latest_plates, F.when(F.col("may_clash"), F.col("labels")))
        .groupBy("output_key", "path")
        .agg(F.count("*").alias("n_claims"))
        .groupBy("output_key")
        .agg(
            F.sum("n_claims").alias("n_claims"),
            F.count("*").alias("n_paths"),
            F.min("path").alias("first_path"),
        )
        .filter(F.col("n_claims") > 1)
    )


def _explode_output_keys(plates: DataFrame, labels: Column) -> DataFrame:
    keys = F.concat(
        paths.segmentation_keys(paths.stem(F.col("path"))),
        paths.crop_keys(F.col("sample_id"), labels),
    )
    return plates.select("path", F.explode(keys).alias("output_key"))


def _has_duplicate_box_ids() -> Column:
    box_ids = F.array_compact("labels.id")
    return F.array_size(F.array_distinct(box_ids)) < F.array_size(box_ids)


def _actual_image_size() -> RowSize:
    return F.col("img_w"), F.col("img_h")


def _has_size() -> Column:
    return (F.col("img_w") > 0) & (F.col("img_h") > 0)
