"""Colony detection in resized images.

Every uniformly coloured region enclosed by edges is a candidate. Training estimates the margin annotators
leave around such regions and fits a random forest that separates colonies from other regions.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework.functions import boxes, images
from platework.functions.boxes import GEOMETRY, TARGET_SIZE
from platework.operators import learning
from platework.scratch import materialize

# Minimum intersection over union (IoU) for two boxes to match, and to cover the same colony, respectively.
MATCH_IOU_THRESHOLD = 0.5
NEAR_IOU_THRESHOLD = 0.25

FEATURES = ("width", "height", "fill", "elongation", "contrast")
_COLONY, _OTHER = "colony", "other"


@dataclass(frozen=True)
class Detector:
    """A region's per-side padding in resized pixels, and the random forest (None without training data)."""

    margin: float
    forest: PipelineModel | None


def with_regions(photographs: DataFrame) -> DataFrame:
    """Replace ``image`` with ``img_w``, ``img_h`` and candidate ``regions``, dropping unreadable images."""
    segmented = photographs.withColumn(
        "image", images.find_uniform_regions(F.col("image"), TARGET_SIZE)
    )
    return (
        segmented.select("*", "image.*")
        .filter(F.col("regions").isNotNull())
        .drop("image", "error")
    )


def train_detector(samples: DataFrame) -> Detector:
    """Train on ``with_regions`` rows with a unique ``path`` and ``labels`` in original image coordinates."""
    scaled = samples.withColumn(
        "labels", boxes.rescale_labels(F.col("labels"), _image_size())
    )
    region = F.struct(*GEOMETRY)
    nearest = F.col("nearest")
    scored_boxes = F.transform(
        "labels", lambda box: F.struct(_iou(region, box), box.alias("box"))
    )
    matched = _candidates(scaled, "labels").withColumn(
        "nearest", F.array_max(scored_boxes)["box"]
    )
    candidates = materialize(matched.drop("labels"), "candidates")
    padding = (
        nearest["width"] + nearest["height"] - region["width"] - region["height"]
    ) / 4
    near_matches = candidates.filter(_iou(region, nearest) >= NEAR_IOU_THRESHOLD)
    margin = near_matches.agg(F.percentile_approx(padding, 0.5)).first()[0] or 0.0

    label = F.when(
        _iou(_padded_box(margin), nearest) >= MATCH_IOU_THRESHOLD, _COLONY
    ).otherwise(_OTHER)
    examples = candidates.withColumn("kind", label)
    return Detector(
        margin, learning.train_forest(examples, ["path", "place"], FEATURES, "kind")
    )


def detect(detector: Detector, samples: DataFrame) -> DataFrame:
    """Add ``found`` to ``with_regions`` rows: detected colony boxes in whole pixels of the original image."""
    predictions = learning.predict(detector.forest, _candidates(samples))
    padded_box, (img_w, img_h) = _padded_box(detector.margin), _image_size()
    scale_x = img_w / TARGET_SIZE[0]
    scale_y = img_h / TARGET_SIZE[1]
    box = F.struct(
        F.floor(padded_box["x"] * scale_x).alias("x"),
        F.floor(padded_box["y"] * scale_y).alias("y"),
        F.ceil(padded_box["width"] * scale_x).alias("width"),
        F.ceil(padded_box["height"] * scale_y).alias("height"),
    )
    colonies = predictions.filter(F.col("predicted") == _COLONY)
    detections = colonies.groupBy("path").agg(
        F.sort_array(F.collect_list(box)).alias("found")
    )
    return samples.join(detections, "path", "left").withColumn(
        "found", boxes.coalesce_labels(F.col("found"))
    )


def _candidates(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per region with its ``FEATURES`` and its sample's ``extra_cols``."""
    img_w, img_h = _image_size()
    regions = samples.select(
        "path",
        img_w,
        img_h,
        *extra_cols,
        F.posexplode("regions").alias("place", "region")
    )
    width, height = F.col("width"), F.col("height")
    shape_cols = {
        "fill": F.col("pixels") / (width * height),
        "elongation": width * img_w / (height * img_h),
    }
    return regions.select("*", "region.*").drop("region").withColumns(shape_cols)


def _padded_box(margin: float) -> Column:
    top_left = [(F.col(name) - margin).alias(name) for name in ("x", "y")]
    size = [
        F.greatest(F.col(name) + 2 * margin, F.lit(1.0)).alias(name)
        for name in ("width", "height")
    ]
    return F.struct(*top_left, *size)


def _iou(box_a: Column, box_b: Column) -> Column:
    """Compute the intersection over union of two boxes."""

    def overlap_length(axis: str, dimension: str) -> Column:
        end = F.least(box_a[axis] + box_a[dimension], box_b[axis] + box_b[dimension])
        return F.greatest(end - F.greatest(box_a[axis], box_b[axis]), F.lit(0))

    intersection = overlap_length("x", "width") * overlap_length("y", "height")
    return intersection / (
        box_a["width"] * box_a["height"]
        + box_b["width"] * box_b["height"]
        - intersection
    )


def _image_size() -> tuple[Column, Column]:
    return F.col("img_w"), F.col("img_h")
