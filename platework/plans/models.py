"""Queries that fit a model. Random forests hold out rows whose ID is a multiple of five as a test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.functions.boxes import GEOMETRY
from platework.jobs.payloads import extract_crops
from platework.operators import colonies, detection, learning
from platework.operators.annotations import VALID
from platework.operators.samples import OutputConfig, validate_samples
from platework.schemas import MEASUREMENT_COLUMNS
from platework.scratch import materialize
from platework.sources.collection import from_tables
from platework.sources.tables import load_table

HOLDOUT_MODULUS = 5

# Sentinel count for plates whose colonies could not be distinguished. These have no boxes to train on.
UNCOUNTABLE = -1


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of petal length on the other three measurements."""
    feature_cols = [name for name in MEASUREMENT_COLUMNS if name != "petal_length"]
    return learning.fit_least_squares(
        load_table(spark, data_dir, "flowers"), feature_cols, "petal_length"
    )


def random_forest_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out flowers by their four measurements and return the true and predicted species."""
    flowers_df = load_table(spark, data_dir, "flowers").dropna(
        subset=[*MEASUREMENT_COLUMNS, "species"]
    )
    return _predict_held_out(
        flowers_df, "flower_id", ["flower_id"], MEASUREMENT_COLUMNS, "species"
    )


def random_forest_colonies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify colonies on held-out plates by size and colour and return the true and predicted class."""
    crops_df = extract_crops(from_tables(spark, data_dir))
    examples_df = materialize(colonies.with_features(crops_df), "colonies")
    return _predict_held_out(
        examples_df, "sample_id", ["path", "pos"], colonies.FEATURES, "class"
    )


def detect_colonies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a colony detector and return the boxes ``found`` on held-out plates as ``x:y:width:height``."""
    collection = from_tables(spark, data_dir)
    is_usable = (F.col("verdict") == VALID) & ~F.col("colonies_number").eqNullSafe(
        UNCOUNTABLE
    )
    validated_df = validate_samples(
        collection.annotation_files, OutputConfig(segmentation=False)
    )
    usable_df = materialize(
        validated_df.filter(is_usable & F.col("sample_id").isNotNull()), "samples"
    )
    samples_df = materialize(
        detection.with_regions(collection.images.attach(usable_df)), "regions"
    )

    is_holdout = F.col("sample_id") % HOLDOUT_MODULUS == 0
    detections_df = detection.detect(
        detection.train_detector(samples_df.filter(~is_holdout)),
        samples_df.filter(is_holdout),
    )
    box_strings = F.transform(
        "found", lambda box: F.concat_ws(":", *(box[name] for name in GEOMETRY))
    )
    counts = [F.size("labels").alias("n_annotated"), F.size("found").alias("n_found")]
    return detections_df.select(
        "path", *counts, F.array_join(box_strings, ";").alias("found")
    )


def _predict_held_out(
    examples_df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    is_holdout = F.col(id_col) % HOLDOUT_MODULUS == 0
    model = learning.train_forest(
        examples_df.filter(~is_holdout), keys, feature_cols, label_col
    )
    return learning.predict(model, examples_df.filter(is_holdout)).select(
        *keys, label_col, "predicted"
    )
