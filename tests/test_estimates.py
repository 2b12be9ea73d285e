"""Validate approximate aggregates against exact results, and models against a reference fit or held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from platework.operators import learning
from platework.plans import models, plates
from platework.sources.tables import load_table
from tests.support.brute_force import load_samples, successful_samples
from tests.support.compare import keyed, read_rows
from tests.support.fixtures import fixture_data_dir


def test_box_area_quantile_rank_error_is_within_one_percent(spark, data_dir):
    areas_by_class = defaultdict(list)
    for plate in read_rows(data_dir, "plates"):
        for box in filter(None, plate["labels"] or []):
            if (box["width"] or 0) > 0 and (box["height"] or 0) > 0:
                areas_by_class[box["class"]].append(box["width"] * box["height"])
    quantiles = keyed(plates.approx_box_size_quantiles(spark, data_dir), 2)
    assert quantiles.keys() == {
        (label, percent) for label in areas_by_class for percent in (5, 25, 50, 75, 95)
    }
    for (label, percent), (n_boxes, area) in quantiles.items():
        sorted_areas = sorted(areas_by_class[label])
        assert n_boxes == len(sorted_areas) and area in sorted_areas
        assert bisect_left(sorted_areas, area) <= (percent + 1) / 100 * n_boxes
        assert bisect_right(sorted_areas, area) >= (percent - 1) / 100 * n_boxes


def test_linear_regression_matches_numpy_least_squares(spark, data_dir):
    terms = ["intercept", "sepal_length", "sepal_width", "petal_width"]
    rows = [
        [row.get(name, 1) for name in [*terms, "petal_length"]]
        for row in read_rows(data_dir, "flowers")
    ]
    complete_rows = np.array([row for row in rows if None not in row])
    expected = dict.fromkeys(terms, (None, 0, None))
    if len(complete_rows):
        coeffs, (rss,), _, _ = np.linalg.lstsq(
            complete_rows[:, :-1], complete_rows[:, -1]
        )
        rmse = (rss / len(complete_rows)) ** 0.5
        expected = {
            term: pytest.approx((value, len(complete_rows), rmse))
            for term, value in zip(terms, coeffs)
        }
    assert keyed(models.linear_regression(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("n_rows", "second"), [(50, "0.1D"), (50, "0.3D - a * 7"), (2, "a * a")]
)
def test_rank_deficient_fit_returns_null_coefficients(spark, n_rows, second):
    df = spark.range(n_rows).selectExpr(
        "id / 10D AS a", f"{second} AS b", "sin(id) AS y"
    )
    fit = keyed(learning.fit_least_squares(df, ["a", "b"], "y"))
    assert fit == dict.fromkeys(["intercept", "a", "b"], (None, n_rows, None))


def test_species_classifier_reaches_90_percent_holdout_accuracy(spark, data_dir):
    complete_rows = [
        row for row in read_rows(data_dir, "flowers") if None not in row.values()
    ]
    holdout_labels = {
        row["flower_id"]: row["species"]
        for row in complete_rows
        if row["flower_id"] % 5 == 0
    }
    predictions = keyed(models.random_forest_species(spark, data_dir))
    assert {key: species for key, (species, _) in predictions.items()} == holdout_labels
    assert sum(
        species == predicted for species, predicted in predictions.values()
    ) >= 0.9 * len(predictions)


def test_predictions_are_independent_of_partitioning_and_holdout_labels(
    spark, tmp_path
):
    source_dir = fixture_data_dir("sf0.001")
    masked_label = F.when(F.col("flower_id") % 5 == 0, F.concat("species", F.lit("?")))
    flowers_df = load_table(spark, source_dir, "flowers").withColumn(
        "species", F.coalesce(masked_label, "species")
    )
    flowers_df.repartition(3).write.parquet(str(tmp_path / "flowers.parquet"))
    expected_df, actual_df = (
        models.random_forest_species(spark, path)
        for path in (source_dir, str(tmp_path))
    )
    assert keyed(expected_df.drop("species")) == keyed(actual_df.drop("species"))


@pytest.mark.parametrize("n_classes", [1, 2])
def test_random_forest_fits_few_classes_after_observed_query(spark, n_classes):
    train_df = spark.range(40).selectExpr(
        "id", f"id % {n_classes} AS size", "string(size) AS kind"
    )
    expected = train_df.observe(Observation(), F.count("*")).collect()
    model = learning.train_forest(train_df, ["id"], ["size"], "kind")
    assert learning.predict(model, train_df.drop("kind")).collect() == expected


def test_every_holdout_colony_is_assigned_a_training_class(spark, data_dir, pictures):
    holdout_labels, train_classes = {}, set()
    for sample in successful_samples(load_samples(data_dir, pictures)):
        for pos, box in enumerate(sample.boxes, 1):
            if sample.document["sample_id"] % 5 == 0:
                holdout_labels[sample.path, pos] = box["class"]
            else:
                train_classes.add(box["class"])
    predictions = keyed(models.random_forest_colonies(spark, data_dir), 2)
    assert {key: label for key, (label, _) in predictions.items()} == holdout_labels
    assert {predicted for _, predicted in predictions.values()} <= train_classes


def test_colony_classifier_outperforms_majority_class_baseline(spark):
    rows = models.random_forest_colonies(spark, fixture_data_dir("sf0.1")).collect()
    majority_count = max(Counter(row["class"] for row in rows).values())
    assert sum(
        row["class"] == row.predicted for row in rows
    ) >= majority_count + 0.15 * len(rows)


def iou(box_a, box_b):
    overlaps = [
        min(box_a[i] + box_a[i + 2], box_b[i] + box_b[i + 2]) - max(box_a[i], box_b[i])
        for i in (0, 1)
    ]
    intersection = max(overlaps[0], 0) * max(overlaps[1], 0)
    return intersection / (box_a[2] * box_a[3] + box_b[2] * box_b[3] - intersection)


def detections(spark, data_dir, codec):
    """Yield the ground-truth and detected boxes for each held-out plate."""
    ground_truth = {
        sample.path: [
            [box[key] for key in ("x", "y", "width", "height")] for box in sample.boxes
        ]
        for sample in successful_samples(load_samples(data_dir, codec))
        if sample.document.get("colonies_number") != -1
        and str(sample.document.get("sample_id"))[-1] in "05"
    }
    result = keyed(models.detect_colonies(spark, data_dir))
    assert result.keys() == ground_truth.keys()
    for path, (n_annotated, n_detected, encoded_boxes) in result.items():
        detected = [
            [*map(int, box.split(":"))] for box in encoded_boxes.split(";") if box
        ]
        assert (n_annotated, n_detected) == (len(ground_truth[path]), len(detected))
        yield ground_truth[path], detected


def test_detector_exceeds_80_percent_holdout_precision_and_recall(spark, pictures):
    n_matched = n_annotated = n_detected = 0
    for ground_truth, detected in detections(
        spark, fixture_data_dir("sf0.1"), pictures
    ):
        n_annotated = n_annotated + len(ground_truth)
        n_detected = n_detected + len(detected)
        for box in detected:
            if match := next(
                (true_box for true_box in ground_truth if iou(box, true_box) >= 0.5),
                None,
            ):
                ground_truth.remove(match)
                n_matched += 1
    assert n_matched > 0.8 * n_detected and n_matched > 0.8 * n_annotated


@pytest.mark.parametrize("data_dir", ["odd", "empty"], indirect=True)
def test_detector_returns_no_boxes_without_usable_training_data(
    spark, data_dir, pictures
):
    assert not any(detected for _, detected in detections(spark, data_dir, pictures))
