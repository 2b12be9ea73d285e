"""Tests comparing annotation and image queries with plain Python reference implementations."""

import json

import pytest
from platework.plans import files
from tests.support.brute_force import BOX_KEYS, load_samples, successful_samples
from tests.support.compare import keyed, read_rows
from tests.support.pictures import about_as_grey, mean_grey, split_quadrants


@pytest.fixture(scope="module")
def samples(data_dir, pictures):
    return load_samples(data_dir, pictures)


@pytest.fixture(scope="module")
def photographs(data_dir, pictures):
    rows = read_rows(data_dir, "image_files")
    return {row["path"]: pictures.decode(row["content"]) for row in rows}


def get_segmented_successes(samples):
    return successful_samples(samples, lambda sample: sample.segmentation_keys)


def test_read_annotations(spark, data_dir, samples):
    def build_expected_row(document):
        if document is None:
            return False, None, None, None, None, None
        classes = document.get("classes")
        labels = document.get("labels", [])
        return (
            True,
            document.get("sample_id"),
            document.get("background"),
            (
                None
                if classes is None
                else ",".join(name for name in classes if name is not None)
            ),
            document.get("colonies_number"),
            None if labels is None else len(labels),
        )

    actual = keyed(files.read_annotations(spark, data_dir))
    assert actual == {
        sample.path: build_expected_row(sample.document) for sample in samples
    }


def test_validate_annotations(spark, data_dir, samples):
    actual = keyed(files.validate_annotations(spark, data_dir))
    assert actual == {sample.path: sample.finding for sample in samples}


def test_rewrite_annotations(spark, data_dir, samples):
    def build_expected_row(sample):
        document = {**sample.document, "labels": sample.scaled()}
        boxes = ";".join(
            ":".join(str(box[key]) for key in BOX_KEYS) for box in sample.scaled()
        )
        return json.dumps(document, indent=4), ",".join(sorted(document)), boxes

    actual = keyed(files.rewrite_annotations(spark, data_dir))
    assert actual == {
        sample.path: build_expected_row(sample) for sample in samples if sample.valid
    }


def test_output_keys(spark, data_dir, samples):
    expected = {}
    for sample in filter(lambda sample: sample.valid, samples):
        for kind, key in zip(["image", "labels"], sample.segmentation_keys):
            expected[sample.path, kind, 0] = (key,)
        for pos, key in enumerate(sample.crop_keys, 1):
            expected[sample.path, "crop", pos] = (key,)
    assert keyed(files.output_keys(spark, data_dir), 3) == expected


def test_map_with_errors(spark, data_dir, photographs):
    actual = keyed(files.map_with_errors(spark, data_dir))
    assert actual.keys() == photographs.keys()
    for row in read_rows(data_dir, "image_files"):
        quality, progressive, error = actual[row["path"]]
        if photographs[row["path"]] is not None:
            assert 1 <= quality <= 100 and (progressive, error) == (False, None)
        elif not row["content"].startswith(b"\xff"):
            assert (quality, progressive, error) == (
                None,
                None,
                "ValueError: not a JPEG",
            )


def test_read_images(spark, data_dir, photographs):
    actual = keyed(files.read_images(spark, data_dir))
    assert actual.keys() == photographs.keys()
    for path, pixels in photographs.items():
        *values, error = actual[path]
        if pixels is None:
            assert error and values == [False, None, None, None, None]
        else:
            height, width, channels = pixels.shape
            assert values == [
                True,
                width,
                height,
                channels,
                pytest.approx(mean_grey(pixels)),
            ]
            assert error is None


def test_resize_images(spark, data_dir, photographs):
    resized_df = files.resize_images(spark, data_dir)
    assert keyed(resized_df.withColumn("n_bytes", resized_df["n_bytes"] > 0)) == {
        path: (
            1024,
            1024,
            pixels.shape[2],
            True,
            *map(about_as_grey, split_quadrants(pixels)),
        )
        for path, pixels in photographs.items()
        if pixels is not None
    }
