"""Integration tests that verify the files written by the dataset jobs."""

import json
import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from platework.errors import NothingToProcessError
from platework.jobs import batches, datasets, payloads, store
from platework.operators import outputs
from platework.operators.samples import (
    OutputConfig,
    plan_samples,
    render_samples,
    save_samples,
)
from platework.sources.collection import (
    Collection,
    ImageTable,
    from_folder,
    from_inventory,
    from_tables,
)
from platework.sources.folders import list_objects
from platework.sources.tables import load_table
from tests.support.brute_force import (
    is_hidden,
    load_samples,
    expected_statuses,
    successful_samples,
)
from tests.support.compare import keyed, read_rows, read_tree, write_tree
from tests.support.odd_tables import annotation, box
from tests.support.pictures import gradient

TARGET_SIZE = (64, 48)
ALL_OUTPUTS_CONFIG = OutputConfig(target_size=TARGET_SIZE)
SEGMENTATION_CONFIG = OutputConfig(target_size=TARGET_SIZE, crops=False)


@pytest.fixture(scope="module")
def samples(odd_dir, pictures):
    return load_samples(odd_dir, pictures)


@pytest.fixture(scope="module")
def tree(tmp_path_factory, odd_dir):
    rows = read_rows(odd_dir, "annotation_files") + read_rows(odd_dir, "image_files")
    root = tmp_path_factory.mktemp("tree") / "a b%20[1]"
    return write_tree(root, {row["path"]: row["content"] for row in rows})


@pytest.fixture
def tidy(tmp_path, pictures):
    """Create a directory of twelve valid samples, each with one box of a distinct class."""
    files = {f"{n:02}.json": annotation(n, box(kind=f"class {n}")) for n in range(12)}
    files |= {f"{n:02}.jpg": pictures.encode(gradient(100 + n, 80)) for n in range(12)}
    write_tree(tmp_path / "in", files)
    return tmp_path / "in"


def assert_prepared(report, output_root, samples, codec):
    """Assert that the output is exactly the successful samples' files, with the expected size or content."""
    status_by_path = expected_statuses(samples, lambda sample: sample.all_keys)
    assert dict(report.outcomes.select("path", "status").collect()) == status_by_path
    valid_samples = successful_samples(samples, lambda sample: sample.all_keys)
    output_files = read_tree(output_root)
    assert output_files.keys() == {
        key for sample in valid_samples for key in sample.all_keys
    }
    for sample in valid_samples:
        image_key, labels_key = sample.segmentation_keys
        assert codec.decode(output_files[image_key]).shape == (
            48,
            64,
            sample.pixels.shape[2],
        )
        document = {
            **sample.document,
            "labels": sample.scaled(sample.size, TARGET_SIZE),
        }
        assert output_files[labels_key].decode() == json.dumps(document, indent=4)
        for key, bbox in zip(sample.crop_keys, sample.boxes):
            assert codec.decode(output_files[key]).shape[:2] == (
                bbox["height"],
                bbox["width"],
            )


def test_prepare_from_tables_filters_by_prefix(
    spark, odd_dir, samples, pictures, tmp_path
):
    output = str(tmp_path / "out")
    outcomes_path = str(tmp_path / "outcomes")
    report = datasets.prepare_datasets(
        spark, odd_dir, "plates/", output, ALL_OUTPUTS_CONFIG, outcomes_path
    )
    matching_samples = [
        sample for sample in samples if sample.path.startswith("plates/")
    ]
    assert_prepared(report, output, matching_samples, pictures)

    rows = sorted(spark.read.parquet(outcomes_path).collect())
    failures = [row for row in rows if row.status != "ok"]
    assert (report.planned, report.failed) == (len(matching_samples), len(failures))
    assert report.errors == [
        f"ERROR en {row.stem}: {row.error}" for row in failures[:5]
    ]
    assert all(row.line == f"OK: {row.stem}" for row in rows if row.status == "ok")


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_prepare_from_folder(spark, tree, samples, pictures, tmp_path, scheme):
    output = tmp_path / "out %41 {x}"
    report = datasets.prepare_folder(
        spark, scheme + tree, f"{scheme}{output}", ALL_OUTPUTS_CONFIG
    )
    visible_samples = [sample for sample in samples if not is_hidden(sample.path)]
    assert_prepared(report, output, visible_samples, pictures)


def test_prefix_matches_partial_filename(spark, tree):
    paths = (
        from_folder(spark, tree, "plates/a/copy")
        .annotation_files.select("path")
        .collect()
    )
    assert sorted(paths) == [("plates/a/copy 1.json",), ("plates/a/copy 2.json",)]


def test_prepare_from_bucket_includes_hidden_and_empty_annotations(
    spark, tree, samples, pictures, tmp_path
):
    report = datasets.prepare_datasets(
        spark, tree, "plates/", str(tmp_path), ALL_OUTPUTS_CONFIG
    )
    matching_samples = [
        sample for sample in samples if sample.path.startswith("plates/")
    ]
    assert_prepared(report, tmp_path, matching_samples, pictures)


def test_prepare_from_packed_table_writes_both_datasets(
    spark, tree, samples, pictures, tmp_path
):
    table = str(tmp_path / "table")
    output = str(tmp_path / "out")
    assert [store.pack_samples(spark, tree, table).count() for _ in range(2)] == [
        len(samples)
    ] * 2
    assert_prepared(
        datasets.prepare_sample_table(spark, table, output, ALL_OUTPUTS_CONFIG),
        output,
        samples,
        pictures,
    )


def test_inventory_includes_hidden_and_empty_files(
    spark, tree, samples, pictures, tmp_path
):
    inventory_df = spark.createDataFrame(
        [(key,) for key in read_tree(tree)], "object_key string"
    )
    report = datasets.prepare_collection(
        from_inventory(inventory_df, tree), str(tmp_path), ALL_OUTPUTS_CONFIG
    )
    assert_prepared(report, tmp_path, samples, pictures)


def test_prepare_from_multi_file_image_table(
    spark, odd_dir, samples, pictures, tmp_path
):
    images_path = str(tmp_path / "wide")
    output = str(tmp_path / "out")
    n_files = spark.sparkContext.defaultParallelism * 4
    load_table(spark, odd_dir, "image_files").repartition(n_files).write.parquet(
        images_path
    )
    annotations_df = load_table(spark, odd_dir, "annotation_files")
    collection = Collection(annotations_df, ImageTable(spark.read.parquet(images_path)))
    assert_prepared(
        datasets.prepare_collection(collection, output, ALL_OUTPUTS_CONFIG),
        output,
        samples,
        pictures,
    )


def test_rerun_is_idempotent(spark, tidy, tmp_path):
    output = tmp_path / "out"
    datasets.prepare_datasets(spark, str(tidy), "", str(output), ALL_OUTPUTS_CONFIG)
    first_run_files = read_tree(output)
    (output / "crops/class 3/3_1.jpg").write_bytes(b"")
    datasets.prepare_datasets(spark, str(tidy), "", str(output), ALL_OUTPUTS_CONFIG)
    assert len(first_run_files) == 36 and read_tree(output) == first_run_files


def test_task_retry_after_write_does_not_duplicate_files_or_outcomes(
    spark, tidy, tmp_path
):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    collection = from_folder(spark, str(tidy))
    output = str(tmp_path / "out")
    samples_df = collection.images.attach(
        plan_samples(collection.annotation_files, ALL_OUTPUTS_CONFIG)
    )
    outcomes_df = save_samples(
        render_samples(samples_df, ALL_OUTPUTS_CONFIG), output, ALL_OUTPUTS_CONFIG
    )
    flaky_df = outcomes_df.mapInArrow(fail_first_attempt, outcomes_df.schema)
    report = datasets.save_outcomes(flaky_df, str(tmp_path / "outcomes"))
    assert report.succeeded == len(keyed(report.outcomes)) == 12
    assert len(read_tree(output)) == 36


def test_large_listing_processes_each_file_exactly_once(spark, tmp_path):
    paths = [f"{index % 7}/{index}.json" for index in range(1100)]
    collection = from_folder(
        spark, write_tree(tmp_path / "in", dict.fromkeys(paths, "{}"))
    )
    report = batches.prepare_in_batches(
        collection, str(tmp_path / "out"), str(tmp_path / "ledger")
    )
    expected = {path: (index // 100,) for index, path in enumerate(sorted(paths))}
    assert keyed(report.outcomes.select("path", "batch_id")) == expected


def test_unmatched_prefix_raises(spark, tidy, tmp_path):
    with pytest.raises(NothingToProcessError):
        datasets.prepare_datasets(spark, str(tidy), "elsewhere/", str(tmp_path / "out"))


def test_name_rejected_by_store_fails_sample_before_any_write(spark, tidy, tmp_path):
    (tidy / "03.json").write_bytes(annotation(3, box(), box(2, "\u00f1" * 128)))
    (tidy / "04.json").write_bytes(annotation(4, box(kind="x" * 255)))
    report = datasets.prepare_folder(
        spark, str(tidy), str(tmp_path / "out"), ALL_OUTPUTS_CONFIG
    )
    failed_df = report.outcomes.filter("status <> 'ok'").select(
        "path", "status", "n_files"
    )
    assert failed_df.collect() == [("03.json", "write_refused", 0)]
    assert len(read_tree(tmp_path / "out")) == 33


def test_sample_with_overlong_class_name_still_causes_key_collision(
    spark, tidy, tmp_path
):
    image_bytes = (tidy / "03.jpg").read_bytes()
    write_tree(
        tidy,
        {"b/03.json": annotation(30, box(kind="x" * 256)), "b/03.jpg": image_bytes},
    )
    outcomes_df = datasets.prepare_folder(
        spark, str(tidy), str(tmp_path / "out"), ALL_OUTPUTS_CONFIG
    ).outcomes
    assert [row.status for row in outcomes_df.filter("stem = '03'").collect()] == [
        "key_clash"
    ] * 2


def test_run_cleans_up_checkpoint_files(spark, tidy, tmp_path):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    before = list_checkpoint_files()
    datasets.prepare_datasets(
        spark,
        str(tidy),
        "",
        str(tmp_path / "out"),
        ALL_OUTPUTS_CONFIG,
        str(tmp_path / "outcomes"),
    )
    assert list_checkpoint_files() == before


def test_output_listing_includes_unexpected_file(spark, tidy, tmp_path):
    output = write_tree(tmp_path / "out", {"crops/_stray.jpg": b""})
    datasets.prepare_folder(spark, str(tidy), output, ALL_OUTPUTS_CONFIG)
    assert (
        keyed(outputs.describe_folder(spark, output)).keys() == read_tree(output).keys()
    )


def test_resume_processes_only_pending_samples(spark, tidy, tmp_path):
    def resume():
        report = datasets.resume_pending(
            spark,
            str(tidy),
            "",
            output,
            list_objects(spark, output),
            ALL_OUTPUTS_CONFIG,
        )
        return keyed(report.outcomes.select("stem", "reason", "status"))

    output = write_tree(tmp_path / "out", {"notes": ""})
    late_image = (tidy / "05.jpg").read_bytes()
    (tidy / "05.jpg").unlink()
    assert len(resume()) == 11
    write_tree(tidy, {"05.jpg": late_image, "06.json": annotation(6)})
    write_tree(tidy, {"b/07.json": annotation(70), "b/07.jpg": late_image})
    Path(output, "segmentation/images/08.jpg").write_bytes(b"")
    assert resume() == {
        "05": ("new", "ok"),
        "06": ("stale", "ok"),
        "07": ("stale", "key_clash"),
        "08": ("unfinished", "ok"),
    }
    (tidy / "b/07.json").unlink()
    assert resume() == {}


def test_sample_interrupted_between_last_two_writes_stays_pending(
    spark, tidy, tmp_path
):
    output = write_tree(tmp_path / "out", {"segmentation/labels/00.json": "current"})
    output_objects_df = list_objects(spark, output)
    labels_path = Path(output, "segmentation/labels/00.json")
    labels_path.unlink()
    labels_path.mkdir()
    with pytest.raises((PySparkException, Py4JJavaError)):
        datasets.resume_pending(
            spark, str(tidy), "00", output, output_objects_df, ALL_OUTPUTS_CONFIG
        )
    assert not Path(output, "segmentation/images/00.jpg").exists()


def test_validate_outputs_detects_missing_and_corrupt_files(spark, tidy, tmp_path):
    output = tmp_path / "out"
    outcomes_df = datasets.prepare_folder(
        spark, str(tidy), str(output), ALL_OUTPUTS_CONFIG
    ).outcomes
    assert (
        outputs.validate_outputs(outcomes_df, str(output), TARGET_SIZE).collect() == []
    )

    output_files = read_tree(output)
    # Synthetic corrupt files, each paired with its expected finding.
    corrupt_files = {
        "crops/class 2/2_1.jpg": (b"", "empty"),
        "segmentation/images/04.jpg": (
            output_files["segmentation/images/04.jpg"][:-9],
            "unreadable",
        ),
        "segmentation/images/05.jpg": (
            output_files["crops/class 5/5_1.jpg"],
            "wrong_size",
        ),
        "segmentation/labels/06.json": (
            output_files["segmentation/labels/06.json"][:-9],
            "unreadable",
        ),
        "segmentation/labels/07.json": (annotation(7, box(x=44)), "off_canvas"),
        "segmentation/labels/08.json": (
            annotation(8, box(x=43), box(height=0)),
            "collapsed",
        ),
    }
    write_tree(output, {key: content for key, (content, _) in corrupt_files.items()})
    (output / "crops/class 3/3_1.jpg").unlink()
    expected = [(key, finding) for key, (_, finding) in corrupt_files.items()]
    actual = outputs.validate_outputs(outcomes_df, str(output), TARGET_SIZE).collect()
    assert sorted(actual) == sorted([*expected, ("crops/class 3/3_1.jpg", "missing")])


def test_outcomes_do_not_overwrite_unrelated_directory(spark, tidy, tmp_path):
    before = read_tree(tidy)
    with pytest.raises(FileExistsError):
        datasets.prepare_folder(
            spark, str(tidy), str(tmp_path / "out"), ALL_OUTPUTS_CONFIG, str(tidy)
        )
    assert read_tree(tidy) == before


def test_missing_inventory_files_do_not_fail_other_samples(spark, tidy, tmp_path):
    keys = ["01.json", "gone.json", "../in/02.json", "a//b.json", "x" * 300 + ".json"]
    inventory_df = spark.createDataFrame([(key,) for key in keys], "object_key string")
    report = datasets.prepare_collection(
        from_inventory(inventory_df, str(tidy)), str(tmp_path / "out")
    )
    status_by_path = dict(report.outcomes.select("path", "status").collect())
    assert status_by_path == dict(
        zip(keys, ["ok", "no_image", "no_image", "no_image", "read_refused"])
    )


def test_batches_and_splits_match_single_pass_output(spark, odd_dir, tmp_path):
    collection = from_tables(spark, odd_dir)
    baseline_dir, batched_dir, split_dir = (
        str(tmp_path / name) for name in ("whole", "batched", "split")
    )
    expected = sorted(
        datasets.prepare_collection(
            collection, baseline_dir, SEGMENTATION_CONFIG
        ).outcomes.collect()
    )

    report = batches.prepare_in_batches(
        collection, batched_dir, str(tmp_path / "ledger"), 7, SEGMENTATION_CONFIG
    )
    assert sorted(report.outcomes.drop("batch_id").collect()) == expected
    batch_ids = [row.batch_id for row in report.outcomes.orderBy("path").collect()]
    assert batch_ids == [index // 7 for index in range(len(expected))]

    split_dfs = [
        batches.prepare_in_splits(
            collection, split_dir, [1, 2, 1], 5, split_ids, SEGMENTATION_CONFIG
        ).outcomes
        for split_ids in ([1], [0, 2])
    ]
    assert {row.split_id for row in split_dfs[0].collect()} == {1}
    assert (
        sorted(split_dfs[0].union(split_dfs[1]).drop("split_id").collect()) == expected
    )
    assert read_tree(baseline_dir) == read_tree(batched_dir) == read_tree(split_dir)


def test_restart_after_failure_skips_completed_batches(spark, tidy, tmp_path):
    def run_batches(name):
        collection = from_folder(spark, str(tidy))
        output = str(tmp_path / name)
        ledger_dir = str(tmp_path / f"{name}-ledger")
        return batches.prepare_in_batches(
            collection, output, ledger_dir, 1, ALL_OUTPUTS_CONFIG
        )

    blocking_file = tmp_path / "out/crops/class 11"
    write_tree(
        blocking_file.parent,
        {blocking_file.name: "a file where the last batch needs a folder"},
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_batches("out")
    completed_ids = [
        int(path.stem[-2:]) for path in (tmp_path / "out-ledger").glob("batch-*")
    ]
    assert completed_ids and 11 not in completed_ids

    blocking_file.unlink()
    images = [
        tmp_path / f"out/segmentation/images/{batch_id:02}.jpg"
        for batch_id in completed_ids
    ]
    for image in images:
        os.utime(image, (0, 0))
    resumed_report = run_batches("out")
    baseline_report = run_batches("unbroken")
    assert all(image.stat().st_mtime == 0 for image in images)
    assert sorted(resumed_report.outcomes.collect()) == sorted(
        baseline_report.outcomes.collect()
    )
    assert read_tree(tmp_path / "out") == read_tree(tmp_path / "unbroken")


def test_rerun_processes_only_late_arriving_image(spark, tidy, tmp_path, monkeypatch):
    def run_batches():
        output = str(tmp_path / "out")
        ledger_dir = str(tmp_path / "ledger")
        return batches.prepare_in_batches(
            from_folder(spark, str(tidy)), output, ledger_dir, 5, SEGMENTATION_CONFIG
        )

    monkeypatch.setattr(batches, "BATCHES_PER_JOB", 2)
    late_image = (tidy / "06.jpg").read_bytes()
    (tidy / "06.jpg").unlink()
    assert run_batches().errors == ["ERROR en 06: no image at 06.jpg"]
    existing_files = list(tmp_path.glob("out/segmentation/*/*"))
    for file in existing_files:
        os.utime(file, (0, 0))
    (tidy / "06.jpg").write_bytes(late_image)
    assert run_batches().succeeded == 12 and len(read_tree(tmp_path / "out")) == 24
    assert {file.stat().st_mtime for file in existing_files} == {0}


def test_rerun_reprocesses_only_batch_with_changed_annotation(spark, tidy, tmp_path):
    def run_and_get_written_ids():
        for image in tmp_path.glob("out/segmentation/images/*"):
            os.utime(image, (0, 0))
        collection = from_folder(spark, str(tidy))
        output = str(tmp_path / "out")
        ledger_dir = str(tmp_path / "ledger")
        assert (
            batches.prepare_in_batches(
                collection, output, ledger_dir, 5, SEGMENTATION_CONFIG
            ).succeeded
            == 12
        )
        images = tmp_path.glob("out/segmentation/images/*")
        return sorted(int(image.stem) for image in images if image.stat().st_mtime > 0)

    assert run_and_get_written_ids() == list(range(12))
    assert run_and_get_written_ids() == []
    (tidy / "11.json").write_bytes(annotation(11))
    assert run_and_get_written_ids() == [10, 11]


@pytest.mark.parametrize("crops", [True, False])
def test_payloads_match_output_files(spark, tidy, tmp_path, crops):
    collection = from_folder(spark, str(tidy))
    config = OutputConfig(crops=crops)
    datasets.prepare_collection(collection, str(tmp_path / "out"), config)
    output_files = read_tree(tmp_path / "out")
    payload = keyed(payloads.encode_payloads(collection, config))["05.json"]
    assert payload == (
        "05",
        True,
        output_files["segmentation/labels/05.json"].decode(),
        output_files["segmentation/images/05.jpg"],
        [output_files["crops/class 5/5_1.jpg"]] if crops else [],
        None,
    )


def test_crop_table_is_partitioned_by_class_and_overwritten_on_rerun(
    spark, tidy, tmp_path
):
    table = tmp_path / "crops"
    payloads.save_crop_table(from_folder(spark, str(tidy)), str(table))
    crops_df = payloads.save_crop_table(from_folder(spark, str(tidy), "1"), str(table))
    assert sorted(row.path for row in crops_df.collect()) == ["10.json", "11.json"]
    assert {path.name for path in table.glob("*=*")} == {
        "class_folder=class 10",
        "class_folder=class 11",
    }


def test_crop_table_round_trips_class_names(spark, tidy, tmp_path):
    classes = [
        "x" * 250,
        "x" * 3000,
        "__HIVE_DEFAULT_PARTITION__",
        "\u83cc",
        "\u5b57",
        "07",
    ]
    (tidy / "00.json").write_bytes(annotation(0, *(box(1, name) for name in classes)))
    crops_df = payloads.save_crop_table(
        from_folder(spark, str(tidy), "00"), str(tmp_path / "crops")
    )
    assert [row["class"] for row in crops_df.orderBy("pos").collect()] == classes
    assert len(list(tmp_path.glob("crops/*=*"))) == len(classes)


@pytest.mark.parametrize(
    "choices",
    [
        {"crops": False, "segmentation": False},
        {"target_size": (0, 1)},
        {"source_size": (1, 0)},
    ],
)
def test_rejects_invalid_output_config(choices):
    with pytest.raises(ValueError):
        OutputConfig(**choices)
