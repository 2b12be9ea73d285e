"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from platework.jobs import batches, datasets
from platework.operators import graph, inventory
from platework.operators.samples import (
    OutputConfig,
    validate_samples,
    render_samples,
    save_samples,
)
from platework.plans import files, flowers, plates, runs, store
from platework.scratch import materialize
from platework.sources import collection, folders
from platework.sources.collection import ImageFolder, ImageTable, from_tables
from platework.sources.tables import load_table
from tests.support.compare import final_plan, keyed, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_OUTPUT_CONFIG = OutputConfig(target_size=(8, 8), crops=False)


@pytest.fixture(scope="module")
def samples(spark, odd_dir):
    return materialize(
        validate_samples(
            load_table(spark, odd_dir, "annotation_files"), OutputConfig()
        ),
        "s",
    )


@pytest.fixture(scope="module")
def wide_images(spark, odd_dir):
    n_files = spark.sparkContext.defaultParallelism * 4
    return materialize(
        load_table(spark, odd_dir, "image_files").repartition(n_files), "images"
    )


def explain_string(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return df._jdf.queryExecution().explainString(mode)


def capture_written_tables(monkeypatch, module, writer_name):
    """Spy on a module's writer function and return a list that collects the DataFrames passed to it."""
    written_dfs = []
    write = getattr(module, writer_name)
    monkeypatch.setattr(
        module, writer_name, lambda df, path: written_dfs.append(df) or write(df, path)
    )
    return written_dfs


def get_shuffled_columns(df, exchange_pattern="Exchange"):
    inputs = re.findall(
        rf"\) {exchange_pattern}\nInput \[\d+\]: \[(.*)\]", explain_string(df)
    )
    return [name for columns in inputs for name in re.findall(r"(\w+)#", columns)]


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (plates.drop_column, "labels"),
        (plates.mean_box_size, "x:int"),
        (plates.scaled_area_by_class, "x:int"),
        (plates.approx_box_size_quantiles, "x:int"),
        (plates.annotation_mismatches, "width"),
        (plates.output_key_clashes, "width"),
        (plates.sql_class_shares, "width"),
        (plates.crop_rectangles, "class"),
        (plates.rescaled_box_faults, "class"),
        (store.verify_datasets, "width"),
        (store.missing_images, "size_bytes"),
        (runs.failures_by_background, "labels"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_scans_prune_unused_columns(spark, odd_dir, query, unread):
    schemas = re.findall(r"ReadSchema: (.*)", explain_string(query(spark, odd_dir)))
    assert schemas and unread not in "".join(schemas)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (store.count_annotation_files, "StringStartsWith(object_key,plates/)"),
        (flowers.filter_flowers, "GreaterThan(sepal_length,5.0)"),
        (flowers.join_inline_lookup, "In(species"),
        (runs.error_sample, "StringStartsWith(line,ERROR en )"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, odd_dir, query, pushed):
    assert pushed in "".join(
        re.findall(r"PushedFilters: (.*)", explain_string(query(spark, odd_dir)))
    )


@pytest.mark.parametrize("query", [store.row_ids, plates.rescale_boxes])
def test_full_table_results_avoid_single_partition(spark, odd_dir, query):
    assert "SinglePartition" not in final_plan(query(spark, odd_dir))


@pytest.mark.parametrize("query", [runs.error_sample, plates.output_key_clashes])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(query(spark, odd_dir)))


def test_filters_do_not_duplicate_annotation_parsing(spark, odd_dir):
    assert explain_string(files.output_keys(spark, odd_dir)).count("parseJson") == 1


def test_sample_is_read_decoded_and_written_in_one_jvm_stage(samples, tmp_path):
    with_images_df = ImageFolder(str(tmp_path)).attach(samples)
    results_df = save_samples(
        render_samples(with_images_df, OutputConfig()), str(tmp_path), OutputConfig()
    )
    plan = explain_string(results_df)
    assert [
        plan.count(name) for name in ("Store.Read", "Jpeg.Render", "Store.Write")
    ] == [1, 1, 1]
    assert "Python" not in plan and "image" not in get_shuffled_columns(results_df)


def test_images_are_shuffled_only_when_samples_exceed_broadcast_limit(
    spark, samples, wide_images, monkeypatch
):
    with settings(spark, NO_BROADCASTS):
        broadcast_join_df = ImageTable(wide_images).attach(samples)
        monkeypatch.setattr(collection, "BROADCAST_BYTES", 100)
        shuffle_join_df = (
            ImageTable(wide_images).attach(samples).select(*broadcast_join_df.columns)
        )
        assert "image" not in get_shuffled_columns(broadcast_join_df)
        assert "content" not in get_shuffled_columns(
            broadcast_join_df, "BroadcastExchange"
        )
        assert get_shuffled_columns(shuffle_join_df).count("image") == 1
        assert not re.search("Broadcast|Sort", final_plan(shuffle_join_df))
        assert keyed(broadcast_join_df) == keyed(shuffle_join_df)
    assert not any("width" in (row.other_keys or "") for row in samples.collect())


def test_prepare_datasets_does_not_shuffle_or_broadcast_bucketed_images(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(collection, "BROADCAST_BYTES", 0)
    written_dfs = capture_written_tables(monkeypatch, datasets, "save_table")
    spark.sql("CREATE DATABASE lab")
    for name in ("annotation_files", "image_files"):
        load_table(spark, odd_dir, name).write.bucketBy(8, "path").saveAsTable(
            f"lab.{name}"
        )
    with settings(spark, NO_BROADCASTS):
        assert datasets.prepare_datasets(
            spark, "catalog:lab", "plates/", str(tmp_path), SMALL_OUTPUT_CONFIG
        ).succeeded
        exchanged_columns = get_shuffled_columns(written_dfs[0], r"\w*Exchange")
    assert "labels" in exchanged_columns and not {"image", "content", "resized"} & set(
        exchanged_columns
    )


def test_batches_shuffle_images_once_and_scan_only_their_path_range(
    spark, odd_dir, tmp_path, monkeypatch
):
    written_dfs = capture_written_tables(monkeypatch, folders, "write_files")
    output_dir = str(tmp_path / "out")
    ledger_dir = str(tmp_path / "ledger")
    with settings(spark, NO_BROADCASTS):
        batches.prepare_in_batches(
            from_tables(spark, odd_dir), output_dir, ledger_dir, 9, SMALL_OUTPUT_CONFIG
        )
        shuffled_columns = get_shuffled_columns(written_dfs[0])
    assert shuffled_columns.count("image") == 1 and not {"resized", "status"} & set(
        shuffled_columns
    )
    assert "LessThanOrEqual(path," in explain_string(written_dfs[0])


def test_single_split_filters_image_scan(spark, odd_dir, tmp_path, monkeypatch):
    written_dfs = capture_written_tables(monkeypatch, datasets, "save_table")
    batches.prepare_in_splits(
        from_tables(spark, odd_dir),
        str(tmp_path),
        [1, 1],
        only=[1],
        recipe=SMALL_OUTPUT_CONFIG,
    )
    filtered_scan_pattern = (
        r"Filter\nInput \[2\]: \[path#\d+, content#\d+\]\nCondition : .*xxhash64"
    )
    assert re.search(filtered_scan_pattern, explain_string(written_dfs[0]))


def test_pruning_arcs_preserves_partitioning(spark, odd_dir):
    def collect_arcs(network):
        return set(network.arcs.withColumn("task", F.spark_partition_id()).collect())

    with graph.open_network(load_table(spark, odd_dir, "user_links")) as network:
        pruned = network.without_arcs_from(spark.range(100, 120).toDF("user_id"))
        assert collect_arcs(pruned) == {
            arc for arc in collect_arcs(network) if arc.user_id not in range(100, 120)
        }


def test_pending_samples_uses_skew_join_for_skewed_stem(spark):
    stem_col = F.when(F.col("id") % 4 > 0, "shared").otherwise(
        F.col("id").cast("string")
    )
    key_cols = [
        F.format_string(f"plates/%d/%s{suffix}", "id", stem_col)
        for suffix in (".json", ".jpg")
    ]
    for output_template in ("images/%d.jpg", "labels/%d.json"):
        key_cols.append(F.format_string(f"output/segmentation/{output_template}", "id"))
    objects_df = spark.range(20_000).select(
        F.explode(F.array(*key_cols)).alias("object_key"),
        F.lit(1).alias("size_bytes"),
        F.timestamp_seconds("id").alias("modified_at"),
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_BROADCASTS | skew_join_conf):
        plan = final_plan(inventory.pending_samples(objects_df, "plates/", "output/"))
    assert plan.count("Join") == plan.count("Join(skew=true)") == 1
