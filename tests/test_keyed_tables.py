"""Tests for keyed table upserts and for merging annotation uploads into a keyed table."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platework.jobs import labels
from platework.sources.keyed import KeyedTable
from platework.sources.tables import load_table
from tests.support.compare import final_plan, keyed, read_rows, settings


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table [1]"), ["key"], rewrite_every=3)


@pytest.fixture
def entries(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


def test_upserts_keep_latest_value_across_compactions(table, entries):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    expected = {}
    for update in [
        {"a": 1, None: 1},
        {},
        {None: 2, "b": 2},
        {"a": 3},
        {"b": None},
        {"b": 5, "": 5},
    ]:
        table.put(entries(update))
        expected |= update
        assert keyed(table.read()) == {key: (value,) for key, value in expected.items()}


def test_cleanup_removes_only_superseded_updates_from_current_process(table, entries):
    entries({"a": 0}).write.parquet(f"{table.location}/000000000000-whole")
    for value in range(1, 8):
        table.put(entries({"b": value}))
    assert sorted(int(name[:12]) for name in os.listdir(table.location)) == [0, 6, 7]
    assert dict(table.read().collect()) == {"a": 0, "b": 7}


def test_unrequested_keys_are_filtered_before_shuffle(spark, table, entries):
    table.put(entries({"a": 1, "b": 1, None: 1}))
    lookup_keys_df = entries({"b": 0, None: 0, "absent": 0})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in final_plan(table.read_near(lookup_keys_df))
    table.put(entries({"a": 2, "b": 2}))
    assert dict(table.read_near(lookup_keys_df).collect()) == {"b": 2, None: 1}


def test_failed_upsert_preserves_existing_data(table, entries):
    table.put(entries({"a": 1, "b": 1}))
    failing_col = F.when(F.col("key") == "c", F.raise_error("stopped")).otherwise(
        F.col("value")
    )
    with pytest.raises(PySparkException):
        table.put(entries({"a": 2, "c": 2}).withColumn("value", failing_col))
    assert dict(table.read().collect()) == {"a": 1, "b": 1}
    table.put(entries({"b": 3}))
    assert dict(table.read().collect()) == {"a": 1, "b": 3}


def test_only_latest_version_can_be_replayed(table, entries):
    table.before(0).put(entries({"a": 1}))
    table.before(1).put(entries({"a": 2, "first attempt": 2}))
    assert dict(table.before(1).read().collect()) == {"a": 1}
    table.before(1).put(entries({"b": 2}))
    assert dict(table.read().collect()) == {"a": 1, "b": 2}
    with pytest.raises(ValueError, match="already past"):
        table.before(0)


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 0)])
def test_upsert_labels_keeps_latest_version_regardless_of_batch_order(
    spark, odd_dir, tmp_path, order
):
    plates_df = load_table(spark, odd_dir, "plates")
    for batch_id in order:
        labels.upsert_labels(
            plates_df.filter(F.col("upload_id") % 3 == batch_id), str(tmp_path)
        )

    def halve_field(box, field):
        return None if box is None or box[field] is None else int(box[field] / 2)

    uploads = sorted(
        read_rows(odd_dir, "plates"),
        key=lambda row: (row["modified_at"], row["upload_id"]),
    )
    expected = {
        row["path"]: (
            row["upload_id"],
            *(
                [halve_field(box, field) for box in row["labels"] or []]
                for field in ("x", "height")
            ),
        )
        for row in uploads
    }
    stored_df = labels.get_label_table(spark, str(tmp_path)).read()
    assert (
        keyed(stored_df.select("path", "upload_id", "labels.x", "labels.height"))
        == expected
    )
