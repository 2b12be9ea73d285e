"""Tests for SQL over named tables, row-level Python error handling and column helpers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from platework.functions import boxes, status
from platework.operators import annotations, catalogue, inventory, photographs, tables
from platework.schemas import BOX_SCHEMA, FILE_SCHEMA
from platework.sources.tables import load_table
from tests.support.compare import keyed
from tests.support.odd_tables import INT_MAX, box
from tests.support.pictures import gradient


@pytest.mark.parametrize(
    "text",
    [
        "SELECT count(*) FROM few JOIN many USING (id);",
        "WITH both AS (SELECT id FROM few WHERE id IN (SELECT id FROM many)) SELECT count(*) FROM both",
        "SELECT count('{few}') FROM few -- braces and a closing comment",
    ],
)
def test_run_sql_resolves_named_tables_and_preserves_session_views(spark, text):
    spark.range(99).createOrReplaceTempView("few")
    views_before = spark.catalog.listTables()
    result_df = tables.run_sql(
        spark, text, {"few": spark.range(3), "many": spark.range(9)}
    )
    assert result_df.first()[0] == 3
    assert (
        spark.table("few").count() == 99 and spark.catalog.listTables() == views_before
    )
    spark.catalog.dropTempView("few")


def test_map_with_errors_captures_errors_per_row(spark):
    input_df = spark.createDataFrame(
        [("7",), ("x",), (None,), (str(2**40),)], "text string"
    )
    actual = keyed(tables.map_with_errors(input_df, "text", int, IntegerType()))
    assert actual.pop("7") == (7, None)
    assert actual["x"][1].startswith("ValueError: ") and actual[None][1].startswith(
        "TypeError: "
    )
    assert all(result is None and error for result, error in actual.values())


@pytest.mark.parametrize(
    ("source", "given", "expected"),
    [
        ((2048, 2048), (706, 2112, 39, 39), (353, 1056, 19, 19)),
        ((2048, 2048), (-3, -1, 1, 244), (-1, 0, 0, 122)),
        ((1122, 4000), (561, 3999, 1122, 3), (512, 1023, 1024, 0)),
    ],
)
def test_boxes_are_scaled_exactly_and_truncated_toward_zero(
    spark, source, given, expected
):
    boxes_df = spark.createDataFrame(
        [(box(1, "a", *given),)], f"box {BOX_SCHEMA.simpleString()}"
    )
    assert boxes_df.select(boxes.rescale_box(F.col("box"), source)).first()[0] == (
        1,
        "a",
        *expected,
    )


def test_status_lines_round_trip(spark):
    rows = [("ERROR en 1", None), ("a: b", None), ("2", ""), ("OK", "OK: a: b\nc")]
    line_col = status.format_status_line(F.col("stem"), F.col("error"))
    parsed_df = spark.createDataFrame(rows, "stem string, error string").select(
        status.parse_status_stem(line_col), status.parse_failure_message(line_col)
    )
    assert parsed_df.collect() == rows


def test_annotations_are_split_into_valid_and_rejected(spark, odd_dir):
    annotations_df = annotations.read_annotations(
        load_table(spark, odd_dir, "annotation_files")
    )
    valid, rejected = map(keyed, annotations.split_valid(annotations_df))
    assert len(valid) + len(rejected) == len(valid | rejected) == annotations_df.count()
    assert rejected["plates/bad/escape.json"] == ("unsafe_class", 2)


def test_build_work_list_accepts_custom_prefix_and_suffix(spark, odd_dir):
    keys_df = inventory.build_work_list(
        load_table(spark, odd_dir, "store_objects"), "output/", ".tmp"
    )
    assert keys_df.collect() == [("output/x.tmp", "x.tmp")]


def test_describe_compression_reads_settings_from_jpeg_headers(spark, pictures):
    settings = {"low": (30, False), "high": (92, False), "progressive": (75, True)}
    files = [
        (
            name,
            pictures.encode(gradient(16, 16), progressive=progressive, quality=quality),
        )
        for name, (quality, progressive) in settings.items()
    ]
    files.append(("cut", files[0][1][:40]))
    actual = keyed(
        photographs.describe_compression(spark.createDataFrame(files, FILE_SCHEMA))
    )
    assert actual.pop("cut")[2] and actual == {
        name: (*options, None) for name, options in settings.items()
    }


def test_box_area_stays_exact_beyond_double_precision(spark):
    labels = [box(width=INT_MAX, height=INT_MAX)]
    plates_df = spark.createDataFrame(
        [(labels,)], f"labels array<{BOX_SCHEMA.simpleString()}>"
    )
    assert catalogue.box_area_quantiles(plates_df, [50]).first().area == INT_MAX**2
