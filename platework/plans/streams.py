"""Streaming queries that process all available rows of a table and return the result written to the sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platework import schemas
from platework.operators.sales import totals_by_product
from platework.plans.plates import LATEST_PLATES_SQL
from platework.plans.store import SOURCE_PREFIX
from platework.scratch import scratch_path
from platework.sources.keyed import KeyedTable
from platework.sources.tables import table_path
from platework.streaming import aggregates, colonies, pairs
from platework.streaming.sinks import keep_current
from platework.streaming.sources import stream_table


def stream_pair_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bucket inventory and return the emitted annotation-image pairs."""
    objects_df = _read_stream(
        spark, data_dir, "store_objects", schemas.STORE_OBJECT_SCHEMA
    )
    output_path = scratch_path(spark, "pairs")
    pairs.start_pairing_stream(
        objects_df, SOURCE_PREFIX, output_path, scratch_path(spark, "progress")
    ).awaitTermination()
    return pairs.read_emitted_pairs(spark, output_path).drop("batch")


STREAM_PAIR_SIDECARS_SQL = """
    SELECT a.object_key AS annotation_key, i.object_key AS image_key,
        greatest(a.modified_at, i.modified_at) AS ready_at,
        epoch_us(i.modified_at) - epoch_us(a.modified_at) AS gap_us
    FROM store_objects a JOIN store_objects i ON i.object_key = a.object_key[:-6] || '.jpg'
    WHERE starts_with(a.object_key, 'plates/') AND ends_with(a.object_key, '.json')
"""


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads and corrections and return the final colony counts per class."""
    plates_df = _read_stream(spark, data_dir, "plates", schemas.PLATE_SCHEMA)
    output_path = scratch_path(spark, "colonies")
    colonies.start_class_counts_stream(
        plates_df, output_path, scratch_path(spark, "progress")
    ).awaitTermination()
    return colonies.class_counts_table(spark, output_path).read()


STREAM_CLASS_COUNTS_SQL = f"""
    SELECT box.class AS class, count(*) AS n_boxes, count(DISTINCT path) AS n_plates
    FROM (SELECT path, unnest(labels) AS box FROM ({LATEST_PLATES_SQL}))
    GROUP BY box.class
"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the final success and failure counts per run and 10-minute window."""
    log_df = _read_stream(spark, data_dir, "run_log", schemas.LOG_LINE_SCHEMA)
    return _run_to_completion(aggregates.run_progress(log_df), "run_id", "period_start")


STREAM_RUN_PROGRESS_SQL = """
    SELECT run_id, time_bucket(INTERVAL 10 MINUTE, logged_at) AS period_start,
        count(*) FILTER (starts_with(line, 'OK: ')) AS n_ok,
        count(*) FILTER (starts_with(line, 'ERROR en ')) AS n_failed
    FROM run_log
    WHERE logged_at IS NOT NULL
    GROUP BY run_id, period_start
    HAVING n_ok + n_failed > 0
"""


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the final totals per product."""
    return _run_to_completion(
        totals_by_product(
            _read_stream(spark, data_dir, "shop_sales", schemas.SALE_SCHEMA)
        ),
        "product",
    )


def _read_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table_name), schema)


def _run_to_completion(aggregated_df: DataFrame, *key_cols: str) -> DataFrame:
    spark = aggregated_df.sparkSession
    sink_table = KeyedTable(spark, scratch_path(spark, "current"), key_cols)
    keep_current(
        aggregated_df, sink_table, scratch_path(spark, "progress")
    ).awaitTermination()
    return sink_table.read()
