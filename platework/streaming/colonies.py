"""Incrementally maintain colony counts per class as annotations are uploaded and corrected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platework.operators.catalogue import (
    VERSION_COLUMNS,
    get_latest_versions,
    get_rows_to_upsert,
)
from platework.sources.keyed import KeyedTable
from platework.streaming.sinks import start


def class_counts_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the stream's output table at ``location``, with ``n_boxes`` and ``n_plates`` per ``class``."""
    return KeyedTable(spark, f"{location}/counts", ["class"])


def start_class_counts_stream(
    plates: DataFrame,
    location: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts boxes in the latest version of each path, saving totals every batch.

    A correction must retract the boxes it replaces, which streaming aggregations do not support.
    Instead, a state table stores each path's version and class counts, and each batch adjusts the
    totals by the difference between the new counts and the ones they supersede.
    """

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        spark = uploads.sparkSession
        versions = KeyedTable(spark, f"{location}/versions", ["path"]).before(batch_id)
        counts = class_counts_table(spark, location).before(batch_id)
        if versions.exists():
            upserts = get_rows_to_upsert(uploads, versions.read_near(uploads)).persist()
            deltas = _count_deltas(upserts, "tally", 1).union(
                _count_deltas(upserts, "previous.tally", -1)
            )
            deltas = deltas.unionByName(counts.read())
        else:
            upserts = get_latest_versions(uploads).persist()
            deltas = _count_deltas(upserts, "tally", 1)
        totals = deltas.groupBy("class").agg(
            F.sum("n_boxes").alias("n_boxes"), F.sum("n_plates").alias("n_plates")
        )
        try:
            versions.put(upserts.drop("previous"))
            counts.put_only(totals.filter(F.col("n_boxes") > 0))
        finally:
            upserts.unpersist()

    return start(
        _count_boxes_by_class(plates).writeStream.foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )


def _count_boxes_by_class(plates: DataFrame) -> DataFrame:
    """Return each upload's path and version, with its box counts per class in ``tally``."""

    def count_class(class_name: Column) -> Column:
        n_boxes = F.size(
            F.filter("box_classes", lambda box_class: box_class.eqNullSafe(class_name))
        )
        return F.struct(class_name.alias("class"), n_boxes.alias("n_boxes"))

    class_counts = F.transform(F.array_distinct("box_classes"), count_class)
    with_classes = plates.withColumn("box_classes", F.col("labels.class"))
    return with_classes.select("path", *VERSION_COLUMNS, class_counts.alias("tally"))


def _count_deltas(versions: DataFrame, counts_col: str, sign: int) -> DataFrame:
    return versions.select(F.inline(counts_col)).select(
        "class",
        (F.col("n_boxes") * sign).alias("n_boxes"),
        F.lit(sign).alias("n_plates"),
    )
