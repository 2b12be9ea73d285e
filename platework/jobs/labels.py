"""Keep a table of rescaled annotations up to date as corrected versions are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.functions import boxes
from platework.functions.boxes import ASSUMED_SOURCE_SIZE, TARGET_SIZE, Size
from platework.operators.catalogue import (
    VERSION_COLUMNS,
    get_latest_versions,
    get_rows_to_upsert,
)
from platework.sources.keyed import KeyedTable


def get_label_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table at ``location`` that holds the latest annotation for each path."""
    return KeyedTable(spark, location, ["path"])


def upsert_labels(
    plates_df: DataFrame,
    location: str,
    source_size: Size = ASSUMED_SOURCE_SIZE,
    target_size: Size = TARGET_SIZE,
) -> None:
    """Upsert the rows of ``plates_df`` that are new, or newer than the stored row for their path.

    Batches may arrive out of order or be replayed. Only the key and version columns of the stored table
    are read, only rows matching the batch's paths are shuffled, and only inserts and updates are written.
    """
    table = get_label_table(plates_df.sparkSession, location)
    if table.exists():
        upserts_df = get_rows_to_upsert(
            plates_df, table.read_near(plates_df).select("path", *VERSION_COLUMNS)
        ).drop("previous")
    else:
        upserts_df = get_latest_versions(plates_df)
    table.put(
        upserts_df.withColumn(
            "labels", boxes.rescale_labels(F.col("labels"), source_size, target_size)
        )
    )
