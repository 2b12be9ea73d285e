"""Analysis of flower data with a ``species`` column and the four ``schemas.MEASUREMENT_COLUMNS``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.operators.ranking import top_rows

# Common name of each species that has one.
COMMON_NAMES = {
    "setosa": "Iris setosa",
    "versicolor": "Iris versicolor",
    "virginica": "Iris virginica",
}

LONG_SEPAL_CM = 5.0


def with_sepal_area(flowers: DataFrame) -> DataFrame:
    """Add ``sepal_area``, computed as sepal length times sepal width."""
    return flowers.withColumn(
        "sepal_area", F.col("sepal_length") * F.col("sepal_width")
    )


def filter_long_sepals(
    flowers: DataFrame, species: str, threshold_cm: float = LONG_SEPAL_CM
) -> DataFrame:
    """Return flowers that match ``species`` exactly and have sepals longer than ``threshold_cm``."""
    return flowers.filter(
        (F.col("sepal_length") > threshold_cm) & (F.col("species") == species)
    )


def longest_sepals(
    flowers: DataFrame, tie_break: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` flowers by sepal length, with a 1-based ``position``."""
    return top_rows(flowers, [F.desc_nulls_last("sepal_length"), *tie_break], limit)


def summarise_species(flowers: DataFrame) -> DataFrame:
    """Compute the flower count, mean petal length, mean sepal area and long-sepal count per species."""
    return (
        with_sepal_area(flowers)
        .groupBy("species")
        .agg(
            F.count("*").alias("n_flowers"),
            F.avg("petal_length").alias("avg_petal_length"),
            F.avg("sepal_area").alias("avg_sepal_area"),
            F.count_if(F.col("sepal_length") > LONG_SEPAL_CM).alias("n_long_sepals"),
        )
    )


def with_common_names(df: DataFrame) -> DataFrame:
    """Inner join with ``COMMON_NAMES``, returning ``species`` and ``common_name`` as the first columns."""
    lookup = pa.table(
        {"species": list(COMMON_NAMES), "common_name": list(COMMON_NAMES.values())}
    )
    matching_rows = df.filter(F.col("species").isin(*COMMON_NAMES))
    return F.broadcast(df.sparkSession.createDataFrame(lookup)).join(
        matching_rows, "species"
    )
