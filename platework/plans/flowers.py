"""Basic DataFrame queries on ``flowers``: select, derive, filter, group, sort and join."""

from pyspark.sql import DataFrame, SparkSession

from platework.operators import flowers, tables
from platework.schemas import MEASUREMENT_COLUMNS
from platework.sources.tables import load_table

_NAMED_COLUMNS = ("flower_id", "species", "common_name", "sepal_length", "petal_length")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each flower's sepal length, petal length and species."""
    return _load_flowers(spark, data_dir).select(
        "sepal_length", "petal_length", "species"
    )


SELECT_COLUMNS_SQL = "SELECT sepal_length, petal_length, species FROM flowers"


def derive_sepal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's sepal length, width and area (length times width)."""
    with_area_df = flowers.with_sepal_area(_load_flowers(spark, data_dir))
    return with_area_df.select("flower_id", "sepal_length", "sepal_width", "sepal_area")


DERIVE_SEPAL_AREA_SQL = """
    SELECT flower_id, sepal_length, sepal_width, sepal_length * sepal_width AS sepal_area FROM flowers
"""


def filter_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the setosa flowers with sepals longer than 5 cm."""
    return flowers.filter_long_sepals(_load_flowers(spark, data_dir), "setosa")


FILTER_FLOWERS_SQL = (
    "SELECT * FROM flowers WHERE sepal_length > 5.0 AND species = 'setosa'"
)


def mean_petal_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flower count and mean petal length per species."""
    summary_df = flowers.summarise_species(_load_flowers(spark, data_dir))
    return summary_df.select("species", "n_flowers", "avg_petal_length")


MEAN_PETAL_LENGTH_SQL = """
    SELECT species, count(*) AS n_flowers, avg(petal_length) AS avg_petal_length
    FROM flowers
    GROUP BY species
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measurement."""
    return tables.describe_columns(_load_flowers(spark, data_dir), MEASUREMENT_COLUMNS)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean,
        stddev_samp({name}) AS stddev, min({name}) AS min_value, max({name}) AS max_value
    FROM flowers
    """ for name in MEASUREMENT_COLUMNS)


def first_rows(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Preview the first ``limit`` flowers, ordered by ID."""
    return _load_flowers(spark, data_dir).orderBy("flower_id").limit(limit)


FIRST_ROWS_SQL = "SELECT * FROM flowers ORDER BY flower_id LIMIT 20"


def longest_sepals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five flowers with the longest sepals."""
    longest_df = flowers.longest_sepals(
        _load_flowers(spark, data_dir), tie_break=["flower_id"]
    )
    return longest_df.select("position", "flower_id", "sepal_length", "species")


LONGEST_SEPALS_SQL = """
    SELECT (row_number() OVER (ORDER BY sepal_length DESC NULLS LAST, flower_id))::INT AS position,
        flower_id, sepal_length, species
    FROM flowers
    QUALIFY position <= 5
"""


def join_inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flowers to their common names using the three-row inline lookup table."""
    return flowers.with_common_names(_load_flowers(spark, data_dir)).select(
        *_NAMED_COLUMNS
    )


JOIN_INLINE_LOOKUP_SQL = """
    SELECT flower_id, species, 'Iris ' || species AS common_name, sepal_length, petal_length
    FROM flowers
    WHERE species IN ('setosa', 'versicolor', 'virginica')
"""


def join_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flowers to every matching row of the stored ``species_names`` lookup table.

    No join hint is used: Spark broadcasts the lookup if its measured size is under the threshold,
    and otherwise splits the skewed partitions of frequent species.
    """
    names_df = load_table(spark, data_dir, "species_names")
    return (
        _load_flowers(spark, data_dir).join(names_df, "species").select(*_NAMED_COLUMNS)
    )


JOIN_SPECIES_NAMES_SQL = """
    SELECT flower_id, species, common_name, sepal_length, petal_length
    FROM flowers JOIN species_names USING (species)
"""


def _load_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flowers")
