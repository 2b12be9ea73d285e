"""Load and save file-based tables on disk or in an object store."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from platework import storage
from platework.schemas import BOX_SCHEMA, PLATE_SCHEMA

# A data directory with this prefix refers to a database in the session catalog instead of a path.
CATALOG_PREFIX = "catalog:"

# Files produced by a Spark write: data files, commit markers and their checksums.
_TABLE_FILE = re.compile(
    r"\.?(part-\d+-.*|_SUCCESS|_(common_)?metadata)(\.crc)?|_temporary|\.spark-staging-.*",
    re.DOTALL,
)
_PARTITION_FOLDER = re.compile(r"\w+=.*", re.DOTALL)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a data directory, or from ``catalog:<database>`` with bucketing preserved."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(storage.escape_glob(table_path(data_dir, name)))


def load_plates(
    spark: SparkSession, data_dir: str, box_fields: Sequence[str]
) -> DataFrame:
    """Read the ``plates`` table, pruning each box struct to ``box_fields``.

    Without an explicit schema, Spark reads every field of an exploded struct once two or more are used.
    """
    labels = StructField(
        "labels", ArrayType(StructType([BOX_SCHEMA[name] for name in box_fields]))
    )
    schema = StructType(
        [labels if column.name == labels.name else column for column in PLATE_SCHEMA]
    )
    return spark.read.schema(schema).parquet(
        storage.escape_glob(table_path(data_dir, "plates"))
    )


def save_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and return a DataFrame that reads it back.

    Spark deletes everything at a location it overwrites, so this raises ``FileExistsError`` if the
    location contains anything other than a single Spark-written table.
    """
    _check_safe_to_overwrite(df.sparkSession, location)
    writer = df.write.format(file_format).partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").mode("overwrite").save(location)
    reader = df.sparkSession.read.format(file_format).schema(df.schema)
    return reader.load(storage.escape_glob(location)).select(*df.columns)


def _check_safe_to_overwrite(spark: SparkSession, location: str) -> None:
    for name in storage.list_names_descending(spark, location):
        if _PARTITION_FOLDER.fullmatch(name) and storage.is_folder(
            spark, f"{location}/{name}"
        ):
            _check_safe_to_overwrite(spark, f"{location}/{name}")
        elif not _TABLE_FILE.fullmatch(name):
            raise FileExistsError(
                f"{location} is not a table to replace: it holds {name}"
            )
