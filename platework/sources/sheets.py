"""Read directories of UTF-8 CSV files that share the same header.

Fields are read as strings and cast here, because Spark's parser accepts ``NaN`` and ``5f`` as numbers
and its schema inference detects dates and booleans. Quoted fields may contain commas and doubled
quotes but not line breaks, so large files can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from platework import storage
from platework.sources.folders import (
    RECURSIVE_SCAN_OPTIONS,
    scan_files,
    with_relative_path,
)

_CSV_GLOB = "*.csv"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The pattern a field must match for each numeric type, ordered from narrowest to widest.
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def read_csv_files(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Recursively read the ``.csv`` files under ``root``, with the source ``path`` as the first column.

    Fields are matched by position. Extra fields are ignored; missing, empty or invalid ones become
    null. If ``schema`` is omitted, it is inferred in a separate pass.
    """
    if schema is None:
        columns = sorted(infer_types(spark, root).collect())
        schema = StructType(
            [
                StructField(row.column_name, DataType.fromDDL(row.data_type))
                for row in columns
            ]
        )
    typed_columns = (
        _cast_field(F.col(_field_name(index)), column.dataType.simpleString()).alias(
            column.name
        )
        for index, column in enumerate(schema)
    )
    return _read_text(spark, root, len(schema)).select("path", *typed_columns)


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    """Infer column types, returning ``position``, ``column_name``, ``data_type`` and ``n_values``.

    Picks the narrowest of ``int``, ``bigint``, ``double`` and ``string`` that fits every
    non-empty value across all files. Columns with no values default to ``string``. The result
    is empty if there are no files.
    """
    names = _read_header(spark, root)
    if not names:
        result_schema = (
            "position int, column_name string, data_type string, n_values bigint"
        )
        return spark.createDataFrame([], result_schema)
    types = [*_NUMERIC_PATTERNS, "string"]

    def summarize_column(index: int, name: str) -> Column:
        field = F.col(_field_name(index))
        type_ranks = [
            F.when(_cast_field(field, dtype).isNotNull(), rank)
            for rank, dtype in enumerate(types)
        ]
        widest_rank = F.coalesce(F.max(F.coalesce(*type_ranks)), F.lit(len(types) - 1))
        return F.struct(
            F.lit(index + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(types)[widest_rank].alias("data_type"),
            F.count(field).alias("n_values"),
        )

    summaries = F.array(
        *(summarize_column(index, name) for index, name in enumerate(names))
    )
    records = _read_text(spark, root, len(names))
    return records.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def _read_header(spark: SparkSession, root: str) -> list[str]:
    """Read the column names from a single file. Passing the folder would launch one task per file."""
    first_file = scan_files(spark, root, _CSV_GLOB).select("path").first()
    return _scan(spark, f"{root}/{first_file.path}").columns if first_file else []


def _read_text(spark: SparkSession, root: str, n_columns: int) -> DataFrame:
    schema = StructType(
        [StructField(_field_name(index), StringType()) for index in range(n_columns)]
    )
    return with_relative_path(_scan(spark, root, schema), root)


def _scan(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read.options(
        header=True, escape='"', pathGlobFilter=_CSV_GLOB, **RECURSIVE_SCAN_OPTIONS
    )
    return reader.csv(storage.escape_glob(root), schema)


def _field_name(index: int) -> str:
    return f"field_{index}"


def _cast_field(field: Column, data_type: str) -> Column:
    converted = field.try_cast(data_type)
    pattern = _NUMERIC_PATTERNS.get(data_type)
    return F.when(field.rlike(pattern), converted) if pattern else converted
