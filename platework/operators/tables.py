"""General-purpose helpers for multi-step DataFrame operations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of numeric columns in one pass.

    Unlike ``DataFrame.describe``, this returns one row per column and keeps the statistics numeric.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.avg(name).cast("double").alias("mean"),
            F.stddev_samp(name).alias("stddev"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def run_sql(
    spark: SparkSession, sql_text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``sql_text`` with each DataFrame in ``tables`` available by name.

    The names are bound as CTEs, so they neither replace session views nor leave temp views behind.
    """
    query = sql_text.strip().removesuffix(";")
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{table_{n}}})" for n, name in enumerate(tables)
    )
    table_args = {f"table_{n}": df for n, df in enumerate(tables.values())}
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **table_args)


def map_with_errors(
    df: DataFrame, column: str, func: Callable[[Any], Any], result_type: DataType
) -> DataFrame:
    """Apply the Python function ``func`` to ``column``, adding ``result`` and ``error`` columns.

    An exception, or a value that does not match ``result_type``, is recorded in the row's ``error``
    without failing the job. Only ``column`` is serialized to Python, in Arrow batches.
    """
    output_schema = StructType().add("result", result_type).add("error", StringType())
    arrow_type = to_arrow_type(output_schema)

    def try_apply(value: Any) -> pa.Scalar:
        try:
            return pa.scalar({"result": func(value)}, arrow_type)
        except Exception as exc:
            return pa.scalar({"error": f"{type(exc).__name__}: {exc}"}, arrow_type)

    @F.arrow_udf(output_schema)
    def try_apply_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(try_apply, batch.to_pylist()), arrow_type)

    result_df = df.withColumn(
        "_outcome", try_apply_batches.asNondeterministic()(column)
    )
    return result_df.select("*", "_outcome.*").drop("_outcome")
