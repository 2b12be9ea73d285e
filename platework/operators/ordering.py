"""Global ordering of DataFrames too large for a single task: consecutive row ids and ordered lists."""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.scratch import materialize


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame materialized in sorted range partitions.

    Partition ``n`` starts at row id ``first_ids[n]`` and monotonic id ``first_places[n]``.
    """

    ranked: DataFrame
    name: str
    first_ids: list[int]
    first_places: list[int]

    def all(self) -> DataFrame:
        """Return all rows with their ids."""
        return self._with_ids(self.ranked)

    def between(self, low: int, high: int) -> DataFrame:
        """Return the rows with ids in ``[low, high)``. Predicate pushdown skips rows outside the range."""
        monotonic_id = F.col("_place")
        return self._with_ids(
            self.ranked.filter(
                (monotonic_id >= self._place(low)) & (monotonic_id < self._place(high))
            )
        )

    def _place(self, row_id: int) -> int:
        partition_id = max(bisect_right(self.first_ids, row_id) - 1, 0)
        return min(
            self.first_places[partition_id] + row_id - self.first_ids[partition_id],
            2**63 - 1,
        )

    def _with_ids(self, df: DataFrame) -> DataFrame:
        offsets = [
            row_id - monotonic_id
            for row_id, monotonic_id in zip(self.first_ids, self.first_places)
        ]
        offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
            F.col("_range")
        ]
        return df.withColumn(self.name, F.col("_place") + offset).drop(
            "_range", "_place"
        )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], id_col: str = "row_id", start: int = 0
) -> NumberedRows:
    """Assign stable, consecutive row ids in ascending order of ``order_cols``, with nulls first.

    Each task sorts and numbers one range partition, offset by the row counts of earlier partitions.
    Tied rows get consecutive ids in arbitrary order. The sorted partitions are materialized immediately
    because Spark samples the range boundaries and would choose different ones on recomputation.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    ranked = materialize(
        sort_in_ranges(df, order_cols).withColumns(position_cols), "ranked"
    )
    # Collects only one row per partition, regardless of the input size.
    stats_rows = ranked.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    partition_stats = {row[0]: row[1:] for row in stats_rows}

    first_ids, first_monotonic_ids = [], []
    for partition_id in range(max(partition_stats, default=0) + 1):
        n_rows, first_monotonic_id = partition_stats.get(partition_id, (0, 0))
        first_ids.append(start)
        first_monotonic_ids.append(first_monotonic_id)
        start += n_rows
    return NumberedRows(ranked, id_col, first_ids, first_monotonic_ids)


def with_row_ids(
    df: DataFrame, order_cols: Sequence[str], id_col: str = "row_id", start: int = 0
) -> DataFrame:
    """Add consecutive row ids using ``number_rows``."""
    return number_rows(df, order_cols, id_col, start).all()


def concat_value_chunks(
    df: DataFrame, key_col: str, order_col: str, value_col: str, separator: str = ","
) -> DataFrame:
    """Concatenate each key's non-null values into string chunks, sorted by ascending numeric ``order_col``.

    Return the key, ``piece`` (the chunk's sort key), ``n_values`` and ``values``. ``order_col`` is split into
    as many quantile buckets as there are shuffle partitions, spreading a hot key across all tasks. A frequent
    sort value becomes a bucket boundary, and rows tied on a boundary stay split by input partition.
    """
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.approxQuantile(
        order_col, [i / n_buckets for i in range(n_buckets)], 0.1 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="range"
    ).transform(df[key_col, order_col, value_col])
    is_boundary = F.col(order_col).cast("double").isin(bounds)
    tie_breaker = F.when(is_boundary, F.struct(order_col, F.spark_partition_id()))
    chunk_key = F.struct(
        "range", (~is_boundary).alias("past_bound"), tie_breaker.alias("tie")
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct(order_col, value_col)))
    return (
        bucketed.withColumn("range", F.col("range").cast("int"))
        .withColumn("piece", chunk_key)
        .groupBy(key_col, "piece")
        .agg(
            F.count(value_col).alias("n_values"),
            F.array_join(
                sorted_entries[value_col].cast("array<string>"), separator
            ).alias("values"),
        )
    )


def concat_values_by_key(
    df: DataFrame, key_col: str, order_col: str, value_col: str, separator: str = ","
) -> DataFrame:
    """Return one row per key with ``n_values`` and its non-null ``values`` concatenated by ``order_col``.

    Hot keys are sorted and formatted across many tasks; only the resulting strings are merged into one row.
    Spark limits strings to 2 GB, so use ``concat_value_chunks`` if a result may be larger.
    """
    chunk = F.when(F.col("n_values") > 0, F.struct("piece", "values"))
    sorted_chunks = F.sort_array(F.collect_list(chunk))
    return (
        concat_value_chunks(df, key_col, order_col, value_col, separator)
        .groupBy(key_col)
        .agg(
            F.sum("n_values").alias("n_values"),
            F.array_join(sorted_chunks["values"], separator).alias("values"),
        )
    )


def sort_in_ranges(
    df: DataFrame, order_cols: Sequence[str], max_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally by range partitioning, using at most ``max_partitions`` partitions if given.

    The input partition id breaks ties, so even large groups of equal rows are spread across tasks. Unlike
    a random salt, it stays the same when a task is retried.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            *([max_partitions] if max_partitions else []), *order_cols, "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(*order_cols)
    )
