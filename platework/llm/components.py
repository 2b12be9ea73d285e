"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.llm.tables import skew_safe_left_join
from platework.scratch import materialize, temporary_scratch


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges_df`` has columns ``high`` and ``low``, with high > low. The number of steps is logarithmic in
    component size. Each step is materialized, so losing an executor recomputes only part of one step.
    """
    with temporary_scratch(edges_df.sparkSession) as persist_result:
        edges_df = materialize(edges_df, "links")
        while not _is_star_forest(edges_df):
            edges_df = materialize(
                _small_star(materialize(_large_star(edges_df), "links")), "links"
            )
        return persist_result(
            edges_df.select(F.col("high").alias("node"), F.col("low").alias("root")),
            "roots",
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each edge's ``high`` node to the minimum neighbour of ``low``, which may be a skewed join key."""
    min_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    updated_df = skew_safe_left_join(edges_df, min_df, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )
    return updated_df.distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges_df.join(_get_min_neighbours(edges_df), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("points").alias("out"), F.count("*").alias("all")
    )
    return degrees_df.filter((F.col("out") > 0) & (F.col("all") > 1)).isEmpty()
