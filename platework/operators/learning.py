"""Least squares regression and random forest classification on DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-10

# The training partition count depends only on the row count, so models are reproducible across clusters.
ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 8

# Every tree node stores a count per class, so label columns with a higher cardinality are rejected.
MAX_LABELS = 10_000


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters and seed."""

    trees: int = 20
    depth: int = 8
    seed: int = 42


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Regress ``label_col`` on ``feature_cols`` with an intercept, skipping rows with missing values.

    Return one row per ``term`` with its ``coefficient`` and the overall ``n_rows`` and ``rmse``. If the
    solution is not unique, the coefficients and ``rmse`` are null, whereas MLlib would pick one solution.
    """
    complete_rows = df.select(*feature_cols, label_col).dropna()
    solution = _solve_coefficients(complete_rows, feature_cols, label_col) or [None] * (
        len(feature_cols) + 1
    )
    intercept, *slopes = coefficients = [
        F.lit(value).cast("double") for value in solution
    ]
    prediction = sum(
        (slope * F.col(name) for slope, name in zip(slopes, feature_cols)), intercept
    )
    terms = [
        F.struct(F.lit(term).alias("term"), coefficient.alias("coefficient"))
        for term, coefficient in zip(["intercept", *feature_cols], coefficients)
    ]
    rmse = F.sqrt(F.avg((F.col(label_col) - prediction) ** 2))
    metrics = complete_rows.agg(F.count("*").alias("n_rows"), rmse.alias("rmse"))
    return metrics.select(F.inline(F.array(*terms)), "n_rows", "rmse")


def train_forest(
    examples: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    params: Forest = Forest(),
) -> PipelineModel | None:
    """Train a random forest that outputs a string label as ``predicted``. Return None for empty input.

    Rows are first partitioned and sorted by their unique ``key_cols``, so the same examples and seed
    produce the same model regardless of the input layout.
    """
    label_counts = dict(
        examples.groupBy(label_col).count().orderBy(label_col).take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"{label_col} has over {MAX_LABELS} values, too many to be the classes of a forest"
        )
    if not label_counts:
        return None
    labels = sorted(label_counts)
    n_partitions = max(
        MIN_PARTITIONS, math.ceil(sum(label_counts.values()) / ROWS_PER_PARTITION)
    )
    partitioned = examples.repartition(n_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )
    classifier = RandomForestClassifier(
        labelCol="_label",
        featuresCol="_features",
        predictionCol="_prediction",
        probabilityCol="",
        rawPredictionCol="",
        numTrees=params.trees,
        maxDepth=params.depth,
        seed=params.seed,
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="_features"),
        classifier,
        IndexToString(inputCol="_prediction", outputCol="predicted", labels=labels),
    ]
    # With fewer than three classes, MLlib's model references the session and cannot be serialized
    # once that session has observed a query. Classes without examples are never predicted.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 3)}}
    label_index = (F.array_position(F.lit(labels), F.col(label_col)) - 1).cast("double")
    return Pipeline(stages=stages).fit(
        partitioned.select(
            *feature_cols, label_index.alias("_label", metadata=metadata)
        )
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label from a ``train_forest`` model, or null if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(df).select(*df.columns, "predicted")


def _solve_coefficients(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> list[float] | None:
    """Solve for the intercept and slopes from aggregated means and covariances. Return None if not unique."""
    columns = [*feature_cols, label_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n_rows, means, moments = df.agg(
        F.count("*"),
        F.array(*(F.avg(name).cast("double") for name in columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in index_pairs)),
    ).first()
    if n_rows <= len(feature_cols):
        return None
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment

    stddevs = np.sqrt(np.diag(covariance)[:-1])
    if np.any(stddevs <= np.abs(means[:-1]) * RANK_TOLERANCE):
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < RANK_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
