"""Reports on run status logs, which have ``run_id``, ``logged_at`` and ``line`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.functions import paths, status
from platework.operators.ranking import latest_per_key, top_per_group

ERROR_SAMPLE_SIZE = 5


def summarise(log_df: DataFrame) -> DataFrame:
    """Count each run's attempted, successful and failed samples, and its unrecognised log lines."""
    n_ok = F.count_if(status.is_success(F.col("line")))
    n_failed = F.count_if(status.is_failure(F.col("line")))
    return log_df.groupBy("run_id").agg(
        (n_ok + n_failed).alias("n_total"),
        n_ok.alias("n_ok"),
        n_failed.alias("n_failed"),
        (F.count("*") - n_ok - n_failed).alias("n_other"),
    )


def first_failures(log_df: DataFrame, limit: int = ERROR_SAMPLE_SIZE) -> DataFrame:
    """Return the earliest ``limit`` failure lines of each run, with their ``position``."""
    failures_df = log_df.filter(status.is_failure(F.col("line")))
    earliest_df = top_per_group(
        failures_df, ["run_id"], [F.asc_nulls_last("logged_at"), "line"], limit
    )
    return earliest_df.select("run_id", "position", "line")


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Parse lines into ``run_id``, ``route`` (``ok``, ``failed`` or ``other``), ``stem`` and ``message``.

    The message of an unrecognised line is the line itself.
    """
    line = F.col("line")
    route = F.when(status.is_success(line), "ok").when(
        status.is_failure(line), "failed"
    )
    message = F.when(
        status.is_status_line(line), status.parse_failure_message(line)
    ).otherwise(line)
    return log_df.select(
        "run_id",
        route.otherwise("other").alias("route"),
        status.parse_status_stem(line).alias("stem"),
        message.alias("message"),
    )


def samples_to_retry(log_df: DataFrame) -> DataFrame:
    """Return stems with no success at or after their last failure, ignoring lines without a timestamp."""
    failed_at = F.max("failed_at")
    succeeded_at = F.max("succeeded_at")
    return (
        _parse_outcomes(log_df.filter(F.col("logged_at").isNotNull()))
        .groupBy("stem", F.when(F.col("failed"), F.col("run_id")).alias("failed_run"))
        .agg(
            F.max(F.when(F.col("failed"), F.col("logged_at"))).alias("failed_at"),
            F.max(F.when(~F.col("failed"), F.col("logged_at"))).alias("succeeded_at"),
        )
        .groupBy("stem")
        .agg(
            F.when(succeeded_at >= failed_at, None)
            .otherwise(failed_at)
            .alias("last_failed_at"),
            F.count("failed_at").alias("n_failed_runs"),
        )
        .filter(F.col("last_failed_at").isNotNull())
    )


def failures_by_background(log_df: DataFrame, plates_df: DataFrame) -> DataFrame:
    """Aggregate outcomes, failures and failure rate by the background of each stem's latest upload.

    Both sides are reduced to one row per stem before the join, so frequent stems do not cause skew.
    """
    counts_df = (
        _parse_outcomes(log_df)
        .groupBy("stem")
        .agg(F.count("*").alias("n_outcomes"), F.count_if("failed").alias("n_failed"))
    )
    uploads_df = plates_df.select(
        paths.stem(F.col("path")).alias("stem"), "upload_id", "background"
    )
    return (
        counts_df.join(latest_per_key(uploads_df, ["stem"], ["upload_id"]), "stem")
        .groupBy("background")
        .agg(
            F.sum("n_outcomes").alias("n_outcomes"), F.sum("n_failed").alias("n_failed")
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_outcomes"))
    )


def _parse_outcomes(log_df: DataFrame) -> DataFrame:
    line = F.col("line")
    return log_df.filter(status.is_status_line(line)).withColumns(
        {"stem": status.parse_status_stem(line), "failed": status.is_failure(line)}
    )
