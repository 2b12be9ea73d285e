"""Queries on ``run_log``, which holds the status lines logged by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from platework.jobs.reports import route_status_lines
from platework.operators import runs
from platework.plans.plates import STEM_SQL
from platework.scratch import scratch_path
from platework.sources.tables import load_table

_PARSED_SQL = """
    SELECT *,
        CASE WHEN starts_with(line, 'OK: ') THEN 'ok'
            WHEN starts_with(line, 'ERROR en ') THEN 'failed' ELSE 'other' END AS route,
        CASE route WHEN 'ok' THEN line[5:] WHEN 'failed' THEN split_part(line[10:], ': ', 1)
        END AS stem,
        CASE WHEN route = 'other' THEN line
            WHEN route = 'failed' AND contains(line, ': ') THEN line[length(stem) + 12:]
        END AS message
    FROM run_log
"""


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempted, successful and failed samples per run."""
    return runs.summarise(_load_run_log(spark, data_dir))


STATUS_SUMMARY_SQL = f"""
    SELECT run_id, count(*) FILTER (route <> 'other') AS n_total,
        count(*) FILTER (route = 'ok') AS n_ok, count(*) FILTER (route = 'failed') AS n_failed,
        count(*) FILTER (route = 'other') AS n_other
    FROM ({_PARSED_SQL})
    GROUP BY run_id
"""


def error_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five failures of each run."""
    return runs.first_failures(_load_run_log(spark, data_dir))


ERROR_SAMPLE_SQL = """
    SELECT run_id,
        (row_number() OVER (PARTITION BY run_id ORDER BY logged_at NULLS LAST, line))::INT AS position,
        line
    FROM run_log
    WHERE starts_with(line, 'ERROR en ')
    QUALIFY position <= 5
"""


def route_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write successes, failures and other log lines separately as typed records and read them back."""
    return route_status_lines(
        _load_run_log(spark, data_dir), scratch_path(spark, "routes")
    )


ROUTE_ERRORS_SQL = f"SELECT run_id, route, stem, message FROM ({_PARSED_SQL})"


def samples_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed samples that have not succeeded since their latest failure."""
    return runs.samples_to_retry(_load_run_log(spark, data_dir))


SAMPLES_TO_RETRY_SQL = f"""
    WITH timed AS (SELECT * FROM ({_PARSED_SQL}) WHERE logged_at IS NOT NULL), failures AS (
        SELECT stem, max(logged_at) AS last_failed_at, count(DISTINCT run_id) AS n_failed_runs
        FROM timed
        WHERE route = 'failed'
        GROUP BY stem
    )
    SELECT * FROM failures
    WHERE NOT EXISTS (
        SELECT 1 FROM timed
        WHERE route = 'ok' AND timed.stem = failures.stem AND logged_at >= last_failed_at
    )
"""


def failures_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per background by joining outcomes to ``plates``."""
    return runs.failures_by_background(
        _load_run_log(spark, data_dir), load_table(spark, data_dir, "plates")
    )


FAILURES_BY_BACKGROUND_SQL = f"""
    SELECT background, count(*) AS n_outcomes, count(*) FILTER (route = 'failed') AS n_failed,
        n_failed / n_outcomes AS failure_rate
    FROM ({_PARSED_SQL})
    JOIN (
        SELECT {STEM_SQL} AS stem, last(background ORDER BY upload_id) AS background
        FROM plates
        GROUP BY stem
    ) USING (stem)
    GROUP BY background
"""


def _load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "run_log")
