"""Streaming aggregations, to be written with ``sinks.keep_current``.

No watermark is set: late rows are always counted, so state grows with the number of keys.
Use the RocksDB state store for large streams, as ``session.build_session`` does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.functions import status

PERIOD = "10 minutes"


def run_progress(log: DataFrame, window_duration: str = PERIOD) -> DataFrame:
    """Aggregate a stream of status lines into ``n_ok`` and ``n_failed`` per ``run_id`` and ``period_start``."""
    line = F.col("line")
    return (
        log.filter(status.is_status_line(line))
        .groupBy(
            "run_id",
            F.window("logged_at", window_duration)["start"].alias("period_start"),
        )
        .agg(
            F.count_if(status.is_success(line)).alias("n_ok"),
            F.count_if(status.is_failure(line)).alias("n_failed"),
        )
    )
