"""Emit each sample once both of its files have been uploaded, regardless of arrival order or delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platework import storage
from platework.operators.inventory import complete_pairs, match_sidecars
from platework.sources.keyed import KeyedTable
from platework.streaming.sinks import start

_PAIR_COLUMN_TYPES = {
    "annotation_key": "string",
    "image_key": "string",
    "ready_at": "timestamp",
    "gap_us": "bigint",
}


def start_pairing_stream(
    uploads: DataFrame,
    prefix: str,
    location: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each batch's completed pairs to the table read by ``read_emitted_pairs``.

    The only state is ``unmatched_files_table``, from which emitted pairs are removed. A retried batch
    starts from the same state and overwrites its own partition, so each pair is saved exactly once.
    """

    def process_batch(objects: DataFrame, batch_id: int) -> None:
        unmatched = unmatched_files_table(objects.sparkSession, location).before(
            batch_id
        )
        matched = match_sidecars(
            objects, prefix, unmatched.read() if unmatched.exists() else None
        ).persist()
        try:
            pairs = complete_pairs(matched).select(*_PAIR_COLUMN_TYPES)
            pairs.write.parquet(f"{location}/pairs/batch={batch_id}", mode="overwrite")
            unmatched.put_only(
                matched.filter(F.isnull("annotation_at") | F.isnull("image_at"))
            )
        finally:
            matched.unpersist()

    return start(
        uploads.writeStream.foreachBatch(process_batch), checkpoint, trigger_interval
    )


def read_emitted_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Read all pairs emitted so far, with both keys, ``ready_at``, ``gap_us`` and the emitting ``batch``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PAIR_COLUMN_TYPES.items()
    )
    return spark.read.schema(f"{schema}, batch bigint").parquet(
        storage.escape_glob(f"{location}/pairs")
    )


def unmatched_files_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the state table of samples still missing a file, in the ``inventory.match_sidecars`` schema."""
    return KeyedTable(spark, f"{location}/waiting", ["image_key"])
