"""Prepare the datasets as annotations arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platework import storage
from platework.operators.samples import (
    OutputConfig,
    validate_samples,
    render_samples,
    save_samples,
)
from platework.session import temporary_defaults
from platework.sources.collection import ImageFolder
from platework.streaming.sinks import start

# Micro-batches are small and sequential, so all cores sit idle during query planning. Partitioning is
# fixed, so adaptive execution would only add repeated planning and plan descriptions to each batch.
_SMALL_BATCH_CONF = {
    "spark.sql.adaptive.streaming.stateless.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# On mounted paths, the default checkpoint file manager spawns several processes per log file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start_preparation_stream(
    annotations: DataFrame,
    image_root: str,
    output_root: str,
    outcomes_path: str,
    checkpoint: str,
    config: OutputConfig = OutputConfig(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that prepares annotations (``path`` and ``content``) in bounded micro-batches.

    Each batch fetches its images from ``image_root``, writes its files, and commits its outcomes
    to the Parquet table at ``outcomes_path`` before the next begins. Retries are idempotent: they
    rewrite the same files without duplicating outcomes. A stream cannot detect collisions with
    future input, so if output keys collide, one write overwrites the other.

    There is no shuffle: parallelism follows the partitioning of ``annotations``.
    """
    samples = ImageFolder(image_root).fetch(validate_samples(annotations, config))
    outcomes = save_samples(render_samples(samples, config), output_root, config)
    writer = outcomes.writeStream.format("parquet").option("path", outcomes_path)
    spark = annotations.sparkSession
    is_mounted = all(
        storage.uri(spark, path).startswith("file:")
        for path in (checkpoint, outcomes_path)
    )
    with temporary_defaults(
        spark, _SMALL_BATCH_CONF | (_MOUNTED_CHECKPOINT_CONF if is_mounted else {})
    ):
        return start(writer, checkpoint, trigger_interval)
