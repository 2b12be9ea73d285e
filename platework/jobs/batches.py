"""Prepare a collection in consecutive, resumable batches or in seeded random splits.

Output collisions are detected across the whole collection first, so the files written do not depend on
how the collection is divided.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platework import storage
from platework.jobs.datasets import RunReport, save_outcomes, run_planned, run_scope
from platework.operators.batching import (
    BATCH_SIZE,
    SPLIT_SEED,
    SPLIT_WEIGHTS,
    in_splits,
    with_batch_ids,
    with_split_ids,
)
from platework.operators.samples import (
    OK,
    RECOVERABLE_STATUSES,
    OutputConfig,
    plan_samples,
    render_samples,
    save_samples,
)
from platework.schemas import OUTCOME_SCHEMA
from platework.scratch import materialize_with_count
from platework.sources import folders
from platework.sources.collection import MAX_BROADCAST_PATHS, Collection

SEGMENTATION_ONLY = OutputConfig(crops=False)

# Each batch runs as its own task. Runs with more batches than this are split into multiple Spark jobs.
BATCHES_PER_JOB = 100_000

_CHECKPOINT_SCHEMA = (
    f"fingerprint string, outcomes array<{OUTCOME_SCHEMA.simpleString()}>"
)


def prepare_in_batches(
    collection: Collection,
    output_root: str,
    ledger: str,
    batch_size: int = BATCH_SIZE,
    recipe: OutputConfig = SEGMENTATION_ONLY,
    outcomes_path: str | None = None,
) -> RunReport:
    """Prepare batches of ``batch_size`` annotations ordered by path, skipping completed batches.

    Batches run in parallel, one Spark task each. A task checkpoints its outcomes to the ``ledger``
    directory as soon as its files are written, so an interruption loses only in-progress batches.
    A batch is reprocessed if its annotations, the output config (``recipe``) or the output root change.
    Within a completed batch, only samples with a missing or unreadable image or a failed write
    are retried.

    The report covers all batches, including those from previous runs. Outcomes include ``batch_id``.
    """
    spark = collection.annotation_files.sparkSession
    with run_scope(spark, outcomes_path) as outcomes_path:
        samples_df = with_batch_ids(
            plan_samples(collection.annotation_files, recipe), "path", batch_size
        )
        progress_df = _load_batch_progress(
            samples_df, ledger, f"{storage.uri(spark, output_root)} {recipe}"
        )
        batches_df, n_batches = materialize_with_count(progress_df, "batches")
        batches_per_job = max(
            min(BATCHES_PER_JOB, MAX_BROADCAST_PATHS // batch_size), 1
        )
        for start in range(0, n_batches, batches_per_job):
            n_tasks = min(batches_per_job, n_batches - start)
            pending_df = _get_pending_samples(
                samples_df,
                batches_df.filter(
                    F.col("batch_id").between(start, start + n_tasks - 1)
                ),
            )
            assigned_df = pending_df.withColumn(
                "task", (F.col("batch_id") - start).cast("int")
            )
            payloads_df = render_samples(
                collection.images.attach_in_tasks(assigned_df, n_tasks), recipe
            )
            extra_cols = ("task", "batch_id", "fingerprint", "earlier")
            folders.write_files(
                _build_checkpoints(
                    save_samples(payloads_df, output_root, recipe, *extra_cols)
                ),
                ledger,
            )
        checkpoints_df = batches_df.withColumn("record", _read_checkpoint(ledger))
        return save_outcomes(
            checkpoints_df.select("batch_id", F.inline("record.outcomes")),
            outcomes_path,
        )


def summarise_batches(outcomes: DataFrame) -> DataFrame:
    """Return each batch's first and last path and its counts of files, saved samples, failures and saved boxes."""
    is_ok = F.col("status") == OK
    return outcomes.groupBy("batch_id").agg(
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
        F.count("*").alias("n_files"),
        F.count_if(is_ok).alias("n_saved"),
        F.count_if(~is_ok).alias("n_failed"),
        F.zeroifnull(F.sum("n_boxes")).alias("n_boxes"),
    )


def prepare_in_splits(
    collection: Collection,
    output_root: str,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SPLIT_SEED,
    only: Sequence[int] | None = None,
    recipe: OutputConfig = SEGMENTATION_ONLY,
    outcomes_path: str | None = None,
) -> RunReport:
    """Prepare the seeded random splits listed in ``only`` (all by default) in a single pass.

    Outcomes include ``split_id``. Running each split separately produces the same files.
    """
    if only is not None and not set(only) <= set(range(len(weights))):
        raise ValueError(
            f"splits are numbered from 0 to {len(weights) - 1}, not {only}"
        )
    with run_scope(
        collection.annotation_files.sparkSession, outcomes_path
    ) as outcomes_path:
        planned_df = with_split_ids(
            plan_samples(collection.annotation_files, recipe), "path", weights, seed
        )
        if only is not None:
            planned_df = planned_df.filter(F.col("split_id").isin(*only))
            images = collection.images.only(
                lambda path: in_splits(path, only, weights, seed)
            )
            collection = replace(collection, images=images)
        return run_planned(
            planned_df, collection, output_root, recipe, outcomes_path, "split_id"
        )


def _load_batch_progress(
    samples_df: DataFrame, ledger: str, run_settings: str
) -> DataFrame:
    """Load each batch's progress from its checkpoint.

    Return ``n_samples``, a ``fingerprint`` of the batch's inputs and run settings, and the ``settled``
    outcomes that need no retry.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*")), F.lit(run_settings))
    batches_df = samples_df.groupBy("batch_id").agg(
        F.count("*").alias("n_samples"), F.hex(F.bit_xor(row_hash)).alias("fingerprint")
    )
    final_outcomes = F.filter(
        "record.outcomes",
        lambda outcome: ~outcome["status"].isin(*RECOVERABLE_STATUSES),
    )
    is_current = F.col("record.fingerprint") == F.col("fingerprint")
    checkpoints_df = batches_df.withColumn("record", _read_checkpoint(ledger))
    return checkpoints_df.withColumn(
        "settled", F.when(is_current, final_outcomes).otherwise(F.array())
    ).drop("record")


def _get_pending_samples(samples_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return all samples in incomplete batches.

    Samples with an ``earlier`` outcome get a null ``image_path`` so their images are not read again.
    """
    incomplete_df = batches_df.filter(F.size("settled") < F.col("n_samples"))
    prior_df = incomplete_df.select(F.explode("settled").alias("earlier")).select(
        "earlier.path", "earlier"
    )
    pending_df = samples_df.join(
        incomplete_df.select("batch_id", "fingerprint"), "batch_id"
    ).join(prior_df, "path", "left")
    return pending_df.withColumn(
        "image_path", F.when(F.isnull("earlier"), F.col("image_path"))
    )


def _build_checkpoints(outcomes: DataFrame) -> DataFrame:
    """Build each batch's checkpoint ``path`` and JSON ``content`` (its fingerprint and outcomes).

    The outcomes are already partitioned by task, so there is no shuffle between writing a batch's files
    and writing its checkpoint. Each batch is checkpointed without waiting for the others.
    """
    outcome = F.coalesce("earlier", F.struct(*OUTCOME_SCHEMA.names))
    checkpoint_json = F.to_json(
        F.struct("fingerprint", F.collect_list(outcome).alias("outcomes"))
    )
    checkpoints_df = outcomes.groupBy("task", "batch_id", "fingerprint").agg(
        checkpoint_json.alias("content")
    )
    return checkpoints_df.select(_checkpoint_key().alias("path"), "content")


def _read_checkpoint(ledger: str) -> Column:
    return F.from_json(
        folders.read_file(ledger, _checkpoint_key()).cast("string"), _CHECKPOINT_SCHEMA
    )


def _checkpoint_key() -> Column:
    return F.format_string("batch-%012d.json", "batch_id")
