"""Write the segmentation and classification datasets for a collection in a single pass.

A sample that fails preparation produces no output and does not fail the job. Output keys are
deterministic, so task retries and reruns are idempotent: they overwrite the same files.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platework import storage
from platework.functions.boxes import TARGET_SIZE, Size
from platework.operators import inventory
from platework.operators.runs import ERROR_SAMPLE_SIZE
from platework.operators.samples import (
    OK,
    OutputConfig,
    validate_samples,
    plan_samples,
    render_samples,
    save_samples,
)
from platework.scratch import materialize, scratch_path, temporary_scratch
from platework.sources.collection import (
    BROADCAST_BYTES,
    Collection,
    from_folder,
    open_collection,
    open_with_listing,
)
from platework.sources.tables import save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: the saved per-sample outcomes, counts, and the first few error lines."""

    outcomes: DataFrame
    planned: int
    succeeded: int
    errors: list[str]

    @property
    def failed(self) -> int:
        """The number of samples that failed."""
        return self.planned - self.succeeded

    def __str__(self) -> str:
        counts = (
            f"planned {self.planned}, succeeded {self.succeeded}, failed {self.failed}"
        )
        return "\n  ".join([counts, *self.errors])


def prepare_datasets(
    spark: SparkSession,
    location: str,
    prefix: str,
    output_root: str,
    recipe: OutputConfig = OutputConfig(),
    outcomes_path: str | None = None,
) -> RunReport:
    """Prepare every sample at ``location`` whose path starts with ``prefix``.

    ``location`` is a folder or bucket of files, a folder containing the two file tables, or ``catalog:``
    followed by the name of a database containing them. Raises ``NothingToProcessError`` if no annotation matches.
    """
    with run_scope(spark, outcomes_path) as outcomes_path:
        collection = open_collection(spark, location, prefix).non_empty()
        return prepare_collection(collection, output_root, recipe, outcomes_path)


def prepare_folder(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    recipe: OutputConfig = OutputConfig(),
    outcomes_path: str | None = None,
) -> RunReport:
    """Recursively prepare all non-hidden samples in a folder that is accessible to every executor."""
    with run_scope(spark, outcomes_path) as outcomes_path:
        collection = from_folder(spark, input_root, hidden=False)
        return prepare_collection(collection, output_root, recipe, outcomes_path)


def prepare_sample_table(
    spark: SparkSession,
    location: str,
    output_root: str,
    recipe: OutputConfig = OutputConfig(),
    outcomes_path: str | None = None,
) -> RunReport:
    """Prepare each row of a ``store.pack_samples`` table in the task that reads it.

    Only paths with output key collisions are joined in, using a broadcast join if they are small enough.
    """
    packed_df = spark.read.parquet(storage.escape_glob(location))
    with run_scope(spark, outcomes_path) as outcomes_path:
        planned_df = plan_samples(packed_df.select("path", "content"), recipe)
        collisions_df = materialize(
            planned_df.filter("key_clash").select("path", "key_clash"), "clashes"
        )
        if (
            collisions_df.agg(F.sum(F.octet_length("path") + 64)).first()[0] or 0
        ) <= BROADCAST_BYTES:
            collisions_df = F.broadcast(collisions_df)
        samples_df = validate_samples(packed_df, recipe, "image", "image_refusal").join(
            collisions_df, "path", "left"
        )
        outcomes = save_samples(render_samples(samples_df, recipe), output_root, recipe)
        return save_outcomes(outcomes, outcomes_path)


def resume_pending(
    spark: SparkSession,
    location: str,
    prefix: str,
    output_root: str,
    output_listing_df: DataFrame,
    recipe: OutputConfig = OutputConfig(),
    outcomes_path: str | None = None,
) -> RunReport:
    """Prepare only the samples whose outputs are missing, incomplete or older than their sources.

    ``output_listing_df`` lists ``output_root``, with keys relative to it. Each outcome includes the
    ``reason`` the sample was pending. Key collisions are checked across all annotations under ``prefix``.
    Annotations whose image has not arrived yet are deferred to a later run. A run with no pending
    samples succeeds.
    """
    if not recipe.segmentation:
        raise ValueError(
            "only segmentation files show that a sample is finished, so the recipe needs them"
        )
    with run_scope(spark, outcomes_path) as outcomes_path:
        collection, sources_df = open_with_listing(spark, location, prefix)
        # Write a stale file last, so the sample stays pending until all of its files are written.
        pending_df = inventory.pending_pairs(
            inventory.pair_sidecars(sources_df, prefix), output_listing_df
        ).select(
            F.col("annotation_key").alias("path"),
            "reason",
            F.col("labels_are_current").alias("image_last"),
        )
        planned_df = plan_samples(collection.annotation_files, recipe).join(
            pending_df, "path"
        )
        return run_planned(
            planned_df, collection, output_root, recipe, outcomes_path, "reason"
        )


def prepare_collection(
    collection: Collection,
    output_root: str,
    recipe: OutputConfig = OutputConfig(),
    outcomes_path: str | None = None,
) -> RunReport:
    """Write the outputs configured in ``recipe`` to ``output_root`` for every sample without a key collision.

    Outcomes overwrite the table at ``outcomes_path``, which defaults to a path in scratch space.
    """
    with run_scope(
        collection.annotation_files.sparkSession, outcomes_path
    ) as outcomes_path:
        planned_df = plan_samples(collection.annotation_files, recipe)
        return run_planned(planned_df, collection, output_root, recipe, outcomes_path)


def build_segmentation(
    collection: Collection,
    output_root: str,
    target_size: Size = TARGET_SIZE,
    outcomes_path: str | None = None,
) -> RunReport:
    """Write resized images and matching annotations, rescaled using each image's actual dimensions."""
    recipe = OutputConfig(crops=False, target_size=target_size)
    return prepare_collection(collection, output_root, recipe, outcomes_path)


def build_classification(
    collection: Collection, output_root: str, outcomes_path: str | None = None
) -> RunReport:
    """Write one full-resolution crop per bounding box, with one folder per class."""
    return prepare_collection(
        collection, output_root, OutputConfig(segmentation=False), outcomes_path
    )


@contextmanager
def run_scope(spark: SparkSession, outcomes_path: str | None) -> Iterator[str]:
    """Yield the run's outcomes path, and clean up all of its other scratch data on exit."""
    outcomes_path = outcomes_path or scratch_path(spark, "outcomes")
    with temporary_scratch(spark):
        yield outcomes_path


def run_planned(
    planned_df: DataFrame,
    collection: Collection,
    output_root: str,
    recipe: OutputConfig,
    outcomes_path: str,
    *passthrough_cols: str,
) -> RunReport:
    """Render and save rows from ``plan_samples``, keeping ``passthrough_cols`` in the outcomes."""
    samples_df = materialize(planned_df, "samples")
    payloads_df = render_samples(collection.images.attach(samples_df), recipe)
    return save_outcomes(
        save_samples(payloads_df, output_root, recipe, *passthrough_cols), outcomes_path
    )


def save_outcomes(outcomes: DataFrame, outcomes_path: str) -> RunReport:
    """Write ``outcomes`` to a table, evaluating it only once, then log and return the run report."""
    is_ok = F.col("status") == OK
    metrics = Observation()
    observed_df = outcomes.observe(
        metrics, F.count("*").alias("planned"), F.count_if(is_ok).alias("succeeded")
    )
    saved_df = save_table(observed_df, outcomes_path)
    failures = (
        saved_df.filter(~is_ok).orderBy("path").select("line").take(ERROR_SAMPLE_SIZE)
    )
    report = RunReport(saved_df, errors=[row.line for row in failures], **metrics.get)
    logger.info("%s", report)
    return report
