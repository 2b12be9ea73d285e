"""Queries on an object store listing with a unique ``object_key``, ``size_bytes`` and ``modified_at``.

Source files are under ``prefix`` and output datasets under ``output_prefix``; both must end in a slash.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.errors import NothingToProcessError
from platework.functions import paths
from platework.operators.joins import left_join_aggregate


def count_annotations(objects: DataFrame, prefix: str) -> DataFrame:
    """Count the annotations under ``prefix``, returning a single row with ``n_files``."""
    return filter_annotations(objects, prefix).agg(F.count("*").alias("n_files"))


def filter_annotations(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the annotation objects under ``prefix``."""
    return objects.filter(paths.is_annotation(F.col("object_key"), prefix))


def build_work_list(
    objects: DataFrame, prefix: str, suffix: str = paths.ANNOTATION_SUFFIX
) -> DataFrame:
    """Return each matching ``object_key`` with its ``relative_key``. Raise if no key matches."""
    key = F.col("object_key")
    matches = objects.filter(key.startswith(prefix) & key.endswith(suffix))
    if matches.isEmpty():
        raise NothingToProcessError(
            f"no key starts with {prefix!r} and ends with {suffix!r}"
        )
    return matches.select(key, paths.strip_prefix(key, prefix).alias("relative_key"))


def match_sidecars(
    objects: DataFrame, prefix: str, previous_matches: DataFrame | None = None
) -> DataFrame:
    """Return one row per sample under ``prefix`` that has an annotation, an image or both.

    The result has ``annotation_key``, ``image_key``, ``image_bytes`` and the timestamps ``annotation_at``
    and ``image_at`` (null for a missing file). Grouping by image key scans the listing once, whereas a
    self-join would scan it twice. Earlier results passed as ``previous_matches`` are merged in.
    """
    key = F.col("object_key")
    mtime = F.col("modified_at")
    is_annotation = paths.is_annotation(key, prefix)
    is_image = paths.is_image(key, prefix)
    files = objects.filter(is_annotation | is_image).select(
        F.coalesce(paths.sidecar_path(key), key).alias("image_key"),
        F.when(is_annotation, mtime).alias("annotation_at"),
        F.when(is_image, mtime).alias("image_at"),
        F.when(is_image, F.col("size_bytes")).alias("image_bytes"),
    )
    if previous_matches is not None:
        files = files.union(previous_matches.select(*files.columns))
    merged = files.groupBy("image_key").agg(
        *(F.max(name).alias(name) for name in files.columns[1:])
    )
    return merged.withColumn(
        "annotation_key", paths.annotation_path(F.col("image_key"))
    )


def pair_sidecars(objects: DataFrame, prefix: str) -> DataFrame:
    """Match annotations to images under ``prefix`` and return the ``complete_pairs``."""
    return complete_pairs(match_sidecars(objects, prefix))


def complete_pairs(matches: DataFrame) -> DataFrame:
    """Return the keys, ``stem``, ``image_bytes``, ``ready_at`` and ``gap_us`` of samples with both files.

    ``ready_at`` is the later of the two timestamps; ``gap_us`` is the image's minus the annotation's.
    """
    return matches.dropna(subset=["annotation_at", "image_at"]).select(
        "annotation_key",
        "image_key",
        paths.stem(F.col("annotation_key")).alias("stem"),
        "image_bytes",
        F.greatest("annotation_at", "image_at").alias("ready_at"),
        (F.unix_micros("image_at") - F.unix_micros("annotation_at")).alias("gap_us"),
    )


def missing_images(objects: DataFrame, prefix: str) -> DataFrame:
    """Return ``annotation_key`` and ``expected_image_key`` for annotations without an image."""
    unmatched = match_sidecars(objects, prefix).filter(F.col("image_at").isNull())
    return unmatched.select(
        "annotation_key", F.col("image_key").alias("expected_image_key")
    )


def orphan_images(objects: DataFrame, prefix: str) -> DataFrame:
    """Return ``image_key`` and ``image_bytes`` for images without an annotation, which no run processes."""
    unmatched = match_sidecars(objects, prefix).filter(F.col("annotation_at").isNull())
    return unmatched.select("image_key", "image_bytes")


def pending_samples(objects: DataFrame, prefix: str, output_prefix: str) -> DataFrame:
    """Return ``annotation_key`` and ``reason`` for ``pending_pairs`` in a listing of sources and outputs."""
    pending = pending_pairs(
        pair_sidecars(objects, prefix), objects_under_prefix(objects, output_prefix)
    )
    return pending.select("annotation_key", "reason")


def objects_under_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the objects under ``prefix``, with the prefix stripped from their keys."""
    key = F.col("object_key")
    return objects.filter(key.startswith(prefix)).withColumn(
        "object_key", paths.strip_prefix(key, prefix)
    )


def pending_pairs(pairs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the ``pairs`` that need processing, with a ``reason``: ``new``, ``unfinished`` or ``stale``.

    A sample's status depends on its two segmentation files in the ``outputs`` listing, which a run writes
    last. Empty outputs are treated as missing, and outputs older than either source file as stale.
    ``labels_are_current`` is true when only the resized image is missing or stale.
    """
    key = F.col("object_key")
    mtime = F.col("modified_at")
    labels_at = F.max(F.when(key.startswith(paths.LABELS_FOLDER), mtime))
    output_stats = (
        outputs.filter(
            key.startswith(paths.SEGMENTATION_FOLDER) & (F.col("size_bytes") > 0)
        )
        .groupBy(paths.parse_segmentation_stem(key).alias("stem"))
        .agg(
            F.count("*").alias("n_written"),
            F.min(mtime).alias("written_at"),
            labels_at.alias("labels_at"),
        )
    )
    reason = (
        F.when(F.col("n_written").isNull(), "new")
        .when(F.col("n_written") == 1, "unfinished")
        .when(F.col("written_at") < F.col("ready_at"), "stale")
    )
    labels_are_current = (F.col("labels_at") >= F.col("ready_at")).alias(
        "labels_are_current"
    )
    return (
        left_join_aggregate(pairs, output_stats, "stem")
        .select("annotation_key", reason.alias("reason"), labels_are_current)
        .filter(F.col("reason").isNotNull())
    )


def verify_outputs(
    objects: DataFrame, expected_keys: DataFrame, output_prefix: str
) -> DataFrame:
    """Reconcile the listing against the expected ``output_key`` values, which may contain duplicates.

    Return each mismatched ``object_key`` with its ``finding``: ``missing``, ``empty`` or ``unexpected``.
    """
    expected_objects = expected_keys.select(
        F.concat(F.lit(output_prefix), "output_key").alias("object_key"),
        F.lit(True).alias("wanted"),
    )
    actual_objects = objects.filter(F.col("object_key").startswith(output_prefix))
    finding = (
        F.when(F.max("wanted").isNull(), "unexpected")
        .when(F.max("size_bytes").isNull(), "missing")
        .when(F.max("size_bytes") == 0, "empty")
    )
    return (
        expected_objects.unionByName(actual_objects, allowMissingColumns=True)
        .groupBy("object_key")
        .agg(finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def folder_inventory(objects: DataFrame) -> DataFrame:
    """Count objects, annotations, images and bytes per folder (non-recursive), excluding folder markers."""
    key = F.col("object_key")
    return (
        objects.filter(~key.endswith("/"))
        .groupBy(paths.folder(key).alias("folder"))
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if(paths.is_annotation(key)).alias("n_json"),
            F.count_if(paths.is_image(key)).alias("n_jpg"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


def dataset_storage(objects: DataFrame, prefix: str, output_prefix: str) -> DataFrame:
    """Count objects and bytes for the source, both datasets and other files, with size ratios to source."""
    key = F.col("object_key")
    dataset = (
        F.when(key.startswith(prefix), "source")
        .when(key.startswith(output_prefix + paths.SEGMENTATION_FOLDER), "segmentation")
        .when(key.startswith(output_prefix + paths.CROPS_FOLDER), "classification")
        .otherwise("other")
    )
    totals = objects.groupBy(dataset.alias("dataset")).agg(
        F.count("*").alias("n_objects"), F.sum("size_bytes").alias("total_bytes")
    )
    collected_totals = totals.agg(
        F.collect_list(F.struct(*totals.columns)).alias(
            "datasets"
        ),  # At most four entries.
        F.max(F.when(F.col("dataset") == "source", F.col("total_bytes"))).alias(
            "source_bytes"
        ),
    )
    return collected_totals.select(F.inline("datasets"), "source_bytes").select(
        *totals.columns,
        F.try_divide("total_bytes", "source_bytes").alias("ratio_to_source"),
    )
