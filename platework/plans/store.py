"""Queries on ``store_objects``, a bucket inventory of source files and the outputs of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.operators import batching, catalogue, inventory
from platework.operators.ordering import with_row_ids
from platework.plans.plates import EXPECTED_OUTPUT_KEYS_SQL, ID_AND_CLASS_FIELDS
from platework.sources.tables import load_plates, load_table

SOURCE_PREFIX = "plates/"
OUTPUT_PREFIX = "output/"

_ANNOTATIONS_SQL = """
    SELECT *, object_key[:-6] || '.jpg' AS image_key, string_split(object_key, '/')[-1][:-6] AS stem
    FROM store_objects
    WHERE starts_with(object_key, 'plates/') AND ends_with(object_key, '.json')
"""


def count_annotation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the annotation files in the object store as a preflight check."""
    return inventory.count_annotations(_load_objects(spark, data_dir), SOURCE_PREFIX)


COUNT_ANNOTATION_FILES_SQL = f"SELECT count(*) AS n_files FROM ({_ANNOTATIONS_SQL})"


def list_annotation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each annotation's full object key and its key relative to the source prefix."""
    return inventory.build_work_list(_load_objects(spark, data_dir), SOURCE_PREFIX)


LIST_ANNOTATION_KEYS_SQL = f"""
    SELECT object_key, object_key[8:] AS relative_key FROM ({_ANNOTATIONS_SQL})
"""


def pair_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each annotation to the image with the same folder and file stem."""
    pairs_df = inventory.pair_sidecars(_load_objects(spark, data_dir), SOURCE_PREFIX)
    return pairs_df.select("annotation_key", "image_key", "stem", "image_bytes")


PAIR_SIDECARS_SQL = f"""
    SELECT a.object_key AS annotation_key, image_key, stem, i.size_bytes AS image_bytes
    FROM ({_ANNOTATIONS_SQL}) a JOIN store_objects i ON i.object_key = image_key
"""


def missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annotations whose image is missing from the object store."""
    return inventory.missing_images(_load_objects(spark, data_dir), SOURCE_PREFIX)


MISSING_IMAGES_SQL = f"""
    SELECT object_key AS annotation_key, image_key AS expected_image_key
    FROM ({_ANNOTATIONS_SQL})
    WHERE image_key NOT IN (SELECT object_key FROM store_objects)
"""


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The photographs that every run passes over, because they have no annotation."""
    return inventory.orphan_images(_load_objects(spark, data_dir), SOURCE_PREFIX)


ORPHAN_IMAGES_SQL = f"""
    SELECT object_key AS image_key, size_bytes AS image_bytes
    FROM store_objects
    WHERE starts_with(object_key, 'plates/') AND ends_with(object_key, '.jpg')
        AND object_key NOT IN (SELECT image_key FROM ({_ANNOTATIONS_SQL}))
"""


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per folder, which also gives the crop count per class."""
    return inventory.folder_inventory(_load_objects(spark, data_dir))


FOLDER_INVENTORY_SQL = """
    SELECT regexp_extract(object_key, '(?s)^(.*)/', 1) AS folder, count(*) AS n_objects,
        count(*) FILTER (ends_with(object_key, '.json')) AS n_json,
        count(*) FILTER (ends_with(object_key, '.jpg')) AS n_jpg,
        sum(size_bytes)::BIGINT AS total_bytes
    FROM store_objects
    WHERE NOT ends_with(object_key, '/')
    GROUP BY folder
"""


def pending_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples to process on restart: those with missing, incomplete or stale outputs."""
    return inventory.pending_samples(
        _load_objects(spark, data_dir), SOURCE_PREFIX, OUTPUT_PREFIX
    )


PENDING_SAMPLES_SQL = f"""
    WITH expected AS (
        SELECT a.object_key AS annotation_key, greatest(a.modified_at, i.modified_at) AS changed_at,
            unnest(['images/' || stem || '.jpg', 'labels/' || stem || '.json']) AS output_key
        FROM ({_ANNOTATIONS_SQL}) a JOIN store_objects i ON i.object_key = image_key
    )
    SELECT annotation_key, ['new', 'unfinished', 'stale'][count(object_key) + 1] AS reason
    FROM expected
    LEFT JOIN store_objects ON object_key = 'output/segmentation/' || output_key AND size_bytes > 0
    GROUP BY annotation_key, changed_at
    HAVING count(object_key) < 2 OR min(modified_at) < changed_at
"""


def dataset_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage used by the segmentation and classification datasets with the source data."""
    return inventory.dataset_storage(
        _load_objects(spark, data_dir), SOURCE_PREFIX, OUTPUT_PREFIX
    )


DATASET_STORAGE_SQL = """
    WITH totals AS (
        SELECT CASE WHEN starts_with(object_key, 'plates/') THEN 'source'
                WHEN starts_with(object_key, 'output/segmentation/') THEN 'segmentation'
                WHEN starts_with(object_key, 'output/crops/') THEN 'classification'
                ELSE 'other' END AS dataset,
            count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes
        FROM store_objects
        GROUP BY dataset
    )
    SELECT *, total_bytes / (SELECT nullif(total_bytes, 0) FROM totals WHERE dataset = 'source')
        AS ratio_to_source
    FROM totals
"""


def verify_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, empty or unexpected output files, based on the latest uploads in ``plates``."""
    expected_keys_df = catalogue.expected_output_keys(
        load_plates(spark, data_dir, ID_AND_CLASS_FIELDS)
    )
    return inventory.verify_outputs(
        _load_objects(spark, data_dir), expected_keys_df, OUTPUT_PREFIX
    )


VERIFY_DATASETS_SQL = f"""
    WITH expected AS (SELECT DISTINCT 'output/' || output_key AS object_key FROM ({EXPECTED_OUTPUT_KEYS_SQL}))
    SELECT object_key, 'missing' AS finding FROM expected ANTI JOIN store_objects USING (object_key)
    UNION ALL
    SELECT object_key, 'empty' FROM expected JOIN store_objects USING (object_key)
    WHERE size_bytes = 0
    UNION ALL
    SELECT object_key, 'unexpected' FROM store_objects ANTI JOIN expected USING (object_key)
    WHERE starts_with(object_key, 'output/')
"""


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each object a sequential row ID in key order."""
    return with_row_ids(
        _load_objects(spark, data_dir).select("object_key"), ["object_key"]
    )


ROW_IDS_SQL = """
    SELECT object_key, row_number() OVER (ORDER BY object_key) - 1 AS row_id FROM store_objects
"""


def id_range_slice(
    spark: SparkSession, data_dir: str, start_id: int = 20, end_id: int = 120
) -> DataFrame:
    """Return the annotations with row IDs from ``start_id`` (inclusive) to ``end_id`` (exclusive)."""
    keys_df = _load_annotation_objects(spark, data_dir).select("object_key")
    return batching.id_range(keys_df, "object_key", start_id, end_id).select(
        "row_id", "object_key"
    )


ID_RANGE_SLICE_SQL = f"""
    SELECT row_number() OVER (ORDER BY object_key) - 1 AS row_id, object_key
    FROM ({_ANNOTATIONS_SQL})
    QUALIFY row_id >= 20 AND row_id < 120
"""


def fixed_batches(
    spark: SparkSession, data_dir: str, batch_size: int = batching.BATCH_SIZE
) -> DataFrame:
    """Return the file count, key range and total bytes of each consecutive batch of ``batch_size`` annotations."""
    files_df = _load_annotation_objects(spark, data_dir).select(
        "object_key", "size_bytes"
    )
    return (
        batching.with_batch_ids(files_df, "object_key", batch_size)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_files"),
            F.min("object_key").alias("first_key"),
            F.max("object_key").alias("last_key"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


FIXED_BATCHES_SQL = f"""
    SELECT batch_id, count(*) AS n_files, min(object_key) AS first_key, max(object_key) AS last_key,
        sum(size_bytes)::BIGINT AS total_bytes
    FROM (
        SELECT *, (row_number() OVER (ORDER BY object_key) - 1) // 100 AS batch_id
        FROM ({_ANNOTATIONS_SQL})
    )
    GROUP BY batch_id
"""


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each object to one of 20 deterministic pseudo-random splits of about 5% each."""
    return batching.with_split_ids(
        _load_objects(spark, data_dir).select("object_key"), "object_key"
    )


def _load_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "store_objects")


def _load_annotation_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.filter_annotations(_load_objects(spark, data_dir), SOURCE_PREFIX)
