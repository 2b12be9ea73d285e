"""Queries on ``plates``, the catalogue with one row per annotation upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platework.functions import paths
from platework.functions.boxes import ASSUMED_SOURCE_SIZE, GEOMETRY
from platework.operators import catalogue
from platework.operators.tables import run_sql
from platework.schemas import BOX_SCHEMA
from platework.scratch import scratch_path
from platework.sources.tables import load_plates, load_table, save_table

CLASS_AND_SIZE_FIELDS = ("class", "width", "height")
ID_AND_CLASS_FIELDS = ("id", "class")

STEM_SQL = r"regexp_replace(string_split(path, '/')[-1], '\.json$', '')"

LATEST_PLATES_SQL = """
    SELECT * FROM plates
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, upload_id DESC) = 1
"""

EXPECTED_OUTPUT_KEYS_SQL = f"""
    SELECT * FROM (
        SELECT path, unnest(list_concat(
            ['segmentation/images/' || stem || '.jpg', 'segmentation/labels/' || stem || '.json'],
            ['crops/' || box.class || '/' || sample_id || '_' || box.id || '.jpg' FOR box IN labels]
        )) AS output_key
        FROM (SELECT *, {STEM_SQL} AS stem FROM ({LATEST_PLATES_SQL}))
    )
    WHERE output_key IS NOT NULL
"""

_BOXES_SQL = """
    SELECT * EXCLUDE (box), box.*
    FROM (
        SELECT upload_id, sample_id, background, img_w, img_h,
            generate_subscripts(labels, 1)::INT AS pos, unnest(labels) AS box
        FROM plates
    )
"""


def sidecar_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annotation's local path, image path and file stem."""
    local_path = paths.local_path(F.col("path"))
    return _load_plates_table(spark, data_dir).select(
        "upload_id",
        local_path.alias("local_path"),
        paths.sidecar_path(local_path).alias("image_path"),
        paths.stem(local_path).alias("stem"),
    )


SIDECAR_PATHS_SQL = f"""
    SELECT upload_id, path AS local_path,
        CASE WHEN ends_with(path, '.json') THEN path[:-6] || '.jpg' END AS image_path,
        {STEM_SQL} AS stem
    FROM (SELECT upload_id, regexp_replace(path, '^file:', '') AS path FROM plates)
"""


def explode_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten annotations into one row per bounding box."""
    boxes_df = catalogue.explode_boxes(_load_plates_table(spark, data_dir))
    return boxes_df.select("upload_id", "pos", "sample_id", "background", "box.*")


EXPLODE_BOXES_SQL = f"""
    SELECT upload_id, pos, sample_id, background, id, class, x, y, width, height FROM ({_BOXES_SQL})
"""


def rescale_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale boxes from an assumed 2048x2048 source image to 1024x1024."""
    rescaled_df = catalogue.rescale_boxes(
        _load_plates_table(spark, data_dir), ASSUMED_SOURCE_SIZE
    )
    box_cols = (
        F.col("box")[field.name].cast(field.dataType).alias(field.name)
        for field in BOX_SCHEMA
    )
    return rescaled_df.select("upload_id", "pos", *box_cols)


RESCALE_BOXES_SQL = f"""
    SELECT upload_id, pos, id, class,
        x // 2 AS x, y // 2 AS y, width // 2 AS width, height // 2 AS height
    FROM ({_BOXES_SQL})
"""


def rescale_boxes_true_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale boxes from the actual image size to 1024x1024, skipping images of unknown size."""
    return catalogue.rescale_boxes(_load_plates_table(spark, data_dir)).select(
        "upload_id", "pos", "box.*"
    )


RESCALE_BOXES_TRUE_SIZE_SQL = f"""
    SELECT upload_id, pos, id, class,
        x::BIGINT * 1024 // img_w AS x, y::BIGINT * 1024 // img_h AS y,
        width::BIGINT * 1024 // img_w AS width, height::BIGINT * 1024 // img_h AS height
    FROM ({_BOXES_SQL})
    WHERE img_w > 0 AND img_h > 0
"""


def crop_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each box's crop rectangle in pixels and whether it is within the image bounds."""
    return catalogue.crop_rectangles(load_plates(spark, data_dir, GEOMETRY))


CROP_RECTANGLES_SQL = f"""
    SELECT upload_id, pos, x::BIGINT AS x0, y::BIGINT AS y0, x0 + width AS x1, y0 + height AS y1,
        CASE WHEN img_w > 0 AND img_h > 0
            THEN 0 <= x0 AND x0 < x1 AND x1 <= img_w AND 0 <= y0 AND y0 < y1 AND y1 <= img_h
        END AS inside
    FROM ({_BOXES_SQL})
    WHERE x IS NOT NULL AND y IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
"""


def scaled_area_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box count, plate count and total box area at 1024x1024 per background and class."""
    return catalogue.scaled_area_by_class(
        load_plates(spark, data_dir, CLASS_AND_SIZE_FIELDS)
    )


SCALED_AREA_BY_CLASS_SQL = f"""
    SELECT background, class, count(*) AS n_boxes, count(DISTINCT upload_id) AS n_plates,
        coalesce(sum((width::BIGINT * 1024 // img_w) * (height::BIGINT * 1024 // img_h))
            FILTER (width > 0 AND height > 0), 0)::BIGINT AS scaled_area
    FROM ({_BOXES_SQL})
    WHERE img_w > 0 AND img_h > 0
    GROUP BY background, class
"""


def mean_box_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean box width and height per background and class."""
    return catalogue.mean_box_size(load_plates(spark, data_dir, CLASS_AND_SIZE_FIELDS))


MEAN_BOX_SIZE_SQL = f"""
    SELECT background, class, count(*) AS n_boxes, avg(width) AS avg_width, avg(height) AS avg_height
    FROM ({_BOXES_SQL})
    GROUP BY background, class
"""


def approx_box_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 25th, 50th, 75th and 95th percentiles of box area per class."""
    return catalogue.box_area_quantiles(
        load_plates(spark, data_dir, CLASS_AND_SIZE_FIELDS), [5, 25, 50, 75, 95]
    )


def rescaled_box_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-bounds and degenerate boxes after rescaling from the assumed and actual image sizes."""
    return catalogue.count_rescaling_errors(load_plates(spark, data_dir, GEOMETRY))


RESCALED_BOX_FAULTS_SQL = f"""
    WITH sourced AS (
        SELECT *, unnest(['assumed', 'real']) AS scaling,
            unnest([2048, img_w]) AS source_w, unnest([2048, img_h]) AS source_h
        FROM ({_BOXES_SQL})
        WHERE img_w > 0 AND img_h > 0
            AND x IS NOT NULL AND y IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL
    ), scaled AS (
        SELECT scaling, background,
            x::BIGINT * 1024 // source_w AS x, y::BIGINT * 1024 // source_h AS y,
            width::BIGINT * 1024 // source_w AS w, height::BIGINT * 1024 // source_h AS h
        FROM sourced
    )
    SELECT scaling, background, count(*) AS n_boxes,
        count(*) FILTER (x < 0 OR y < 0 OR x + w > 1024 OR y + h > 1024) AS n_off_canvas,
        count(*) FILTER (w <= 0 OR h <= 0) AS n_collapsed
    FROM scaled
    GROUP BY scaling, background
"""


def annotation_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose declared count, classes or sample ID do not match their boxes or file name."""
    return catalogue.find_annotation_mismatches(_load_plates_table(spark, data_dir))


ANNOTATION_MISMATCHES_SQL = f"""
    WITH boxes AS ({_BOXES_SQL}), declared AS (SELECT upload_id, unnest(classes) AS class FROM plates)
    SELECT upload_id, 'count' AS finding FROM plates
    WHERE colonies_number NOT IN (-1, coalesce(len(labels), 0))
    UNION
    SELECT upload_id, 'undeclared_class' FROM boxes ANTI JOIN declared USING (upload_id, class)
    WHERE class IS NOT NULL
    UNION
    SELECT upload_id, 'repeated_box_id' FROM boxes GROUP BY upload_id, id HAVING count(id) > 1
    UNION
    SELECT upload_id, 'sample_id' FROM plates WHERE sample_id::VARCHAR IS DISTINCT FROM {STEM_SQL}
"""


def output_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output key collisions, where multiple samples or boxes would write to the same file."""
    return catalogue.find_key_collisions(
        load_plates(spark, data_dir, ID_AND_CLASS_FIELDS)
    )


OUTPUT_KEY_CLASHES_SQL = f"""
    SELECT output_key, count(*) AS n_claims, count(DISTINCT path) AS n_paths, min(path) AS first_path
    FROM ({EXPECTED_OUTPUT_KEYS_SQL})
    GROUP BY output_key
    HAVING n_claims > 1
"""


def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested catalogue to Parquet, read it back and summarise each row."""
    reloaded_df = save_table(
        _load_plates_table(spark, data_dir), scratch_path(spark, "plates")
    )
    return reloaded_df.select(
        "upload_id",
        "path",
        "modified_at",
        "sample_id",
        "background",
        F.array_size("classes").alias("n_classes"),
        F.array_size("labels.class").alias("n_boxes"),
        F.try_element_at("labels.class", F.lit(-1)).alias("last_class"),
    )


PARQUET_ROUND_TRIP_SQL = """
    SELECT upload_id, path, modified_at, sample_id, background,
        len(classes)::INT AS n_classes, len(labels)::INT AS n_boxes, labels[-1].class AS last_class
    FROM plates
"""


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the catalogue's two large array columns so they are pruned from the scan."""
    return _load_plates_table(spark, data_dir).drop("classes", "labels")


DROP_COLUMN_SQL = "SELECT * EXCLUDE (classes, labels) FROM plates"


def sql_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's share of the colonies per background using Spark SQL."""
    query = """
        SELECT background, class, count(*) AS n_boxes,
            count(*) / sum(count(*)) OVER (PARTITION BY background) AS share
        FROM plates LATERAL VIEW explode(labels.class) AS class
        GROUP BY background, class
    """
    return run_sql(spark, query, {"plates": _load_plates_table(spark, data_dir)})


CLASS_SHARES_SQL = f"""
    SELECT background, class, count(*) AS n_boxes,
        n_boxes / sum(n_boxes) OVER (PARTITION BY background) AS share
    FROM ({_BOXES_SQL})
    GROUP BY background, class
"""


def _load_plates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "plates")
