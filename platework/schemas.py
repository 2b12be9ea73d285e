"""Explicit schemas for annotations, processing outcomes and streaming source tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOX_SCHEMA = (
    StructType()
    .add("id", IntegerType())
    .add("class", StringType())
    .add("x", IntegerType())
    .add("y", IntegerType())
    .add("width", IntegerType())
    .add("height", IntegerType())
)

ANNOTATION_SCHEMA = (
    StructType()
    .add("sample_id", LongType())
    .add("background", StringType())
    .add("classes", ArrayType(StringType()))
    .add("colonies_number", IntegerType())
    .add("labels", ArrayType(BOX_SCHEMA))
)

FILE_SCHEMA = StructType().add("path", StringType()).add("content", BinaryType())

PLATE_SCHEMA = StructType(
    [
        *StructType()
        .add("upload_id", LongType())
        .add("path", StringType())
        .add("modified_at", TimestampType()),
        *ANNOTATION_SCHEMA,
        *StructType().add("img_w", IntegerType()).add("img_h", IntegerType()),
    ]
)

STORE_OBJECT_SCHEMA = (
    StructType()
    .add("object_key", StringType())
    .add("size_bytes", LongType())
    .add("modified_at", TimestampType())
)

OUTCOME_SCHEMA = (
    StructType(
        [
            StructField(name, StringType())
            for name in ("path", "stem", "status", "error", "line")
        ]
    )
    .add("img_w", IntegerType())
    .add("img_h", IntegerType())
    .add("n_boxes", IntegerType())
    .add("label_area", LongType())
    .add("output_keys", ArrayType(StringType()))
    .add("n_files", IntegerType())
)

LOG_LINE_SCHEMA = (
    StructType()
    .add("run_id", LongType())
    .add("logged_at", TimestampType())
    .add("worker", StringType())
    .add("line", StringType())
)

SALE_SCHEMA = (
    StructType()
    .add("sale_id", LongType())
    .add("shop", StringType())
    .add("product", StringType())
    .add("quantity", IntegerType())
)

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

FLOWER_CSV_SCHEMA = (
    StructType()
    .add("plot", IntegerType())
    .add("sepal_length", DoubleType())
    .add("sepal_width", DoubleType())
    .add("petal_length", DoubleType())
    .add("petal_width", DoubleType())
    .add("species", StringType())
)
