"""Operations on image DataFrames with ``path`` and ``content`` columns. Annotations are not required."""

import struct

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platework.functions import images
from platework.functions.boxes import TARGET_SIZE, Size
from platework.operators.tables import map_with_errors

# JPEG markers: start of image (SOI), quantisation tables (DQT), start of scan (SOS), start of frame (SOF).
_START = b"\xff\xd8"
_TABLES = 0xFFDB
_SCAN = 0xFFDA
_PROGRESSIVE_BY_SOF_MARKER = {0xFFC0: False, 0xFFC1: False, 0xFFC2: True}

# Sum of the JPEG standard's example luminance table, which encoders scale by their quality setting.
_STANDARD_QUANT_TABLE_SUM = 3688


def describe_images(files_df: DataFrame) -> DataFrame:
    """Return each image's ``readable`` flag with its size, ``channels`` and ``mean_grey``, or ``error``."""
    stats = F.col("measures")
    return files_df.withColumn(
        "measures", images.compute_image_stats(F.col("content"))
    ).select(
        "path",
        stats["width"].isNotNull().alias("readable"),
        stats["width"].alias("img_w"),
        stats["height"].alias("img_h"),
        "measures.channels",
        images.mean_grey(stats).alias("mean_grey"),
        "measures.error",
    )


def resize(
    files_df: DataFrame, size: Size = TARGET_SIZE, quality: int = images.RESIZED_QUALITY
) -> DataFrame:
    """Resize readable images to ``size``, ignoring aspect ratio; return ``path`` and JPEG ``content``."""
    resized = images.render_image(F.col("content"), size, resized_quality=quality)[
        "resized"
    ]
    return files_df.select("path", resized.alias("content")).filter(
        F.col("content").isNotNull()
    )


def describe_compression(files_df: DataFrame) -> DataFrame:
    """Parse each JPEG header and return its ``quality`` and ``progressive`` flag, or an ``error``.

    Low quality means that fine detail was already lost before cropping. Pixel data is not decoded.
    """

    def parse_header(content: bytes) -> dict[str, int | bool]:
        if not content.startswith(_START):
            raise ValueError("not a JPEG")
        metadata, offset = {}, len(_START)
        while (segment := struct.unpack_from(">HH", content, offset))[0] != _SCAN:
            marker, length = segment
            if marker in _PROGRESSIVE_BY_SOF_MARKER:
                metadata["progressive"] = _PROGRESSIVE_BY_SOF_MARKER[marker]
            elif marker == _TABLES and "quality" not in metadata:
                quant_table = struct.unpack_from(
                    ">64H" if content[offset + 4] >> 4 else "64B", content, offset + 5
                )
                scale_pct = 100 * sum(quant_table) / _STANDARD_QUANT_TABLE_SUM
                metadata["quality"] = round(
                    100 - scale_pct / 2 if scale_pct <= 100 else 5000 / scale_pct
                )
            offset += 1 if marker == 0xFFFF else 2 + length
        return metadata

    schema = StructType.fromDDL("quality int, progressive boolean")
    return map_with_errors(files_df, "content", parse_header, schema).select(
        "path", "result.*", "error"
    )
