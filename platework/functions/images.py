"""Column expressions for resizing, cropping and measuring JPEG images.

Only complete JPEGs with one or three channels are supported. Any other input yields a struct with the
reason in ``error``, so a bad file never fails a task. Assign a result to its own column before
accessing multiple fields: each reference to the expression decodes the image again.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from platework.functions.boxes import GEOMETRY, MAX_JPEG_SIDE, Size, coalesce_labels
from platework.jvm import call_java

# JPEG quality from 1 to 100. Crops use a higher quality to preserve the original detail: at 75, ringing
# artifacts along a black border can shift a small crop's brightness by more than one level.
RESIZED_QUALITY = 75
CROP_QUALITY = 90

# Maximum bytes of pixel data a task decodes at once (16 megapixels). Larger images are decoded in strips.
HELD_BYTES = 48 * 2**20

# Channel weights for greyscale conversion (ITU-R BT.601).
GREY_WEIGHTS = {"red": 0.299, "green": 0.587, "blue": 0.114}

_RENDER_SCHEMA = (
    "img_w int, img_h int, error string, resized binary, crops array<binary>"
)
_IMAGE_STATS_SCHEMA = (
    "width int, height int, channels int, error string, "
    "cells array<struct<pixels: bigint, red: bigint, green: bigint, blue: bigint>>"
)
_REGIONS_SCHEMA = (
    "img_w int, img_h int, error string, "
    "regions array<struct<x: int, y: int, width: int, height: int, pixels: int, contrast: int>>"
)


def render_image(
    content: Column,
    size: Size | None = None,
    labels: Column | None = None,
    resized_quality: int = RESIZED_QUALITY,
    crop_quality: int = CROP_QUALITY,
    bicubic: bool = False,
) -> Column:
    """Decode an image once and return ``(img_w, img_h, error, resized, crops)``.

    ``resized`` is the full image stretched to ``size``, or null if no size is given. ``bicubic``
    interpolation is sharper but slower than the bilinear default. ``crops`` contains one JPEG per box in
    ``labels``, cropped from the original and padded with black outside the image bounds. The result is
    null if ``content`` is null.
    """
    if not (1 <= resized_quality <= 100 and 1 <= crop_quality <= 100):
        raise ValueError("a JPEG quality must be from 1 to 100")
    if size is not None and not all(1 <= dim <= MAX_JPEG_SIDE for dim in size):
        raise ValueError(f"both sides must be from 1 to {MAX_JPEG_SIDE}, not {size}")
    width, height = (F.lit(dim).cast("int") for dim in size or (None, None))
    crop_boxes = (
        F.array()
        if labels is None
        else F.transform(coalesce_labels(labels), _to_int_box)
    )
    args = (
        content,
        HELD_BYTES,
        width,
        height,
        bicubic,
        resized_quality,
        crop_boxes,
        crop_quality,
    )
    return call_java("Jpeg.Render", _RENDER_SCHEMA, *map(F.lit, args))


def compute_image_stats(content: Column, grid: int = 1) -> Column:
    """Decode an image and return ``(width, height, channels, error, cells)``.

    The image is split into ``grid`` by ``grid`` cells. ``cells`` contains each cell's pixel count and
    per-channel sums in row-major order. The result is null if ``content`` is null.
    """
    return call_java(
        "Jpeg.Measure", _IMAGE_STATS_SCHEMA, content, F.lit(HELD_BYTES), F.lit(grid)
    )


def find_uniform_regions(
    content: Column, size: Size, edge_threshold: int = 18, min_pixels: int = 6
) -> Column:
    """Find uniform regions in an image resized to ``size`` and return ``(img_w, img_h, error, regions)``.

    A region covers at least ``min_pixels`` and ends where the colour difference, summed over the RGB
    channels, reaches ``edge_threshold``. Each region has a bounding box, a pixel count (``pixels``) and
    a ``contrast`` against its surroundings.
    """
    args = (content, HELD_BYTES, *size, edge_threshold, min_pixels)
    return call_java("Regions.Even", _REGIONS_SCHEMA, *map(F.lit, args))


def mean_colour(stats: Column, channel: str, cells: Iterable[int] = (0,)) -> Column:
    """Return the mean ``red``, ``green`` or ``blue`` value (0-255) of ``cells``, or null if they have no pixels."""
    selected_cells = [stats["cells"][index] for index in cells]
    total = reduce(add, (cell[channel] for cell in selected_cells))
    return F.try_divide(total, reduce(add, (cell["pixels"] for cell in selected_cells)))


def mean_grey(stats: Column, cell: int = 0) -> Column:
    """Return the mean grey level (0-255) of one cell. With the default grid, the cell is the whole image."""
    weighted_means = (
        mean_colour(stats, channel, [cell]) * weight
        for channel, weight in GREY_WEIGHTS.items()
    )
    return reduce(add, weighted_means)


def _to_int_box(box: Column) -> Column:
    return F.struct(*(box[name].cast("int").alias(name) for name in GEOMETRY))
