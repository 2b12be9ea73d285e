"""Bounding box geometry using exact 64-bit integer arithmetic.

A box is a struct of ``id``, ``class``, ``x`` and ``y`` (the top-left corner), ``width`` and ``height``.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from platework.schemas import BOX_SCHEMA

type Size = tuple[int, int]
type RowSize = tuple[int | Column, int | Column]

# (width, height) of segmentation images, and the size assumed for source images that are not measured.
TARGET_SIZE = (1024, 1024)
ASSUMED_SOURCE_SIZE = (2048, 2048)

MAX_JPEG_SIDE = 65500
GEOMETRY = ("x", "y", "width", "height")
_AXES = {"x": 0, "y": 1, "width": 0, "height": 1}


def coalesce_labels(labels: Column) -> Column:
    """Return ``labels``, replacing null with an empty array."""
    return F.coalesce(labels, F.array())


def rescale_box(
    box: Column,
    source_size: RowSize,
    target_size: Size = TARGET_SIZE,
    fields: Sequence[str] = BOX_SCHEMA.names,
) -> Column:
    """Rescale a box from ``source_size`` to ``target_size`` and return the selected ``fields``.

    Each coordinate and dimension is truncated toward zero independently. The box is not clipped.
    """

    def scale_field(name: str) -> Column:
        if name not in _AXES:
            return box[name]
        numerator = box[name].cast("bigint") * target_size[_AXES[name]]
        return F.call_function("div", numerator, F.lit(source_size[_AXES[name]]))

    return F.struct(*(scale_field(name).alias(name) for name in fields))


def rescale_labels(
    labels: Column, source_size: RowSize, target_size: Size = TARGET_SIZE
) -> Column:
    """Rescale every box in ``labels``, preserving order. A null array becomes an empty array."""
    return F.transform(
        coalesce_labels(labels), lambda box: rescale_box(box, source_size, target_size)
    )


def corners(box: Column) -> Column:
    """Return the corners as an ``(x0, y0, x1, y1)`` struct with exclusive right and bottom edges."""
    x = box["x"].cast("bigint")
    y = box["y"].cast("bigint")
    right = x + box["width"]
    bottom = y + box["height"]
    return F.struct(x.alias("x0"), y.alias("y0"), right.alias("x1"), bottom.alias("y1"))


def area(box: Column) -> Column:
    """Return the area of the box (width times height)."""
    return box["width"].cast("bigint") * box["height"]


def total_area(labels: Column) -> Column:
    """Sum the box areas, skipping boxes with a null width or height. Return 0 for an empty array."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        labels, zero, lambda total, box: total + F.coalesce(area(box), zero)
    )


def has_non_null_fields(box: Column, fields: Sequence[str] = GEOMETRY) -> Column:
    """Return whether all the given fields are non-null."""
    return reduce(and_, (box[name].isNotNull() for name in fields))


def has_positive_size(box: Column) -> Column:
    """Return whether both width and height are positive."""
    return (box["width"] > 0) & (box["height"] > 0)


def is_out_of_bounds(box: Column, image_size: RowSize) -> Column:
    """Return whether the box extends beyond the image bounds."""
    coords = corners(box)
    return (
        (coords["x0"] < 0)
        | (coords["y0"] < 0)
        | (coords["x1"] > image_size[0])
        | (coords["y1"] > image_size[1])
    )


def count_out_of_bounds_pixels(box: Column, image_size: RowSize) -> Column:
    """Count the pixels of the box that lie outside the image bounds."""
    coords = corners(box)

    def overlap_length(start: Column, end: Column, axis_length: int | Column) -> Column:
        return F.greatest(
            F.least(end, F.lit(axis_length)) - F.greatest(start, F.lit(0)), F.lit(0)
        )

    overlap_width = overlap_length(coords["x0"], coords["x1"], image_size[0])
    overlap_height = overlap_length(coords["y0"], coords["y1"], image_size[1])
    return area(box) - overlap_width * overlap_height


def fits_jpeg(box: Column) -> Column:
    """Return whether the box dimensions are within JPEG size limits."""
    return box["width"].between(1, MAX_JPEG_SIDE) & box["height"].between(
        1, MAX_JPEG_SIDE
    )


def has_safe_class(box: Column) -> Column:
    """Return whether the class is safe to use as a directory name, with no risk of path traversal."""
    return ~box["class"].isin("", ".", "..") & ~box["class"].rlike(r"[/\\\x00-\x1f]")


def first_invalid_position(
    labels: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the 1-based index of the first box that fails ``predicate``, or 0 if none does."""
    return F.array_position(
        F.transform(labels, lambda box: predicate(box)), False
    ).cast("int")
