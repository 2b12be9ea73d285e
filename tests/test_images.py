"""Tests for image cropping, resizing and detection of unreadable files."""

import struct
import time
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from platework.functions import images
from platework.schemas import BOX_SCHEMA
from tests.support.compare import final_plan
from tests.support.odd_tables import box
from tests.support.pictures import cut, gradient


@pytest.fixture
def render(spark):
    def run(content, size=None, boxes=(), **options):
        schema = f"content binary, labels array<{BOX_SCHEMA.simpleString()}>"
        rendered_col = images.render_image(
            F.col("content"), size, F.col("labels"), **options
        )
        return (
            spark.createDataFrame([(content, list(boxes))], schema)
            .select(rendered_col)
            .collect()[0][0]
        )

    return run


def mean_absolute_error(actual, expected):
    assert actual.shape == expected.shape
    return np.abs(actual.astype(float) - expected).mean()


def with_segment(jpeg, marker, payload):
    return (
        jpeg[:20]
        + bytes([0xFF, marker])
        + struct.pack(">H", len(payload) + 2)
        + payload
        + jpeg[20:]
    )


@pytest.mark.parametrize("channels", [1, 3])
def test_crops_preserve_source_pixels_and_pad_with_black(render, pictures, channels):
    content = pictures.encode(gradient(200, 100, channels))
    boxes = [
        box(),
        box(x=190, y=90),
        box(x=-8, y=-8, width=216, height=116),
        box(x=200),
        box(y=-17),
    ]
    crops = render(content, (16, 16), boxes).crops
    for bbox, crop in zip(boxes, crops, strict=True):
        assert (
            mean_absolute_error(
                pictures.decode(crop), cut(pictures.decode(content), bbox)[0]
            )
            < 5
        )


def test_right_and_bottom_edges_are_exclusive(render, pictures):
    pixels = np.zeros((32, 32, 1))
    pixels[8:16, 8:16] = 255
    boxes = [box(x=x, y=y, width=8, height=8) for x, y in [(8, 8), (9, 8), (8, 7)]]
    crops = render(pictures.encode(pixels), boxes=boxes).crops
    assert [(pictures.decode(crop) > 128).sum() for crop in crops] == [64, 56, 56]


@pytest.mark.parametrize(
    "source", [(1, 1), (3, 500), (64, 48), (333, 217), (4000, 3000)]
)
def test_resize_stretches_image_without_padding(render, pictures, source):
    content = pictures.encode(np.full((source[1], source[0], 3), (200, 120, 40)))
    rendered = render(content, (64, 48))
    assert (rendered.img_w, rendered.img_h) == source
    resized = pictures.decode(rendered.resized)
    assert resized.shape == (48, 64, 3)
    assert np.abs(resized.astype(int) - (200, 120, 40)).max() <= 3


def test_pixels_do_not_leak_between_images_in_same_task(spark, pictures):
    rng = np.random.default_rng(1)
    shapes = [(*rng.integers(1, 400, 2), rng.choice([1, 3])) for _ in range(60)]
    rows = [
        (level, pictures.encode(np.full(shape, level)))
        for level, shape in zip(cycle([20, 240]), shapes)
    ]
    images_df = spark.createDataFrame(rows, "level int, content binary").coalesce(1)
    for level, rendered in images_df.select(
        "level", images.render_image(F.col("content"), (50, 70))
    ).collect():
        assert np.abs(pictures.decode(rendered.resized).astype(int) - level).max() <= 1


def test_resize_preserves_orientation(render, pictures):
    resized = render(pictures.encode(gradient(900, 300)), (100, 200)).resized
    assert mean_absolute_error(pictures.decode(resized), gradient(100, 200)) < 2


def test_heavy_downscaling_averages_fine_detail(render, pictures):
    stripes = np.zeros((64, 1024, 1))
    stripes[:, ::8] = 240
    resized = pictures.decode(render(pictures.encode(stripes), (64, 64)).resized)
    assert np.abs(resized.astype(int) - 30).max() <= 4


def test_higher_jpeg_quality_produces_larger_output(render, pictures):
    noise = pictures.encode(np.random.default_rng(0).integers(0, 256, (64, 64, 3)))
    low, high = (
        render(noise, (64, 64), [box()], resized_quality=quality, crop_quality=quality)
        for quality in (20, 95)
    )
    assert len(low.resized) < len(high.resized) and len(low.crops[0]) < len(
        high.crops[0]
    )


def test_jpeg_truncated_at_any_byte_is_unreadable(spark, pictures):
    content = pictures.encode(gradient(40, 30))
    truncated_col = F.substr(F.lit(content), F.lit(1), F.col("id").cast("int"))
    stats_df = spark.range(len(content) + 1).withColumn(
        "measures", images.compute_image_stats(truncated_col)
    )
    assert [row.id for row in stats_df.filter("measures.error IS NULL").collect()] == [
        len(content)
    ]


def test_bytes_after_end_marker_are_ignored(render, pictures):
    assert render(pictures.encode(gradient(40, 30)) + b"\0trailing").img_w == 40


def test_end_marker_in_comment_does_not_mask_truncation(render, pictures):
    content = with_segment(pictures.encode(gradient(40, 30)), 0xFE, b"\xff\xd9")
    assert render(content).error is None
    assert "end marker" in render(content[:-10]).error


def test_icc_profile_does_not_change_pixel_values(spark, render, pictures):
    awt_color = spark._jvm.java.awt.color
    profile = bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    plain_jpeg = pictures.encode(gradient(40, 30))
    icc_jpeg = with_segment(plain_jpeg, 0xE2, b"ICC_PROFILE\0\1\1" + profile)
    assert render(icc_jpeg, (20, 20), [box()]) == render(plain_jpeg, (20, 20), [box()])


def test_non_jpeg_formats_are_unreadable(render, pictures):
    assert "JPEG" in render(pictures.encode(gradient(40, 30), "png")).error


@pytest.mark.parametrize("channels", [2, 4])
def test_unsupported_channel_counts_are_unreadable(render, pictures, channels):
    content = pictures.encode(gradient(8, 8, channels=1))
    frame_offset = content.index(b"\xff\xc0")
    # Build a synthetic frame header that declares extra channels.
    header = struct.pack(">HBHHB", 8 + 3 * channels, 8, 8, 8, channels)
    header += b"".join(bytes([channel + 1, 0x11, 0]) for channel in range(channels))
    assert (
        "channel"
        in render(
            content[: frame_offset + 2] + header + content[frame_offset + 13 :]
        ).error
    )


@pytest.mark.parametrize("side", [100, 60000])
def test_incorrect_header_dimensions_produce_row_level_error(render, pictures, side):
    content = pictures.encode(gradient(40, 30))
    size_offset = content.index(b"\xff\xc0") + 5
    # Patch the header to declare more pixels than the file contains.
    corrupt_jpeg = (
        content[:size_offset]
        + struct.pack(">HH", side, side)
        + content[size_offset + 4 :]
    )
    assert "pixels" in render(corrupt_jpeg).error


def test_crops_and_resizes_very_large_image(render, pictures):
    white_jpeg = pictures.encode(np.full((80, 80, 1), 255))
    [large_jpeg] = render(
        white_jpeg, boxes=[box(x=-13_920, y=0, width=14_000, height=14_000)]
    ).crops
    rendered = render(large_jpeg, (175, 175), [box(x=13_912, y=0, width=16, height=8)])
    assert (rendered.img_w, rendered.img_h) == (14_000, 14_000)
    assert (pictures.decode(rendered.crops[0]) > 128).sum() == 64
    assert np.argwhere(pictures.decode(rendered.resized) > 128).tolist() == [
        [0, 174, 0]
    ]


@pytest.mark.parametrize(
    ("channels", "progressive"), [(1, False), (3, False), (3, True)]
)
def test_decoding_in_strips_matches_full_decode(
    spark, render, pictures, monkeypatch, channels, progressive
):
    def process_image():
        stats = (
            spark.range(1)
            .select(images.compute_image_stats(F.lit(content), grid=3))
            .first()[0]
        )
        return stats, render(content, (20, 20), boxes), render(content[:-10]).error

    content = pictures.encode(gradient(203, 301, channels), progressive=progressive)
    boxes = [
        box(y=280, height=40),
        box(),
        box(x=-8, y=-8, width=216, height=320),
        box(y=150),
    ]
    full_stats, full_result, _ = process_image()
    monkeypatch.setattr(images, "HELD_BYTES", 203 * 37 * channels)
    strip_stats, strip_result, truncation_error = process_image()
    assert (
        strip_stats == full_stats
        and strip_result.crops == full_result.crops
        and truncation_error
    )
    assert (
        mean_absolute_error(
            pictures.decode(strip_result.resized), pictures.decode(full_result.resized)
        )
        < 2
    )


def test_bicubic_resize_is_sharper_than_bilinear_and_adds_no_border(render, pictures):
    content = pictures.encode(np.repeat([[[60]] * 8 + [[200]] * 8], 16, axis=0))
    bilinear_img, bicubic_img = (
        pictures.decode(
            render(content, (128, 128), bicubic=bicubic, resized_quality=100).resized
        ).astype(int)
        for bicubic in (False, True)
    )
    assert (
        bicubic_img[64, 66] - bicubic_img[64, 61]
        > bilinear_img[64, 66] - bilinear_img[64, 61] + 5
    )
    assert np.abs(bicubic_img[:, [0, -1], 0] - [60, 200]).max() <= 2


def cubic_weights(src_size, dst_size):
    """Return the weight of each source pixel in each output pixel along one axis, with edge replication."""
    positions = np.arange(-2, src_size + 2)
    dist = np.abs(
        ((np.arange(dst_size) + 0.5) * src_size / dst_size - 0.5)[:, None] - positions
    ).clip(max=2)
    weights = np.where(
        dist < 1, 1 + dist**2 * (1.5 * dist - 2.5), -0.5 * (dist - 1) * (dist - 2) ** 2
    )
    return weights @ np.eye(src_size)[positions.clip(0, src_size - 1)]


@pytest.mark.parametrize("channels", [1, 3])
@pytest.mark.parametrize("source", [(1, 1), (3, 70), (64, 30), (97, 61), (128, 96)])
def test_bicubic_resize_matches_cubic_kernel_at_full_contrast(
    render, pictures, source, channels
):
    blocks = (
        np.random.default_rng(2).integers(0, 2, (source[1], source[0], channels)) * 255
    )
    content = pictures.encode(
        blocks.repeat(2, 0).repeat(2, 1)[: source[1], : source[0]], quality=100
    )
    y_weights = cubic_weights(source[1], 48)
    x_weights = cubic_weights(source[0], 64)
    exact = np.einsum(
        "yi,ijc,xj->yxc", y_weights, pictures.decode(content), x_weights, optimize=True
    )
    expected = pictures.decode(pictures.encode(exact.clip(0, 255).round(), quality=100))
    actual = pictures.decode(
        render(content, (64, 48), bicubic=True, resized_quality=100).resized
    )
    assert (
        mean_absolute_error(actual, expected) < 0.6
        and np.abs(actual.astype(int) - expected).max() <= 5
    )


def test_bicubic_resize_runtime_is_close_to_bilinear(spark, pictures):
    def time_resize(bicubic):
        rendered_col = images.render_image(
            F.lit(content), (2048, 2048), bicubic=bicubic
        )
        sizes_df = spark.range(4, numPartitions=1).select(
            F.length(rendered_col["resized"])
        )
        start_time = time.perf_counter()
        sizes_df.collect()
        return time.perf_counter() - start_time

    content = pictures.encode(gradient(200, 200))
    bilinear_seconds, bicubic_seconds = np.min(
        [(time_resize(False), time_resize(True)) for _ in range(8)], axis=0
    )
    assert bicubic_seconds < 1.5 * bilinear_seconds


@pytest.mark.parametrize("channels", [1, 3])
@pytest.mark.parametrize(
    ("source", "size"),
    [
        ((2, 2), (1, 1)),
        ((97, 61), (63, 47)),
        ((128, 96), (64, 48)),
        ((1025, 1025), (1024, 1024)),
    ],
)
def test_bilinear_downscaling_matches_jdk(render, pictures, source, size, channels):
    noise = np.random.default_rng(3).integers(0, 256, (source[1], source[0], channels))
    content = pictures.encode(noise, quality=100)
    expected = pictures.encode(
        pictures.bilinear(pictures.decode(content), *size), quality=100
    )
    actual = render(content, size, resized_quality=100).resized
    assert np.array_equal(pictures.decode(actual), pictures.decode(expected))


def test_null_content_returns_null(render):
    assert render(None, (8, 8), [box()]) is None


def test_filter_and_projection_decode_image_once(spark, pictures):
    files_df = spark.createDataFrame(
        [(pictures.encode(gradient(8, 8)),)], "content binary"
    )
    stats_df = files_df.select(
        images.compute_image_stats(F.col("content")).alias("measures")
    )
    sizes_df = stats_df.filter("measures.error IS NULL").select(
        "measures.width", "measures.height"
    )
    assert final_plan(sizes_df).count("Jpeg.Measure") == 1


@pytest.mark.parametrize(
    "arguments", [{"size": (0, 8)}, {"crop_quality": 0}, {"resized_quality": 101}]
)
def test_invalid_render_options_raise_value_error(spark, arguments):
    with pytest.raises(ValueError):
        images.render_image(F.col("content"), **arguments)
