"""Convert between JPEGs and NumPy arrays with standard JDK ImageIO, independently of the library."""

import numpy as np
import pytest


class ImageCodec:
    """Encode and decode RGB or single-channel arrays of shape (height, width, channels)."""

    def __init__(self, spark, folder):
        self.jvm = spark._jvm
        self.handover = str(folder / "pixels")

    def encode(self, pixels, file_format="jpeg", progressive=False, quality=75):
        height, width, channels = pixels.shape
        image_cls = self.jvm.java.awt.image.BufferedImage
        image = image_cls(
            width,
            height,
            image_cls.TYPE_3BYTE_BGR if channels == 3 else image_cls.TYPE_BYTE_GRAY,
        )
        image.getRaster().setDataElements(
            0, 0, width, height, pixels.astype(np.uint8).tobytes()
        )
        output = self.jvm.java.io.ByteArrayOutputStream()
        imageio = self.jvm.javax.imageio
        writer = imageio.ImageIO.getImageWritersByFormatName(file_format).next()
        options = writer.getDefaultWriteParam()
        options.setProgressiveMode(int(progressive))
        options.setCompressionMode(imageio.ImageWriteParam.MODE_EXPLICIT)
        options.setCompressionQuality(quality / 100)
        stream = imageio.stream.MemoryCacheImageOutputStream(output)
        writer.setOutput(stream)
        writer.write(None, imageio.IIOImage(image, None, None), options)
        stream.close()
        return bytes(output.toByteArray())

    def decode(self, content):
        """Return pixels, or None if not a complete JPEG. Transfers via a BMP file, much faster than Py4J."""
        if not is_complete_jpeg(content):
            return None
        image = self.jvm.javax.imageio.ImageIO.read(
            self.jvm.java.io.ByteArrayInputStream(content)
        )
        assert self.jvm.javax.imageio.ImageIO.write(
            image, "bmp", self.jvm.java.io.File(self.handover)
        )
        height = image.getHeight()
        width = image.getWidth()
        channels = image.getRaster().getNumBands()
        bitmap = np.fromfile(self.handover, np.uint8)
        rows = bitmap[int.from_bytes(bitmap[10:14], "little") :].reshape(height, -1)
        return rows[::-1, : width * channels].reshape(height, width, channels)[
            :, :, ::-1
        ]

    def bilinear(self, pixels, width, height):
        """Resize ``pixels`` with a single pass of the JDK's bilinear transform."""
        awt, (src_height, src_width, channels) = self.jvm.java.awt, pixels.shape
        source = awt.image.Raster.createInterleavedRaster(
            0, src_width, src_height, channels, None
        )
        source.setDataElements(0, 0, src_width, src_height, pixels.tobytes())
        target = awt.image.Raster.createInterleavedRaster(
            0, width, height, channels, None
        )
        scale = awt.geom.AffineTransform.getScaleInstance(
            width / src_width, height / src_height
        )
        awt.image.AffineTransformOp(
            scale, awt.image.AffineTransformOp.TYPE_BILINEAR
        ).filter(source, target)
        return np.frombuffer(target.getDataBuffer().getData(), np.uint8).reshape(
            height, width, channels
        )


def is_complete_jpeg(content):
    return content[:2] == b"\xff\xd8" and content[-2:] == b"\xff\xd9"


def gradient(width, height, channels=3):
    """Generate a gradient image whose colour varies along both axes."""
    x_ramp, y_ramp = np.meshgrid(
        np.linspace(30, 230, width), np.linspace(40, 220, height)
    )
    if channels == 1:
        return ((2 * x_ramp + y_ramp) / 3)[:, :, None]
    return np.dstack([x_ramp, y_ramp, np.full_like(x_ramp, 90)])


def mean_grey(pixels):
    means = pixels.mean(axis=(0, 1))
    return float(means @ [0.299, 0.587, 0.114] if len(means) == 3 else means[0])


def about_as_grey(pixels):
    """Return a matcher for the mean grey level of ``pixels``, with a tolerance of 3% or one level."""
    return pytest.approx(mean_grey(pixels), rel=0.03, abs=1)


def split_quadrants(pixels):
    return [
        quadrant
        for half in np.array_split(pixels, 2)
        for quadrant in np.array_split(half, 2, axis=1)
    ]


def cut(pixels, box):
    """Return the crop for ``box``, padded with black where out of bounds, and the padded pixel count."""
    rows = np.arange(box["y"], box["y"] + box["height"])
    columns = np.arange(box["x"], box["x"] + box["width"])
    height, width, _ = pixels.shape
    in_bounds = np.outer(
        (rows >= 0) & (rows < height), (columns >= 0) & (columns < width)
    )
    clamped_crop = pixels[np.ix_(rows.clip(0, height - 1), columns.clip(0, width - 1))]
    return clamped_crop * in_bounds[:, :, None], int((~in_bounds).sum())
