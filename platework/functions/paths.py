"""Column expressions for a sample's source paths and output keys.

Prefixes and suffixes are literal and case-sensitive, and match only at the start or end of a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ANNOTATION_SUFFIX = ".json"
IMAGE_SUFFIX = ".jpg"

# Directory layout of the two datasets under an output root.
SEGMENTATION_FOLDER = "segmentation/"
IMAGES_FOLDER = "segmentation/images/"
LABELS_FOLDER = "segmentation/labels/"
CROPS_FOLDER = "crops/"


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the start of ``text``, if present."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def strip_suffix(text: Column, suffix: str) -> Column:
    """Remove ``suffix`` from the end of ``text``, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def local_path(location: Column) -> Column:
    """Strip a leading ``file:`` scheme. Other schemes are preserved."""
    return strip_prefix(location, "file:")


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def stem(path: Column) -> Column:
    """Return an annotation's file name without its extension."""
    return strip_suffix(file_name(path), ANNOTATION_SUFFIX)


def is_annotation(path: Column, prefix: str = "") -> Column:
    """Return whether ``path`` is an annotation file under ``prefix``."""
    return path.startswith(prefix) & path.endswith(ANNOTATION_SUFFIX)


def is_image(path: Column, prefix: str = "") -> Column:
    """Return whether ``path`` could be the sidecar image of an annotation under ``prefix``."""
    return path.startswith(prefix) & path.endswith(IMAGE_SUFFIX)


def is_hidden(path: Column) -> Column:
    """Return whether any component of a relative path starts with a dot or an underscore."""
    return path.rlike(r"(\A|/)[._]")


def sidecar_path(path: Column) -> Column:
    """Return the path of an annotation's sidecar image, or null if ``path`` is not an annotation."""
    image_path = F.concat(strip_suffix(path, ANNOTATION_SUFFIX), F.lit(IMAGE_SUFFIX))
    return F.when(path.endswith(ANNOTATION_SUFFIX), image_path)


def annotation_path(image_path: Column) -> Column:
    """Return the annotation path corresponding to an image."""
    return F.concat(strip_suffix(image_path, IMAGE_SUFFIX), F.lit(ANNOTATION_SUFFIX))


def sanitize_name(text: Column) -> Column:
    """Return a name that is valid on any storage backend.

    Short names with only safe characters are unchanged; others become a sanitized prefix plus a hash.
    """
    sanitized = F.regexp_replace(
        F.left(text, F.lit(40)), r"[^A-Za-z0-9 .-]|[ .]\z", "-"
    )
    return F.when(sanitized == text, text).otherwise(
        F.concat(sanitized, F.lit("~"), F.hex(F.xxhash64(text)))
    )


def image_key(sample_stem: Column) -> Column:
    """Return the output key for a sample's resized image."""
    return F.concat(F.lit(IMAGES_FOLDER), sample_stem, F.lit(IMAGE_SUFFIX))


def labels_key(sample_stem: Column) -> Column:
    """Return the output key for a sample's rescaled annotation."""
    return F.concat(F.lit(LABELS_FOLDER), sample_stem, F.lit(ANNOTATION_SUFFIX))


def parse_segmentation_stem(key: Column) -> Column:
    """Extract the sample stem from an ``image_key`` or ``labels_key``. Return null for any other key."""

    def extract_between(prefix: str, suffix: str) -> Column:
        sample_stem = F.substr(
            key, F.lit(len(prefix) + 1), F.length(key) - len(prefix + suffix)
        )
        return F.when(key.startswith(prefix) & key.endswith(suffix), sample_stem)

    return F.coalesce(
        extract_between(IMAGES_FOLDER, IMAGE_SUFFIX),
        extract_between(LABELS_FOLDER, ANNOTATION_SUFFIX),
    )


def crop_key(sample_id: Column, box: Column) -> Column:
    """Return the output key ``crops/<class>/<sample_id>_<id>.jpg``, or null if any component is null."""
    name = F.concat(sample_id.cast("string"), F.lit("_"), box["id"].cast("string"))
    return F.concat(
        F.lit(CROPS_FOLDER), box["class"], F.lit("/"), name, F.lit(IMAGE_SUFFIX)
    )


def segmentation_keys(sample_stem: Column) -> Column:
    """Return a sample's image and labels keys in the segmentation dataset."""
    return F.array(image_key(sample_stem), labels_key(sample_stem))


def crop_keys(sample_id: Column, labels: Column) -> Column:
    """Return a sample's crop keys in box order, skipping boxes whose key is null."""
    keys = F.transform(labels, lambda box: crop_key(sample_id, box))
    return F.coalesce(F.array_compact(keys), F.array())


def output_kind(key: Column) -> Column:
    """Classify an output key by folder as ``crop``, ``image`` or ``labels``. Return null for any other key."""
    return (
        F.when(key.startswith(CROPS_FOLDER), "crop")
        .when(key.startswith(IMAGES_FOLDER), "image")
        .when(key.startswith(LABELS_FOLDER), "labels")
    )
