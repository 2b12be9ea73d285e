"""Pure-Python reference implementation of sample validation and processing, one file at a time."""

import json
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from tests.support.compare import read_rows
from tests.support.pictures import is_complete_jpeg

BOX_KEYS = ("id", "class", "x", "y", "width", "height")


@dataclass
class Sample:
    path: str
    content: bytes
    image: bytes | None
    pictures: object

    @property
    def stem(self):
        return self.path.rpartition("/")[2].removesuffix(".json")

    @cached_property
    def pixels(self):
        return self.pictures.decode(self.image)

    @cached_property
    def document(self):
        """The parsed annotation, or None if the file is invalid JSON or does not match the schema."""
        try:
            document = json.loads(self.content.decode("utf-8"), parse_constant=int)
        except ValueError:
            return None
        return (
            document
            if isinstance(document, dict) and _matches_schema(document)
            else None
        )

    @property
    def boxes(self):
        return self.document.get("labels", [])

    @cached_property
    def finding(self):
        if self.document is None:
            return "not_parsable", None
        if self.boxes is None:
            return "null_labels", None
        for error_code, is_invalid in _BOX_ERROR_CHECKS.items():
            for position, box in enumerate(self.boxes, 1):
                if is_invalid(box):
                    return error_code, position
        if self.boxes and self.document.get("sample_id") is None:
            return "no_sample_id", None
        return "valid", None

    @property
    def valid(self):
        return self.finding[0] == "valid"

    @property
    def crop_keys(self):
        sample_id = self.document.get("sample_id")
        return [
            f"crops/{box['class']}/{sample_id}_{box['id']}.jpg" for box in self.boxes
        ]

    @property
    def segmentation_keys(self):
        return [
            f"segmentation/images/{self.stem}.jpg",
            f"segmentation/labels/{self.stem}.json",
        ]

    @property
    def all_keys(self):
        return self.crop_keys + self.segmentation_keys

    @property
    def size(self):
        return self.pixels.shape[1], self.pixels.shape[0]

    def scaled(self, source_size=(2048, 2048), target_size=(1024, 1024)):
        scale_x, scale_y = map(Fraction, target_size, source_size)
        factors = {"x": scale_x, "y": scale_y, "width": scale_x, "height": scale_y}
        return [
            {
                key: int(box[key] * factors[key]) if key in factors else box[key]
                for key in BOX_KEYS
            }
            for box in self.boxes
        ]


def load_samples(data_dir, codec):
    images = {row["path"]: row["content"] for row in read_rows(data_dir, "image_files")}
    return [
        Sample(
            row["path"], row["content"], images.get(row["path"][:-5] + ".jpg"), codec
        )
        for row in read_rows(data_dir, "annotation_files")
        if row["path"].endswith(".json")
    ]


def expected_statuses(samples, get_output_keys=lambda sample: []):
    """Map each sample's path to its expected status, using ``get_output_keys`` to detect key collisions."""
    key_counts = Counter(
        key for sample in samples if sample.valid for key in get_output_keys(sample)
    )

    def get_status(sample):
        if sample.image is None:
            return "no_image"
        if not sample.valid:
            return "bad_annotation"
        if any(key_counts[key] > 1 for key in get_output_keys(sample)):
            return "key_clash"
        return "ok" if is_complete_jpeg(sample.image) else "bad_image"

    return {sample.path: get_status(sample) for sample in samples}


def successful_samples(samples, get_output_keys=lambda sample: []):
    status_by_path = expected_statuses(samples, get_output_keys)
    return [sample for sample in samples if status_by_path[sample.path] == "ok"]


def is_hidden(path):
    return any(name.startswith((".", "_")) for name in path.split("/"))


def _is_integer(value, bits=32):
    return value is None or (
        type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )


def _is_text(value):
    return value is None or isinstance(value, str)


def _is_list(value, is_valid_element):
    return value is None or (
        isinstance(value, list) and all(map(is_valid_element, value))
    )


def _is_box(box):
    if not isinstance(box, dict):
        return box is None
    return all(
        (_is_text if key == "class" else _is_integer)(box.get(key)) for key in BOX_KEYS
    )


def _matches_schema(document):
    return (
        _is_text(document.get("background"))
        and _is_list(document.get("classes"), _is_text)
        and _is_integer(document.get("colonies_number"))
        and _is_list(document.get("labels"), _is_box)
        and _is_integer(document.get("sample_id"), bits=64)
    )


def _is_unsafe(name):
    return name in ("", ".", "..") or any(char in "/\\" or char < " " for char in name)


_BOX_ERROR_CHECKS = {
    "incomplete_box": lambda box: box is None
    or any(box.get(key) is None for key in BOX_KEYS),
    "bad_size": lambda box: not (
        1 <= box["width"] <= 65500 and 1 <= box["height"] <= 65500
    ),
    "unsafe_class": lambda box: _is_unsafe(box["class"]),
}
