"""Small edge-case tables. All data, including the corrupt files, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platework import schemas
from tests.support.pictures import gradient

INT_MAX = 2**31 - 1
STORED_FILE_SCHEMA = (
    "path string, content binary, length bigint, modified_at timestamp, uploader string"
)

# Strings that differ only in case, whitespace or Unicode normalization, plus two whose UTF-16
# sort order is the reverse of their code point order.
CONFUSABLE_STRINGS = ["a", "A", "a ", "\u00f1", "n\u0303", "\uff5e", "\U0001f34e", ""]


def at(minutes, microseconds=0):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        minutes=minutes, microseconds=microseconds
    )


def box(box_id=1, kind="disc", x=10, y=12, width=21, height=17):
    return {
        "id": box_id,
        "class": kind,
        "x": x,
        "y": y,
        "width": width,
        "height": height,
    }


def annotation(sample_id, *boxes, **extra_fields):
    return json.dumps(
        {"labels": list(boxes), "sample_id": sample_id, **extra_fields}, indent=4
    ).encode()


def annotation_files():
    """Return annotation file contents, keyed by path without the extension."""
    valid_json = annotation(900, box())
    return {
        "plates/a/plain": annotation(
            1, box(), box(2, "flat", 41, 3, 39, 39), background="dark"
        ),
        "plates/a/other id": annotation(
            -2, box(-7), classes=["disc", None, "x"], colonies_number=-1
        ),
        "plates/a/grey": annotation(3, box(), box(2, x=-5, y=-3)),
        "plates/a/edges": annotation(
            4,
            box(1, x=-3, y=70, width=39),
            box(2, x=110, width=1, height=1),
            box(3, x=INT_MAX, y=-INT_MAX - 1),
            box(4, x=-50, y=-50, width=300, height=300),
            box(5, x=0, width=65500, height=1),
        ),
        "plates/a/classes": annotation(
            2**63 - 1,
            *(
                box(1, name)
                for name in [*CONFUSABLE_STRINGS[:-1], "07", "a:b=%2F [*]", "_x", "..."]
            ),
        ),
        "plates/a/extra": annotation(
            6,
            {**box(), "note": 1},
            Labels="kept",
            empty={},
            capture={"rig": "c\u00e1m", "f": [1.5, None]},
        ),
        "plates/a/repeated key": b'{"labels": 5, "sample_id": "7", "sample_id": 7, "l\\u0061bels": []}',
        "plates/a/no labels": b'\r\n {"background": null, "classes": []}\r\n',
        "plates/a/empty object": b"{}",
        "plates/export.json/x.json.v2 50%+ERROR \u00e9": annotation(8, box()),
        "plates/a/._hidden": annotation(9, box()),
        "plates/_private/inside": annotation(10, box()),
        "plates/a/": annotation(11),
        "plates/a/twin": annotation(12, box()),
        "plates/b/twin": annotation(13, box()),
        "plates/a/copy 1": annotation(14, box(), box(2)),
        "plates/a/copy 2": annotation(14, box(2), box(3)),
        "plates/a/box twice": annotation(15, box(), box()),
        "plates/a/invalid twin": annotation(16, box()),
        "plates/b/invalid twin": annotation(16, box(), box(2, width=0)),
        "plates/a/staged": annotation(17, box()),
        "plates-staging/staged": annotation(18, box()),
        "plates/a/no image": annotation(19, box()),
        "plates/b/no image": annotation(20, box()),
        "plates/a/broken, no image": b"{",
        "plates/a/cut image": annotation(21, box()),
        "plates/a/empty image": annotation(22),
        "plates/a/page image": annotation(23, box()),
        "plates/bad/empty": b"",
        "plates/bad/cut": valid_json[:-9],
        "plates/bad/mark": b"\xef\xbb\xbf" + valid_json,
        "plates/bad/latin": '{"background": "c\u00e1m"}'.encode("latin-1"),
        "plates/bad/utf16": "{}".encode("utf-16-le"),
        "plates/bad/twice": valid_json + b"\n" + valid_json,
        "plates/bad/comma": valid_json + b"," + valid_json,
        "plates/bad/bracket": valid_json + b", 1]",
        "plates/bad/list": b"[" + valid_json + b"]",
        "plates/bad/null": b"null",
        "plates/bad/text": b'"{}"',
        "plates/bad/nan": b'{"exposure": NaN}',
        "plates/bad/quotes": b"{'labels': []}",
        "plates/bad/text id": annotation("7"),
        "plates/bad/huge id": annotation(2**63),
        "plates/bad/fraction": annotation(30, box(x=7.5)),
        "plates/bad/whole fraction": annotation(31, box(x=7.0)),
        "plates/bad/boolean": annotation(32, box(x=True)),
        "plates/bad/overflow": annotation(33, box(x=INT_MAX + 1)),
        "plates/bad/number class": annotation(34, box(kind=5)),
        "plates/bad/number background": annotation(35, background=5),
        "plates/bad/nested classes": annotation(36, classes=[["disc"]]),
        "plates/bad/number box": annotation(37, 5),
        "plates/bad/object labels": b'{"labels": {}}',
        "plates/bad/null labels": b'{"labels": null}',
        "plates/bad/null box": annotation(38, box(width=0), None),
        "plates/bad/upper key": annotation(39, box(), {"X": 1, **box(x=None)}),
        "plates/bad/too wide": annotation(40, box(kind=".."), box(2, width=65501)),
        "plates/bad/negative": annotation(41, box(height=-4)),
        "plates/bad/escape": annotation(42, box(), box(2, "../../x")),
        "plates/bad/backslash": annotation(43, box(kind="a\\b")),
        "plates/bad/control": annotation(44, box(kind="a\n")),
        "plates/bad/no class": annotation(None, box(kind="")),
        "plates/bad/no id": annotation(None, box()),
    }


def collection_files(codec):
    """Return the collection's annotations and images as two dicts keyed by path."""
    image_bytes = codec.encode(gradient(120, 80))
    annotations = {
        f"{name}.json": content for name, content in annotation_files().items()
    }
    annotations |= {
        "plates/a/upper.JSON": annotation(50),
        "plates/a/plain.json.bak": annotation(51),
    }
    images = {f"{name}.jpg": image_bytes for name in annotation_files()}
    del images["plates/a/no image.jpg"], images["plates/a/broken, no image.jpg"]
    images |= {
        "plates/a/plain.jpg": codec.encode(gradient(2300, 1122)),
        "plates/a/grey.jpg": codec.encode(gradient(90, 130, channels=1)),
        "plates/a/no image.JPG": image_bytes,
        "plates/a/cut image.jpg": image_bytes[:-40],
        "plates/a/empty image.jpg": b"",
        "plates/a/page image.jpg": b"<html>not found</html>",
    }
    return annotations, images


def stored_files(files, null_uploader_path):
    return [
        (
            path,
            content,
            len(content),
            at(0, 1500),
            None if path == null_uploader_path else "lab",
        )
        for path, content in files.items()
    ]


def output_objects():
    """Return output rows from earlier runs: one finished, one stale and two unfinished samples."""
    source_time, stale_time = at(0, 1500), at(0, 1499)
    files = {
        "plain": (source_time, 9, source_time),
        "grey": (stale_time, 9, at(5)),
        "extra": (at(5), 0, at(5)),
    }
    rows = [
        ("output/segmentation/labels/twin.json", 9, at(5)),
        ("segmentation/images/twin.jpg", 9, at(5)),
    ]
    for stem, (image_mtime, labels_size, labels_mtime) in files.items():
        rows.append((f"output/segmentation/images/{stem}.jpg", 9, image_mtime))
        rows.append(
            (f"output/segmentation/labels/{stem}.json", labels_size, labels_mtime)
        )
    return rows


def plates():
    def make_plate(path, minutes, sample_id, labels, size=(4000, 1122), **overrides):
        record = {
            "path": path,
            "modified_at": at(minutes, 1),
            "sample_id": sample_id,
            "labels": labels,
        }
        return {
            "background": "dark",
            "img_w": size[0],
            "img_h": size[1],
            **record,
            **overrides,
        }

    rows = [
        make_plate(
            "s3a://b/plates/1.json",
            5,
            1,
            [box(y=561), box(2, x=-3, width=1)],
            colonies_number=2,
        ),
        make_plate(
            "s3a://b/plates/1.json",
            5,
            1,
            [box(3), box(3), None],
            classes=["disc", None],
        ),
        make_plate(
            "s3a://b/plates/1.json", 1, 1, [box(4, "withdrawn")], background="late"
        ),
        make_plate(
            "file:///x.json/file:/1.json",
            2,
            1,
            [box(3), box(None), box(None, None)],
            background=None,
        ),
        make_plate(
            "file:/a b/%20\u00e9.json.json",
            3,
            None,
            [box()],
            (0, 10),
            colonies_number=-1,
        ),
        make_plate("/2.JSON", 4, 2, None, (None, None), colonies_number=3, classes=[]),
        make_plate("file:3.json", 4, 3, [], colonies_number=0, background=""),
        make_plate(
            "/a/04.json",
            4,
            4,
            [box(n, name) for n, name in enumerate(CONFUSABLE_STRINGS)],
            classes=["a"],
        ),
        make_plate(
            "/a/5.json",
            4,
            5,
            [box(x=INT_MAX, width=INT_MAX), box(2, y=None, height=0)],
            (1, 1),
        ),
        make_plate(
            "/a/6.json\n",
            4,
            6,
            [box(width=-9, height=-3), box(2, width=None)],
            background="Dark",
        ),
        make_plate(
            "/a/7.json", 4, 7, [box(x=3979, y=1105), box(2, x=3980)], background=None
        ),
        make_plate("/a/8.json", 4, 8, [box(kind="emptied")]),
        make_plate("/a/8.json", 6, 8, None),
    ]
    return [{"upload_id": 10 * index, **row} for index, row in enumerate(rows)]


def store_objects():
    def make_input_rows(name, image_minutes=0):
        return [
            (f"plates/{name}.json", 9, at(0)),
            (f"plates/{name}.jpg", 2**33, at(image_minutes)),
        ]

    def make_output_rows(name, image_minutes, labels_size=5):
        return [
            (f"output/segmentation/images/{name}.jpg", 7, at(image_minutes)),
            (f"output/segmentation/labels/{name}.json", labels_size, at(9)),
        ]

    keys = [
        "top",
        "/rooted",
        "plates/",
        "plates/d.json/",
        "plates/.json",
        "plates/x.JSON",
        "Plates/y.json",
    ]
    keys += [
        "plates-staging/z.json",
        "plates/lone.json",
        "plates/lone.JPG",
        "plates/b/lone.jpg",
    ]
    keys += [
        "output/",
        "output/crops/disc/1_3.jpg",
        "output/crops/disc/1_4.jpg",
        "output/x.tmp",
    ]
    return [
        *make_input_rows("a/1"),
        *make_input_rows("b/1", image_minutes=7),
        *make_output_rows("1", image_minutes=5),
        *make_input_rows("same time", image_minutes=5),
        *make_output_rows("same time", image_minutes=5),
        *make_input_rows("e.json/7"),
        *make_output_rows("7", image_minutes=5, labels_size=0),
        *make_input_rows("early", image_minutes=-9000),
        *(
            (f"plates/n/{name}{index}.json", 1, at(0))
            for name in CONFUSABLE_STRINGS
            for index in range(30)
        ),
        *((key, 0, at(0)) for key in keys),
    ]


def run_log():
    lines = [
        None,
        "",
        "OK:",
        " OK: 1",
        "ok: 1",
        "OK: ",
        "ERROR en ",
        "ERROR en : ",
        "OK: a: b",
    ]
    lines += [
        "OK: ERROR en 1",
        "ERROR en 5",
        "ERROR en 7: OK: 7\nsecond: line",
        "ERROR en 8:x: y",
    ]
    return [
        *((1, at(10), "w", line) for line in lines),
        *(
            (2, at(19, 59_000_000), None, f"ERROR en 1: {name}")
            for name in CONFUSABLE_STRINGS * 2
        ),
        (2, None, "w", "ERROR en 3: no time"),
        (3, None, "w", "ERROR en 1: no time"),
        (3, at(10), "w", "OK: 5"),
        (3, at(9), "w", "OK: 1"),
        (3, at(-9000), "w", "ERROR en 1: very late"),
        (4, at(20), "w", "a run without outcomes"),
    ]


def shop_sales():
    rng = random.Random(1)
    products = [*CONFUSABLE_STRINGS, None, "long " * 9000, 'a,"b"', *["hot"] * 6]
    quantities = [None, 0, -3, 1, 12, INT_MAX]
    rows = [
        (
            sale_id,
            rng.choice(["s", "S", "", None]),
            rng.choice(products),
            rng.choice(quantities),
        )
        for sale_id in rng.sample(range(-(10**12), 10**12), 300)
    ]
    return [
        *rows,
        *[rows[0]] * 150,
        (1, "none", None, 1),
        (2, "s", "never counted", None),
    ]


def flowers():
    rng = random.Random(2)
    rows = []
    for flower_id in rng.sample(range(-500, 5000), 900):
        mean, species = rng.choice(
            [(5, "setosa"), (9, "setosa "), (13, "virginica"), (17, "")]
        )
        measurements = [round(rng.gauss(mean, 0.5), 1) for _ in range(4)]
        rows.append(
            (
                flower_id,
                *(None if rng.random() < 0.03 else v for v in [*measurements, species]),
            )
        )
    return rows


def flower_sheets():
    header = "plot,sepal_length,sepal_width,petal_length,petal_width,species"
    records = [
        "1,5,3.5,1.4,0.2,setosa",
        "1,5,3.5,1.4,0.2,setosa",
        "",
        '2,5.1,,1.3,n/a,"hybrid, ""dusk"""',
        "3,6.0",
        "4,7.0,3.2,,1.4,virginica,extra,fields",
        "3000000000,-.5,+2.,,NaN,setosa ",
        '5,"6.5",3,,5f,pe\u00f1a\\',
        ',,,,,""',
    ]
    return {
        "header only.csv": header,
        "a b/50%+.csv": "\r\n".join([header, *records, ""]),
        "deep.csv/k=v/\u00e9.csv": "\n".join([header, *records]),
    }


def user_links():
    star = [(0, leaf) for leaf in range(100, 160)]
    chain = [(user, user + 1) for user in range(159, 171)]
    clique = [(a, b) for a in range(-5, 0) for b in range(-5, 0)]
    return [
        *star,
        *star[:5],
        *chain,
        *clique,
        (2**40, 7),
        (9, 9),
        (None, 1),
        (1, None),
        (None, None),
    ]


def write(output_dir, codec):
    annotations, images = collection_files(codec)
    species_names = [
        ("setosa", "one"),
        ("setosa", "one"),
        ("virginica", None),
        (None, "none"),
        ("SETOSA", ""),
    ]
    customers = [
        (-(2**62), " \u00d1 ", None, float("nan"), ""),
        (7, None, 3, float("-inf"), None),
        (2**62, "\U0001f34e", 4, -0.5, "a"),
    ]
    measurements_ddl = ", ".join(
        f"{name} double" for name in schemas.MEASUREMENT_COLUMNS
    )
    tables = {
        "annotation_files": (
            STORED_FILE_SCHEMA,
            stored_files(annotations, "plates/a/twin.json"),
        ),
        "image_files": (STORED_FILE_SCHEMA, stored_files(images, "plates/a/grey.jpg")),
        "output_objects": (schemas.STORE_OBJECT_SCHEMA, output_objects()),
        "plates": (schemas.PLATE_SCHEMA, plates()),
        "store_objects": (schemas.STORE_OBJECT_SCHEMA, store_objects()),
        "run_log": (schemas.LOG_LINE_SCHEMA, run_log()),
        "shop_sales": (schemas.SALE_SCHEMA, shop_sales()),
        "flowers": (f"flower_id bigint, {measurements_ddl}, species string", flowers()),
        "flower_files": ("path string, content string", flower_sheets().items()),
        "species_names": ("species string, common_name string", species_names),
        "user_links": ("user_a bigint, user_b bigint", user_links()),
        "customer": (
            "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
            customers,
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(Path(output_dir, f"{name}.parquet"), schema, rows)


def write_table(path, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_empty(output_dir, like):
    for table_path in Path(like).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), Path(output_dir, table_path.name)
        )
    return str(output_dir)
