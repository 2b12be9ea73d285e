"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from platework.llm.tokens import resolve_tokenizer_path
from tests.support.compare import read_rows
from tests.support.fixtures import fixture_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names of the operators' intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "row",
        "host",
        "words",
        "rank",
        "first",
        "salt",
        "salts",
        "key",
        "size",
        "digest",
        "tie",
        "pool",
    ),
    *(
        "start",
        "length",
        "ids",
        "parts",
        "segment",
        "place",
        "type",
        "payload",
        "original",
        "label",
    ),
    *(
        "score",
        "kept",
        "n_words",
        "fingerprint",
        "coverage",
        "leaks",
        "contaminated",
        "findings",
        "a.b `c`",
    ),
)


def random_text(seed, n_words=80):
    """Generate random text from a vocabulary large enough that different texts share no passage."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvw" for vowel in "aeiouä"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents():
    """Return null, empty, blank, very long and non-ASCII texts, duplicate rows, and duplicate or null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, random_text("long", 60_000)),
        (5, "Ünï ÇODE 字字字 😀 a\u00a0b\u2003c \x00 <|endoftext|> it's"),
        (6, random_text("twice")),
        (6, random_text("twice")),
        (7, random_text("one")),
        (7, random_text("other")),
        (None, random_text("unnamed")),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest id"),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame through Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_colliding_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def load_fixture_texts(scale="sf0.001"):
    return {
        row["doc_id"]: row["text"]
        for row in read_rows(fixture_data_dir(scale), "documents")
    }


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(tokenizer_name, text):
    """Return the token IDs for the full text, using the tokenizers library directly."""
    return _tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))
