"""Format conversations as training text, with a loss mask and placeholders for attachments.

A turn is rendered as ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. Content is a
list of typed parts. A visitor flattens each part into chunks: text is kept, and an image, audio clip or
document becomes a placeholder such as ``<|image|>`` that the model expands into many tokens.
"""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from platework.llm.tables import skew_safe_left_join
from platework.llm.tasks import Batches, map_batches, utf8
from platework.llm.tokens import SharedTokenizer
from platework.operators.ordering import with_row_ids
from platework.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ATTACHMENT_TYPES = ("image", "audio", "document")
LOSS_ROLE = "assistant"

PART_SCHEMA = "struct<type string, text string, uri string, width long, height long, seconds double, pages long>"

# A role must not contain a newline or start a special token, so these characters are percent-encoded.
_ROLE_ESCAPES = {"%": "%25", "\n": "%0A", "<": "%3C"}

DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_attachments", pa.int64()),
    ]
)


class PartVisitor(ABC):
    """Builds a column expression for each type of ``PART_SCHEMA`` part. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        """Dispatch to the method matching the part's type."""
        branches = [
            F.when(part["type"] == name, getattr(self, name)(part))
            for name in ATTACHMENT_TYPES
        ]
        return F.coalesce(*branches, self.text(part))

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a part that has only ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image of ``width`` by ``height`` pixels at ``uri``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio clip at ``uri`` with duration ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document at ``uri`` with page count ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into chunks. The fields configure how many tokens each attachment expands to.

    A missing, non-positive or non-finite size counts as one tile, second or page. An attachment's
    own ``text``, such as a caption or a transcript, follows its placeholder.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def text(self, part: Column) -> Column:
        return F.array(_build_chunk("text", F.coalesce(part["text"], F.lit(""))))

    def image(self, part: Column) -> Column:
        n_tiles = _ceil_units(part["width"] / self.tile_pixels) * _ceil_units(
            part["height"] / self.tile_pixels
        )
        return self._attachment("image", part, n_tiles * self.tokens_per_tile)

    def audio(self, part: Column) -> Column:
        return self._attachment(
            "audio", part, _ceil_units(part["seconds"]) * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return self._attachment(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def _attachment(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        return F.array_prepend(
            self.text(part),
            _build_chunk(part_type, f"<|{part_type}|>", part["uri"], n_tokens),
        )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    content_col: str = "text",
    visitor: PartVisitor = PartFlattener(),
    max_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``content_col`` into one row per conversation.

    ``content_col`` names a column of strings or of ``PART_SCHEMA`` arrays, whose fields are optional. The
    result has ``n_turns``, the formatted ``text``, ``loss_spans`` over the assistant's text in code points,
    ``n_tokens`` with every placeholder expanded, and the ordered ``attachments``: each placeholder's offset
    in code points and in tokens, its type, ``uri`` and ``n_tokens``. A conversation longer than
    ``max_turns`` is split into multiple rows, numbered by ``segment`` and formatted in parallel.

    Null roles, texts and parts are treated as empty, and long texts are not truncated. Null turn numbers
    sort first, ties are broken by role and content, and duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = SharedTokenizer.load(turns_df.sparkSession, tokenizer_path)
    texts_to_tokenize = F.transform(
        "chunks", lambda chunk: F.when(chunk["n_tokens"].isNull(), _render_chunk(chunk))
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    preceding_window = segment_window.orderBy("place", "step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks_df = (
        _with_segments(_normalize_turns(turns_df, content_col), max_turns)
        .withColumn("chunks", _build_turn_chunks(visitor))
        .withColumn("counts", tokenizer.count_each(texts_to_tokenize))
        .withColumn(
            "place",
            F.row_number().over(segment_window.orderBy("turn", "role", "chunks")),
        )
        .select("*", F.posexplode("chunks").alias("step", "chunk"))
        .select(
            "*", "chunk.type", "chunk.uri", _render_chunk(F.col("chunk")).alias("text")
        )
        .withColumn("n_tokens", F.coalesce("chunk.n_tokens", F.get("counts", "step")))
        .withColumn("n_chars", F.length("text"))
        .withColumn("start", F.zeroifnull(F.sum("n_chars").over(preceding_window)))
        .withColumn(
            "token_start", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
        )
    )
    is_loss_target = (
        (F.col("type") == "text")
        & (F.col("role") == LOSS_ROLE)
        & (F.col("n_chars") > 0)
    )
    span = F.struct("start", (F.col("start") + F.col("n_chars")).alias("end"))
    attachment = F.struct("start", "token_start", "type", "uri", "n_tokens")
    return chunks_df.groupBy("conv_id", "segment").agg(
        F.max("place").alias("n_turns"),
        F.array_join(
            _collect_sorted(F.struct("place", "step", "text"))["text"], ""
        ).alias("text"),
        _collect_sorted(F.when(is_loss_target, span)).alias("loss_spans"),
        F.sum("n_tokens").alias("n_tokens"),
        _collect_sorted(
            F.when(F.col("type").isin(*ATTACHMENT_TYPES), attachment)
        ).alias("attachments"),
    )


def escape(text: Column) -> Column:
    """Escape special tokens by adding one backslash between ``<`` and ``|``. Other text is unchanged."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn. Placeholders are left in the text."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        for char, escaped in reversed(_ROLE_ESCAPES.items()):
            role = F.replace(role, F.lit(escaped), F.lit(char))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted_text, re.escape(TURN_END) + "\n"), ""),
        parse_turn,
    )


def extract_masked_text(formatted_text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted_text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute ``DIGEST_SCHEMA`` rows from ``format_conversations`` output, to audit it against the source.

    ``turns_sha256`` hashes each turn's role and text, both followed by a newline, and ``loss_sha256`` hashes
    the result of ``extract_masked_text``. Partial digests cannot be merged, so a conversation's segments
    are streamed through the hash in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_text = extract_masked_text(F.col("text"), F.col("loss_spans"))
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    segments_df = sorted_df.withColumns(
        {"turns": parse_turns(F.col("text")), "learned": loss_text}
    ).select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        utf8(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").alias("loss_chars"),
        utf8("learned").alias("loss_sha256"),
        F.length("text").alias("formatted_chars"),
        "n_tokens",
        F.size("attachments").alias("n_attachments"),
    )
    return map_batches(segments_df, _digest_segments, DIGEST_SCHEMA)


def _normalize_turns(turns_df: DataFrame, content_col: str) -> DataFrame:
    parts = turns_df[content_col]
    if not isinstance(turns_df.schema[content_col].dataType, ArrayType):
        parts = F.array(F.struct(F.lit("text").alias("type"), parts.alias("text")))
    selected_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        parts.alias("parts"),
    )
    typed_df = selected_df.to(
        StructType.fromDDL(
            f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
        )
    )
    return typed_df.withColumn("parts", F.coalesce("parts", F.array()))


def _with_segments(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``segment`` column. Only long conversations need row numbers, assigned using range partitioning."""
    # Wrap the join key in a struct to make it null-safe: structs of null match, but plain nulls do not.
    keyed_df = turns_df.withColumn("key", F.struct("conv_id"))
    sizes_df = keyed_df.groupBy("key").agg(F.count("*").alias("size"))
    oversized_df = materialize(
        sizes_df.filter(F.col("size") > max_turns), "conversations"
    )
    if oversized_df.isEmpty():
        return turns_df.withColumn("segment", F.lit(0).cast("long"))
    joined_df = skew_safe_left_join(keyed_df, oversized_df, "key")
    numbered_df = with_row_ids(
        joined_df.filter(F.col("size").isNotNull()), turns_df.columns
    )
    first_ids_df = numbered_df.groupBy("key").agg(F.min("row_id").alias("first"))
    segment = F.floor((F.col("row_id") - F.col("first")) / max_turns).alias("segment")
    unsplit_df = joined_df.filter(F.col("size").isNull()).select(
        *turns_df.columns, F.lit(0)
    )
    return (
        skew_safe_left_join(numbered_df, first_ids_df, "key")
        .select(*turns_df.columns, segment)
        .union(unsplit_df)
    )


def _build_turn_chunks(visitor: PartVisitor) -> Column:
    """Build the array of chunks for a turn.

    Adjacent text chunks are merged before escaping; otherwise two fragments could form a special token.
    """

    def append_chunk(chunks: Column, chunk: Column) -> Column:
        last = F.element_at(chunks, -1)
        preceding = F.slice(chunks, 1, F.size(chunks) - 1)
        merged = F.array_append(
            preceding, _build_chunk("text", F.concat(last["text"], chunk["text"]))
        )
        both_text = (last["type"] == "text") & (chunk["type"] == "text")
        return F.when(both_text, merged).otherwise(F.array_append(chunks, chunk))

    role = F.col("role")
    for char, escaped in _ROLE_ESCAPES.items():
        role = F.replace(role, F.lit(char), F.lit(escaped))
    header = F.array(
        _build_chunk("marker", TURN_START, n_tokens=1),
        _build_chunk("layout", F.concat(role, F.lit("\n"))),
    )
    footer = F.array(
        _build_chunk("marker", TURN_END, n_tokens=1), _build_chunk("layout", "\n")
    )
    return F.concat(
        F.aggregate(
            F.flatten(F.transform("parts", visitor.visit)), header, append_chunk
        ),
        footer,
    )


def _build_chunk(
    chunk_type: str,
    text: Column | str,
    uri: Column | None = None,
    n_tokens: Column | int | None = None,
) -> Column:
    """Build a chunk struct. If ``n_tokens`` is omitted, the tokenizer counts its tokens later."""
    fields = {"type": chunk_type, "text": text, "uri": uri}
    string_cols = [
        F.lit(value).cast("string").alias(name) for name, value in fields.items()
    ]
    return F.struct(*string_cols, F.lit(n_tokens).cast("long").alias("n_tokens"))


def _render_chunk(chunk: Column) -> Column:
    return F.when(chunk["type"] == "text", escape(chunk["text"])).otherwise(
        chunk["text"]
    )


def _ceil_units(amount: Column) -> Column:
    return F.when((amount > 0) & (amount < float("inf")), F.ceil(amount)).otherwise(1)


def _collect_sorted(value: Column) -> Column:
    return F.sort_array(F.collect_list(value))


def _digest_segments(batches: Batches) -> Batches:
    segments = chain.from_iterable(batch.to_pylist() for batch in batches)
    digest_rows = (
        _aggregate_segments(*conversation)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    for batch_rows in batched(digest_rows, 4096):
        yield pa.RecordBatch.from_pylist(list(batch_rows), DIGEST_SCHEMA)


def _aggregate_segments(conv_id: int | None, segments: Iterator[dict]) -> dict:
    """Sum the count columns and hash the bytes of each ``*_sha256`` column across a conversation's segments."""
    digests = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    counts = {name: 0 for name in DIGEST_SCHEMA.names[1:] if name not in digests}
    for segment in segments:
        counts = {name: total + segment[name] for name, total in counts.items()}
        for name, digest in digests.items():
            digest.update(segment[name])
    return {
        "conv_id": conv_id,
        **counts,
        **{name: digest.hexdigest() for name, digest in digests.items()},
    }
