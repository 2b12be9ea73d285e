"""Batch tokenization with a ``tokenizers`` file, caching token ids so each distinct word is encoded once."""

import os
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platework.llm import files
from platework.llm.tasks import (
    BATCH_BYTES,
    Batches,
    decode_texts,
    map_arrays,
    release_memory,
    iter_slices,
    utf8,
)

# Maximum bytes of text encoded at a time, and maximum words cached per worker (about 30 bytes each).
ENCODE_BYTES = BATCH_BYTES * 3 // 2
WORD_CACHE_SIZE = 600_000

# Word-by-word encoding is enabled only if it produces the same ids for this text as whole-text encoding.
_PROBE_TEXT = "It's  a test,\n\n of 12 345 Wörds\u00a0 ΟΔΟΣ e\u0301 \u0301x .\n\tand:\r\n<|x|> 字 in the end.\n "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer definition, so executors do not need a copy of the tokenizer file."""

    definition: Broadcast
    id_type: np.dtype
    end_id: int | None

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int | None = None
    ) -> "SharedTokenizer":
        """Load and broadcast the tokenizer at ``path``. ``end_id`` is appended to every encoded text."""
        with files.open_file(path) as source:
            definition = source.read().decode()
        max_id = max(
            [*Tokenizer.from_str(definition).get_vocab().values(), end_id or 0]
        )
        id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        return cls(spark.sparkContext.broadcast(definition), id_type, end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts`` into flat ids and ``offsets``; text i spans ``offsets[i]:offsets[i + 1]``.

        The ids match ``Tokenizer.encode(text, add_special_tokens=False).ids``, followed by ``end_id`` if set.
        """
        ids, offsets = _get_encoder(self.definition.value, self.id_type).encode(texts)
        release_memory()
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def documents(self, batches: Batches) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the document id and token ids for each ``(doc_id, text)`` row."""
        for batch in batches:
            for chunk in iter_slices(batch["text"], ENCODE_BYTES):
                ids, offsets = self.encode(batch["text"][chunk])
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(), np.split(ids, offsets[1:-1])
                )

    def count_each(self, texts: Column) -> Column:
        """Count the tokens ``encode`` produces for each text in an array column. Null texts count as empty."""

        def count_tokens(arrays: pa.Array) -> pa.Array:
            flat = arrays.flatten()
            counts = [
                np.diff(self.encode(flat[chunk])[1])
                for chunk in iter_slices(flat, ENCODE_BYTES)
            ]
            offsets = pc.subtract(arrays.offsets, arrays.offsets[0])
            return pa.ListArray.from_arrays(
                offsets, pa.chunked_array(counts, pa.int64()).combine_chunks()
            )

        return map_arrays(count_tokens, pa.list_(pa.int64()), F.transform(texts, utf8))


class _CachingEncoder:
    """Splits texts into words, looks them up in a cache, and encodes only the cache misses."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))
        self._uses = np.zeros(0, np.float32)
        probe = pa.array([_PROBE_TEXT.encode()])
        self._splits_at_spaces = np.array_equal(
            self._by_word(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._by_word(texts) if self._splits_at_spaces else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decode_texts(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), self._id_type), np.cumsum(
            [0, *map(len, ids)]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _split_words(texts)
        dict_encoded = pc.dictionary_encode(words)
        cache_indices = self._remember(dict_encoded.dictionary)[dict_encoded.indices]
        ids = self._ids.take(cache_indices)
        self._forget_rare_words(cache_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices].astype(
            np.int64
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Cache new words and return each word's cache index. The hash table is built on the smaller side."""
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, since per-call overhead exceeds the cost of encoding a word."""
        ids, offsets = [], []
        for batch in _batch_words(decode_texts(words)):
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            token_starts = [start for start, _ in encoding.offsets]
            word_starts = accumulate(map(len, batch[:-1]), initial=0)
            offsets += [
                len(ids) + bisect_left(token_starts, start) for start in word_starts
            ]
            ids += encoding.ids
        offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, self._id_type)
        )

    def _forget_rare_words(self, cache_indices: np.ndarray) -> None:
        """Evict the least frequently used words. Counts decay so the cache adapts when the language changes."""
        counts = np.bincount(cache_indices, minlength=len(self._words)).astype(
            np.float32
        )
        counts[: len(self._uses)] += 0.95 * self._uses
        if len(counts) > WORD_CACHE_SIZE:
            keep_mask = np.zeros(len(counts), bool)
            keep_mask[np.argpartition(counts, -WORD_CACHE_SIZE)[-WORD_CACHE_SIZE:]] = (
                True
            )
            self._words, self._ids, counts = (
                self._words.filter(keep_mask),
                self._ids.filter(keep_mask),
                counts[keep_mask],
            )
        self._uses = counts


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: np.dtype) -> _CachingEncoder:
    return _CachingEncoder(definition, id_type)


def _batch_words(words: list[str], max_words: int = 64) -> Iterator[list[str]]:
    """Yield batches of ``words`` that can be concatenated without changing their word boundaries."""
    batch: list[str] = []
    for word in words:
        if batch and (
            len(batch) == max_words or word[0] not in " \n" or batch[-1][-1].isspace()
        ):
            yield batch
            batch = []
        batch.append(word)
    if batch:
        yield batch


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline that does not follow whitespace, and before each comma or period
    that follows a lowercase letter. All bytes are preserved.

    Returns the words, and the index of each text's first word followed by the total word count.
    """
    text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
    data = np.frombuffer(b"".join([*texts.to_pylist(), bytes(3)]), np.uint8)
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev_bytes = data[spaces - 1]
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_multibyte = spaces[prev_bytes >= 0x80]
    ambiguous = after_multibyte[
        (data[after_multibyte - 2] == 0xC2)
        | ((data[after_multibyte - 3] >= 0xE1) & (data[after_multibyte - 3] <= 0xE3))
    ]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[spaces[prev_bytes > 0x20]] = True
    is_boundary[ambiguous] = False
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, text_offsets)
