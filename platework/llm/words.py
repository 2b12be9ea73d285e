"""Split batches of texts into flat arrays of word hashes, with shared vectorized helpers for searching them.

A word is a lowercased run of letters and digits. Han characters and kana are written without
spaces, so each one is treated as a separate word.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A text span as zero-based code point offsets, end-exclusive.
SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])

# An odd multiplier, so that its powers have inverses modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# Kana and Han Unicode blocks, as half-open code point ranges.
UNSPACED_SCRIPTS = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)

_CACHED_POWERS = 1 << 19


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Text ``i`` starts at ``points[origins[i]]`` and has words ``bounds[i]:bounds[i + 1]``."""

    points: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Split ``texts`` into words. Each text is followed by a newline in ``points``."""
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        starts, ends = _find_word_boundaries(code_points)
        return cls(
            code_points,
            text_offsets,
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
            _hash_words(code_points, starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the zero-based, end-exclusive code point span of words ``start:stop`` within a text."""
        word_offset = self.bounds[text_index]
        text_offset = self.origins[text_index]
        return int(self.starts[word_offset + start] - text_offset), int(
            self.ends[word_offset + stop - 1] - text_offset
        )

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words that lies within one text."""
        hashes = rolling_hashes(self.hashes, length)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[length - 1 :]
        )
        return start_indices, hashes[start_indices]

    def distinct(self, length: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each distinct n-gram of ``length`` words per text."""
        start_indices, hashes = self.grams(length)
        text_indices = self.owners[start_indices]
        keys = hashes + text_indices.astype(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        group_starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
        return (
            text_indices[order[group_starts]],
            hashes[order[group_starts]],
            np.diff(group_starts, append=len(keys)),
        )


class HashIndex:
    """An inverted index from 64-bit hashes to their positions in the source array."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        # A sparse lookup table of hash prefixes filters out most probes before the binary search.
        prefix_bits = min(max(len(hashes).bit_length() + 5, 16), 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def known(self, probes: np.ndarray) -> np.ndarray:
        """Return the positions of the ``probes`` that are in the index."""
        candidates, _, counts = self._ranges(probes)
        return candidates[counts > 0]

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner join on hash, returning the matching positions in ``probes`` (ascending) and the source array."""
        candidates, starts, counts = self._ranges(probes)
        match_indices = np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        return np.repeat(candidates, counts), self._order[match_indices]

    def _ranges(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            self._present[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._sorted, probes[candidates], "left")
        return (
            candidates,
            starts,
            np.searchsorted(self._sorted, probes[candidates], "right") - starts,
        )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``length`` values, in time independent of ``length``."""
    n_windows = max(len(values) - length + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _get_powers(1, len(values)), out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * _get_powers(-1, n_windows)


def iter_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values in ``keys``."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if stop > start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function that maps zero to zero."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def all_characters() -> np.ndarray:
    """Return every code point as a single-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


def _find_word_boundaries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kinds = np.zeros(len(code_points) + 1, np.uint8)
    _character_kinds().take(code_points, out=kinds[1:])
    before, after = kinds[:-1], kinds[1:]
    boundaries = np.flatnonzero((before != after) | (after == 2))
    return boundaries[after[boundaries] > 0], boundaries[before[boundaries] > 0]


def _hash_words(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each word. Separators have the value zero, so each sum can safely extend to the next word's start."""
    terms = _character_values().take(code_points)
    terms *= _get_powers(1, len(code_points))
    return splitmix64(
        np.add.reduceat(terms, starts) * _get_powers(-1, len(code_points))[starts]
    )


@cache
def _character_kinds() -> np.ndarray:
    """Classify each code point as a separator (0), a word character (1) or a single-character word (2)."""
    kinds = np.strings.isalnum(all_characters()).astype(np.uint8)
    for start, stop in UNSPACED_SCRIPTS:
        kinds[start:stop] *= 2
    return kinds


@cache
def _character_values() -> np.ndarray:
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    for code_point in np.flatnonzero(np.strings.istitle(all_characters())):
        lowercase[code_point] = ord(chr(code_point).lower()[0])
    return splitmix64(lowercase * (_character_kinds() > 0))


def _get_powers(exponent: int, count: int) -> np.ndarray:
    """Return ``count`` successive powers of ``HASH_BASE ** exponent``, modulo 2**64."""
    return (
        _get_cached_powers(exponent)[:count]
        if count <= _CACHED_POWERS
        else _compute_powers(exponent, count)
    )


@cache
def _get_cached_powers(exponent: int) -> np.ndarray:
    return _compute_powers(exponent, _CACHED_POWERS)


def _compute_powers(exponent: int, count: int) -> np.ndarray:
    powers = np.full(count, pow(HASH_BASE, exponent, 1 << 64), np.uint64)
    return np.cumprod(powers, out=powers)
