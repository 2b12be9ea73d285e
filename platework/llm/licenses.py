"""Detect licence texts and notices in documents and report their coverage and spans.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) to build an inverted index.
Every word n-gram in a document is looked up in the index, and hits on nearby diagonals form a candidate. The
template is then aligned with the document within a band around that diagonal. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platework.llm.license_templates import TEMPLATES, LicenseTemplate
from platework.llm.tasks import map_texts
from platework.llm.words import SPAN_TYPE, HashIndex, Words, rolling_hashes, iter_runs

# A fingerprint is the minimum of four consecutive trigram hashes, so every six-word span of a template has one.
NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4

# Every word matters in a short notice, so at least this many words (or the entire template, if shorter)
# must match regardless of the requested coverage.
WHOLE_WORDS = 12

# Alignment scores, and the maximum distance in words that an alignment may drift from its diagonal.
MATCH, MISMATCH, GAP = 2, -1, -1
MAX_DRIFT = 64

# Size limit for the broadcast templates. The entire SPDX licence list is well below it.
MAX_TEMPLATE_CHARS = 16 << 20

_TEMPLATE_FIELDS = [("license", pa.string()), ("kind", pa.string())]
FINDING_TYPE = pa.struct(
    [
        *_TEMPLATE_FIELDS,
        ("coverage", pa.float64()),
        *SPAN_TYPE,
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)


class Alignment(NamedTuple):
    """An alignment score and the sorted positions of the document words that match the template."""

    score: int
    places: np.ndarray


class _Candidate(NamedTuple):
    """A candidate match: a hit at word position ``seed`` implies that the template starts at ``diagonal``."""

    text: int
    template: int
    diagonal: int
    seed: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add the sorted, distinct ``licenses`` and their supporting ``findings`` to every row of ``docs``.

    A finding contains its template's ``license`` and ``kind``, the fraction of template words matched
    (``coverage``), its location in the text, and the matching ``spans``. Matching ignores case, punctuation
    and line breaks. Overlapping findings are resolved by highest alignment score, then highest coverage,
    then template order.

    Null or empty text has no findings, and long text is not truncated. Only ``text`` is read, duplicate
    rows are preserved, and empty input gives empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_CHARS} characters; scan for fewer at a time"
        )
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    findings = map_texts(
        lambda texts: index.value.findings(texts), pa.list_(FINDING_TYPE), "text"
    )
    licenses = F.sort_array(F.array_distinct(findings["license"]))
    return docs.withColumns({"licenses": licenses, "findings": findings})


def winnow(hashes: np.ndarray, window_size: int = WINNOW_WINDOW_SIZE) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties.

    Input shorter than ``window_size`` is treated as a single window.
    """
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    window_ends = np.arange(len(windows)) + windows.shape[1] - 1
    return np.unique(window_ends - windows[:, ::-1].argmin(axis=1))


def align(
    template: np.ndarray,
    doc: np.ndarray,
    diagonal: int,
    drift: int,
    min_coverage: float = 0.0,
) -> Alignment:
    """Find the best local alignment (Smith and Waterman, 1981) within ``drift`` words of ``diagonal``.

    Cell (r, c) compares template word r with document word ``band_start + r + c``. The alignment is empty
    if the band contains less than ``min_coverage`` of the template's words, regardless of order.
    """
    band_start = diagonal - drift
    band_width = 2 * drift + 1
    positions = np.arange(band_start, band_start + len(template) + band_width - 1)
    band_words = doc.take(positions, mode="clip") * (
        (positions >= 0) & (positions < len(doc))
    )
    is_match = sliding_window_view(band_words, band_width) == template[:, None]
    if is_match[:, drift].all():
        return Alignment(MATCH * len(template), diagonal + np.arange(len(template)))
    if np.count_nonzero(is_match.any(axis=1)) / len(template) < min_coverage:
        return Alignment(0, np.arange(0))

    match_scores = np.where(is_match, MATCH, MISMATCH)
    scores = np.zeros((len(template) + 1, band_width + 1), np.int64)
    gap_penalties = GAP * np.arange(band_width)
    for prev_row, current_row, match_row in zip(scores, scores[1:], match_scores):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0)
        current_row[:-1] = np.maximum.accumulate(best - gap_penalties) + gap_penalties
    return Alignment(
        int(scores.max()),
        band_start + np.array(_trace_back(scores, match_scores), np.int64),
    )


class TemplateIndex:
    """An inverted index of template fingerprints, along with each template's word hashes."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = Words.of([template.text for template in templates])
        if not templates or words.counts.min() < NGRAM_SIZE:
            raise ValueError(
                f"give at least one template, each of {NGRAM_SIZE} words or more"
            )
        self._names = [(template.license, template.kind) for template in templates]
        self._words = [
            words.of_text(template_id) for template_id in range(len(templates))
        ]
        self._drifts = np.clip(words.counts // 4, 1, MAX_DRIFT)
        self._min_coverages = np.clip(WHOLE_WORDS / words.counts, min_coverage, 1)

        ngrams = [
            rolling_hashes(word_hashes, NGRAM_SIZE) for word_hashes in self._words
        ]
        selected = [winnow(hashes) for hashes in ngrams]
        n_fingerprints = np.array([len(positions) for positions in selected])
        self._index = HashIndex(
            np.concatenate(
                [hashes[positions] for hashes, positions in zip(ngrams, selected)]
            )
        )
        self._places = np.concatenate(selected)
        self._owners = np.repeat(np.arange(len(templates)), n_fingerprints)
        # A mismatched word changes up to NGRAM_SIZE hashes. Require half of the fingerprints expected to still match.
        self._min_hits = n_fingerprints * (1 - NGRAM_SIZE * (1 - min_coverage)) // 2

    def findings(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's findings as ``FINDING_TYPE`` tuples, in order of occurrence."""
        words = Words.of(texts)
        results = [[] for _ in texts]
        for text_id, candidates in groupby(
            self._candidates(words), lambda candidate: candidate.text
        ):
            for template_id, positions in self._best_apart(
                self._aligned(words.of_text(text_id), candidates)
            ):
                segments = (
                    positions[run]
                    for run in iter_runs(positions - np.arange(len(positions)))
                )
                spans = [
                    words.span(text_id, segment[0], segment[-1] + 1)
                    for segment in segments
                ]
                coverage = len(positions) / len(self._words[template_id])
                results[text_id].append(
                    (
                        *self._names[template_id],
                        coverage,
                        spans[0][0],
                        spans[-1][1],
                        spans,
                    )
                )
        return results

    def _candidates(self, words: Words) -> Iterator[_Candidate]:
        """Return diagonals with enough hits in their band, ordered by text, template and descending hit count."""
        positions, ngrams = words.grams(NGRAM_SIZE)
        probes, entries = self._index.join(ngrams)
        text_ids = words.owners[positions[probes]]
        template_ids = self._owners[entries]
        seeds = positions[probes] - words.bounds[text_ids]
        diagonals = seeds - self._places[entries]

        pair_ids = text_ids * len(self._words) + template_ids
        keys, first_indices, hits = np.unique(
            (pair_ids << 32) + diagonals, return_index=True, return_counts=True
        )
        prefix_sum = np.append(0, np.cumsum(hits))
        drifts = self._drifts[template_ids[first_indices]]
        band_hits = (
            prefix_sum[keys.searchsorted(keys + drifts, "right")]
            - prefix_sum[keys.searchsorted(keys - drifts)]
        )
        has_min_hits = band_hits >= self._min_hits[template_ids[first_indices]]
        selected = first_indices[has_min_hits][
            np.lexsort((-hits[has_min_hits], pair_ids[first_indices[has_min_hits]]))
        ]
        return map(
            _Candidate,
            *(
                values[selected].tolist()
                for values in (text_ids, template_ids, diagonals, seeds)
            ),
        )

    def _aligned(
        self, doc: np.ndarray, candidates: Iterator[_Candidate]
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield alignments that meet the minimum coverage, skipping seeds the same template already matched."""
        for template_id, template_candidates in groupby(
            candidates, lambda candidate: candidate.template
        ):
            template_words = self._words[template_id]
            matched_positions = set()
            drift = self._drifts[template_id]
            min_coverage = self._min_coverages[template_id]
            for candidate in template_candidates:
                if candidate.seed not in matched_positions:
                    alignment = align(
                        template_words, doc, candidate.diagonal, drift, min_coverage
                    )
                    if len(alignment.places) / len(template_words) >= min_coverage:
                        matched_positions.update(alignment.places.tolist())
                        yield template_id, alignment

    def _best_apart(
        self, alignments: Iterator[tuple[int, Alignment]]
    ) -> list[tuple[int, np.ndarray]]:
        def sort_key(entry: tuple[int, Alignment]) -> tuple[int, float]:
            template_id, (score, positions) = entry
            return -score, -len(positions) / len(self._words[template_id])

        covered_positions, matches_by_start = set(), {}
        for template_id, (_, positions) in sorted(alignments, key=sort_key):
            span = range(positions[0], positions[-1] + 1)
            if covered_positions.isdisjoint(span):
                covered_positions.update(span)
                matches_by_start[span.start] = template_id, positions
        return [matches_by_start[start] for start in sorted(matches_by_start)]


def _trace_back(scores: np.ndarray, match_scores: np.ndarray) -> list[int]:
    """Trace back from the best score and return ``row + col`` for each match, in ascending order."""
    row, col = np.unravel_index(scores.argmax(), scores.shape)
    matches = []
    while score := scores[row, col]:
        if score == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if match_scores[row, col] == MATCH:
                matches.append(row + col)
        elif score == scores[row - 1, col + 1] + GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return matches[::-1]
