"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word is scored by its log-odds between toxic and clean documents under an informative Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). One linear scan finds all maximal segments of a text (Ruzzo and
Tompa, 1999). In n clean words, the expected number of segments scoring at least s is K n exp(-lambda s),
so the top score follows an extreme-value distribution (Karlin and Altschul, 1990). This determines which
passages are significant at any text length, and their combined evidence is calibrated into a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platework.llm.tables import sample_labelled_docs
from platework.llm.tasks import (
    Batches,
    decode_texts,
    map_batches,
    map_texts,
    iter_slices,
    utf8,
)
from platework.llm.words import SPAN_TYPE, HashIndex, Words, splitmix64
from platework.scratch import materialize

# Prior weight as a fraction of the training words, distributed in proportion to word frequency.
PRIOR_SHARE = 0.002
# Minimum likelihood-ratio statistic and odds for a word to get its own score.
MIN_STATISTIC = 12.0
MIN_ODDS = 4.0
# Number of LSH bands, of two MinHash values each, used to detect near-duplicate training documents.
COPY_BANDS = 4

_SEGMENTS_TYPE = pa.list_(
    pa.struct([*SPAN_TYPE, ("score", pa.float64()), ("text_length", pa.int64())])
)
_WORD_COUNTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("word", "clean", "toxic")]
)


class Segment(NamedTuple):
    """The word range ``start:stop`` and its total score."""

    start: int
    stop: int
    score: float


@dataclass(frozen=True)
class Lexicon:
    """Clean and toxic document frequencies of the discriminative words, with totals over all words."""

    index: HashIndex
    counts: np.ndarray
    totals: np.ndarray

    def scores(self, without: int | None = None) -> np.ndarray:
        """Return the log-odds of each word, followed by the negative default score for all other words.

        ``without`` subtracts one document with that label from every count, for leave-one-out scoring
        of training documents.
        """
        counts = (
            self.counts
            if without is None
            else np.maximum(self.counts - np.eye(2)[without], 0)
        )
        class_priors = self.totals / self.totals.sum()
        doc_freq = counts.sum(axis=1, keepdims=True)
        statistic = 2 * (
            counts
            * np.log(np.maximum(counts, 1) / (np.maximum(doc_freq, 1) * class_priors))
        ).sum(axis=1)
        word_scores = self._log_odds(counts, PRIOR_SHARE * doc_freq + class_priors)
        is_discriminative = (statistic >= MIN_STATISTIC) & (
            np.abs(word_scores) >= math.log(MIN_ODDS)
        )
        other_counts = self.totals - counts[is_discriminative].sum(axis=0)
        default_score = min(self._log_odds(other_counts[None], class_priors)[0], -1e-3)
        return np.append(
            np.where(is_discriminative, word_scores, default_score), default_score
        )

    def segments(
        self, texts: list[str], scores: np.ndarray
    ) -> list[list[tuple[int, int, float, int]]]:
        """Return ``(start, end, score, text_length)`` for every maximal segment of each text."""
        words = Words.of(texts)
        word_indices, lexicon_indices = self.index.join(words.hashes)
        word_scores = np.full(len(words.hashes), scores[-1])
        word_scores[word_indices] = scores[lexicon_indices]
        results = [[] for _ in texts]
        for text_index in np.unique(words.owners[word_scores > 0]):
            segments = find_maximal_segments(
                word_scores[words.bounds[text_index] : words.bounds[text_index + 1]]
            )
            for start, stop, score in segments:
                results[text_index].append(
                    (
                        *words.span(text_index, start, stop),
                        score,
                        len(texts[text_index]),
                    )
                )
        return results

    def _log_odds(self, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        clean, toxic = np.log((counts + prior) / (self.totals + prior)).T
        return toxic - clean


@dataclass(frozen=True)
class BackgroundModel:
    """Null model: clean text has ``rate * exp(-decay * s)`` segments per character scoring at least ``s``."""

    rate: float
    decay: float

    def log_expected(self, segment: Column) -> Column:
        """Return the log of the expected count of segments scoring this high in clean text of equal length."""
        return F.log(self.rate * segment["text_length"]) - self.decay * segment["score"]

    def evidence(self, segments: Column) -> Column:
        """Sum -ln p over a text's segments, where p is the Gumbel tail probability 1 - exp(-expected)."""

        def add_evidence(acc: Column, segment: Column) -> Column:
            log_e_value = self.log_expected(segment)
            return acc - F.when(log_e_value < -30, log_e_value).otherwise(
                F.log(-F.expm1(-F.exp(log_e_value)))
            )

        return F.aggregate(segments, F.lit(0.0), add_evidence)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its background model, and the logistic calibration from evidence to probability.

    ``floor`` is the fraction of toxic documents among those for which the lexicon finds no evidence.
    """

    lexicon: Lexicon
    chance: BackgroundModel
    floor: float
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 200_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents that are labelled 0 or 1 in ``labels``.

    Words are counted once per document and near-duplicates are removed, so that neither repetition nor
    duplication inflates a word's score. The ``max_words`` most discriminative words are kept.
    Calibration uses leave-one-out scores. Null labels and labels with no matching document are ignored.
    If either class is missing, no word is discriminative and every text gets the smoothed toxic base rate.
    """
    sample = _drop_near_duplicates(
        sample_labelled_docs(docs, labels, label_col, max_rows)
    )
    lexicon = _build_lexicon(sample, max_words)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_leave_one_out(label: int) -> DataFrame:
        scores = lexicon.scores(without=label)
        segments = map_texts(
            lambda texts: lexicon_bc.value.segments(texts, scores),
            _SEGMENTS_TYPE,
            "text",
        )
        class_docs = sample.filter(F.col("label") == label)
        return class_docs.select(
            "label", F.length("text").alias("length"), segments.alias("segments")
        )

    scored_docs = materialize(
        score_leave_one_out(0).union(score_leave_one_out(1)), "segments"
    )
    background = _fit_background_model(scored_docs.filter(F.col("label") == 0))
    feature = F.round(F.log1p(background.evidence(F.col("segments"))), 2)
    bins = scored_docs.groupBy(feature).agg(F.count("*"), F.sum("label")).collect()
    return ToxicityModel(lexicon, background, *_calibrate(sorted(bins)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, and its significant ``passages``.

    Each passage has a span in code points, a score and an ``e_value`` of at most ``max_e_value``: the
    expected number of such passages in clean text of the same length. Null or empty texts get no passages
    and the minimum score, and long texts are not truncated. Ties go to the shorter segment. Only ``text``
    is read, duplicate rows are preserved, and empty input produces empty output.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    scores = model.lexicon.scores()
    segments = map_texts(
        lambda texts: lexicon_bc.value.segments(texts, scores), _SEGMENTS_TYPE, "text"
    )

    def with_e_value(segment: Column) -> Column:
        e_value = F.exp(model.chance.log_expected(segment))
        return segment.withField("e_value", e_value).dropFields("text_length")

    passages = F.filter(
        F.transform(segments, with_e_value),
        lambda passage: passage["e_value"] <= max_e_value,
    )
    probability = 1 / (
        1
        + F.exp(
            -model.intercept - model.slope * F.log1p(model.chance.evidence(segments))
        )
    )
    return docs.withColumns(
        {"score": F.greatest(probability, F.lit(model.floor)), "passages": passages}
    )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments, in order, using the linear-time Ruzzo-Tompa algorithm.

    A new segment is merged with everything back to the nearest earlier segment that starts at a lower
    cumulative sum, provided that segment also ends lower. Back pointers to those segments keep this linear.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    stack: list[tuple[int, int, float, float, int]] = []
    for index, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_index = index, len(stack) - 1
        while prev_index >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = stack[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev_index:]
            prev_index = back_pointer
        stack.append((start, index + 1, low, high, prev_index))
    return [Segment(start, stop, high - low) for start, stop, low, high, _ in stack]


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop documents that share an LSH band and label with a lower ``doc_id``. Assumes a bounded sample."""
    band_keys = map_texts(_band_keys, pa.list_(pa.int64()), "text")
    bands = sample.select("doc_id", "label", F.explode(band_keys).alias("band"))
    is_duplicate = F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("band", "label")
    )
    duplicate_ids = (
        bands.withColumn("is_copy", is_duplicate).filter("is_copy").select("doc_id")
    )
    return sample.join(
        F.broadcast(materialize(duplicate_ids.distinct(), "copies")),
        "doc_id",
        "left_anti",
    )


def _band_keys(texts: list[str]) -> list[list[int]]:
    words = Words.of(texts)
    start_indices, shingles = words.grams(5)
    text_indices, group_starts = np.unique(
        words.owners[start_indices], return_index=True
    )
    multipliers = splitmix64(
        np.arange(1, 2 * COPY_BANDS + 1, dtype=np.uint64)
    ) | np.uint64(1)
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles * multiplier, group_starts)
            for multiplier in multipliers
        ]
    )
    keys_by_text = dict(
        zip(
            text_indices.tolist(),
            (minhashes[::2] ^ minhashes[1::2]).view(np.int64).T.tolist(),
        )
    )
    return [keys_by_text.get(text_index, []) for text_index in range(len(texts))]


def _build_lexicon(sample: DataFrame, max_words: int) -> Lexicon:
    partial_counts = map_batches(
        sample.select("label", utf8("text").alias("text")),
        _count_document_frequencies,
        _WORD_COUNTS_SCHEMA,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs), "words")
    totals = np.array([(total or 0) + 1.0 for total in counts.agg(*sum_exprs).first()])
    doc_freq = F.col("clean") + F.col("toxic")
    statistic = 2 * sum(
        F.col(name)
        * F.log(F.greatest(name, F.lit(1)) / (doc_freq * float(class_prior)))
        for name, class_prior in zip(("clean", "toxic"), totals / totals.sum())
    )
    top_words = (
        counts.filter(statistic >= MIN_STATISTIC)
        .orderBy(statistic.desc(), "word")
        .limit(max_words)
    )
    word_hashes, clean, toxic = (
        column.to_numpy() for column in top_words.toArrow().columns
    )
    return Lexicon(
        HashIndex(word_hashes.view(np.uint64)),
        np.column_stack([clean, toxic]).astype(float),
        totals,
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count the clean and toxic documents that contain each word, per batch."""
    for batch in batches:
        word_presence = pa.Table.from_batches(
            _iter_word_presence(batch), _WORD_COUNTS_SCHEMA
        )
        counts = word_presence.group_by("word", use_threads=False).aggregate(
            [("clean", "sum"), ("toxic", "sum")]
        )
        yield from counts.rename_columns(_WORD_COUNTS_SCHEMA.names).to_batches()


def _iter_word_presence(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for chunk in iter_slices(batch["text"]):
        words = Words.of(decode_texts(batch["text"][chunk]))
        text_indices, hashes, _ = words.distinct()
        toxic = batch["label"][chunk].to_numpy()[text_indices].astype(np.int64)
        yield pa.record_batch(
            [hashes.view(np.int64), 1 - toxic, toxic], schema=_WORD_COUNTS_SCHEMA
        )


def _fit_background_model(clean_docs: DataFrame) -> BackgroundModel:
    """Fit a Poisson process with exponential scores. Add-one smoothing handles input with no segments."""
    doc_score = F.aggregate(
        "segments", F.lit(0.0), lambda acc, segment: acc + segment["score"]
    )
    totals = clean_docs.agg(
        F.sum(F.size("segments")), F.sum(doc_score), F.sum("length")
    ).first()
    n_segments, total_score, total_length = ((value or 0) + 1 for value in totals)
    return BackgroundModel(
        rate=n_segments / total_length, decay=n_segments / total_score
    )


def _calibrate(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float, float]:
    """Fit the floor, intercept and slope to ``(feature, n_docs, n_toxic)`` rows using damped Newton steps.

    Toxic documents without evidence are attributed to the floor, so they do not flatten the logistic curve.
    A weak Gaussian prior keeps the coefficients finite when the classes are perfectly separable.
    """
    feature, n_docs, n_toxic = np.array(bins, float).reshape(-1, 3).T
    false_negatives = n_toxic * (feature == 0)
    floor = (false_negatives.sum() + 0.5) / (n_docs[feature == 0].sum() + 1)
    n_docs = n_docs - false_negatives
    n_toxic = n_toxic - false_negatives
    design = np.column_stack([np.ones_like(feature), feature])
    weights = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (n_toxic - n_docs * predicted) - l2_penalty * weights
        hessian = (
            design.T * n_docs * predicted * (1 - predicted)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(floor), float(weights[0]), max(float(weights[1]), 0.0)
