"""A quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over transformed statistics. High-quality text forms a tight cluster surrounded by
many kinds of low-quality text, which per-class covariances can model but a linear decision boundary cannot.
Covariances are shrunk toward the pooled covariance and toward a diagonal matrix (Friedman, 1989).
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platework.llm.tables import sample_labelled_docs
from platework.llm.tasks import (
    Batches,
    decode_texts,
    map_batches,
    map_texts,
    iter_slices,
    utf8,
)
from platework.llm.words import Words, all_characters

FEATURES = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)

# Punctuation found in ordinary prose. Any other non-alphanumeric, non-whitespace character is a symbol.
PUNCTUATION = ".,;:?'\"()-’‘“”«»–—…¿¡。、，？"

_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SPACE, _LINE_END = _CLASSES = range(
    7
)
_MOMENTS_SCHEMA = pa.schema([("cell", pa.int64()), ("value", pa.float64())])


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. The covariance is factored once, so a density costs one triangular product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from a class prior, mean and covariance."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            math.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute log(prior * density), up to a constant, from each row's Mahalanobis distance."""
        whitened = np.einsum("rf,wf->rw", features - self.mean, self.inverse_cholesky)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for label 0 (``poor``) and label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the posterior probability of label 1 for each text, or 0 if it has no words."""
        features = extract_features(texts)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds)) * (
            features[:, FEATURES.index("words")] > 0
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooled_shrinkage: float = 0.1,
    diagonal_shrinkage: float = 0.05,
    max_rows: int = 200_000,
) -> QualityModel:
    """Train the model on at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    Each task aggregates its documents into sums of outer products, and only those sums are collected.
    Labels that are null or match no document are ignored. If either class is missing, the two Gaussians
    are identical, so every text with at least one word scores the smoothed prior of label 1, which is
    0.5 if there are no labels at all.
    """
    sample_df = sample_labelled_docs(docs, labels, label_col, max_rows).select(
        "label", utf8("text").alias("text")
    )
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for cell, value in (
        map_batches(sample_df, _sum_outer_products, _MOMENTS_SCHEMA)
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        moments.flat[cell] = value
    return fit_gaussians(moments, pooled_shrinkage, diagonal_shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row of ``docs``.

    Text that is null or has no words scores 0, and long text is not truncated. Only ``text`` is read, so
    identical texts get the same score. Duplicate rows are preserved, and empty input gives empty output.
    """
    return docs.withColumn(
        "score", map_texts(model.probabilities, pa.float64(), "text")
    )


def fit_gaussians(
    moments: np.ndarray, pooled_shrinkage: float, diagonal_shrinkage: float
) -> QualityModel:
    """Fit the model from each label's sum of outer products of (1, features)."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        n_features = moments.shape[1] - 1
        return QualityModel(
            *(
                Gaussian.of(prior, np.zeros(n_features), np.eye(n_features))
                for prior in priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    scatter_matrices = moments[:, 1:, 1:] - np.einsum(
        "c,ci,cj->cij", counts, means, means
    )
    pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
    shrunk_covs = (1 - pooled_shrinkage) * scatter_matrices / counts[
        :, None, None
    ] + pooled_shrinkage * pooled_cov
    diagonal = np.diag(diagonal_shrinkage * pooled_cov.diagonal() + 1e-6)
    return QualityModel(
        *map(
            Gaussian.of,
            priors,
            means,
            (1 - diagonal_shrinkage) * shrunk_covs + diagonal,
        )
    )


def extract_features(texts: list[str]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, applying log1p to sizes and arcsine square root to ratios."""
    words = Words.of(texts)
    char_classes = _character_classes().take(words.points)
    char_counts = [
        np.add.reduceat(char_classes == kind, words.origins[:-1], dtype=np.int32)
        for kind in _CLASSES
    ]
    n_chars = np.diff(words.origins)
    n_words = np.maximum(words.counts, 1)
    n_letters = char_counts[_LETTER] + char_counts[_CAPITAL]

    def compute_word_ratio(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)) / n_words

    word_text_ids, _, word_freqs = words.distinct()
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, word_text_ids, word_freqs)
    trigram_text_ids, _, trigram_freqs = words.distinct(3)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    sizes = [
        words.counts,
        (n_letters + char_counts[_DIGIT]) / n_words,
        n_chars / char_counts[_LINE_END],
    ]
    ratios = [
        char_counts[_CAPITAL] / np.maximum(n_letters, 1),
        *(char_counts[kind] / n_chars for kind in (_DIGIT, _PUNCTUATION, _SYMBOL)),
        compute_word_ratio(word_text_ids),
        max_word_freq / n_words,
        compute_word_ratio(words.owners[1:][repeats_previous]),
        compute_word_ratio(trigram_text_ids, trigram_freqs - 1),
    ]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T


def _sum_outer_products(batches: Batches) -> Batches:
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            features = np.insert(
                extract_features(decode_texts(batch["text"][row_slice])), 0, 1.0, axis=1
            )
            moments += np.einsum(
                "rc,ri,rj->cij",
                np.eye(2)[batch["label"][row_slice].to_numpy()],
                features,
                features,
            )
    yield pa.record_batch(
        [np.arange(moments.size), moments.ravel()], schema=_MOMENTS_SCHEMA
    )


@cache
def _character_classes() -> np.ndarray:
    characters = all_characters()
    classes = np.full(len(characters), _SYMBOL, np.uint8)
    classes[np.strings.isalnum(characters)] = _DIGIT
    classes[np.strings.isalpha(characters)] = _LETTER
    classes[np.strings.isalpha(characters) & np.strings.isupper(characters)] = _CAPITAL
    classes[np.strings.isspace(characters)] = _SPACE
    classes[[ord(char) for char in PUNCTUATION]] = _PUNCTUATION
    classes[ord("\n")] = _LINE_END
    return classes
