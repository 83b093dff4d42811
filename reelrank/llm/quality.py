"""Quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed statistics of the full text. Its covariance is
shrunk towards the pooled covariance and towards the diagonal (Friedman, 1989), which keeps the fit
stable for small classes and constant features. The Cholesky factors are computed once and stored
in the model.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.functions.arrays import (
    parent_indices,
    find_runs,
    to_matrix,
    to_list_array,
)
from reelrank.llm.rows import clean_labels, select_texts
from reelrank.llm.words import (
    byte_mask,
    map_chunks,
    to_byte_buffer,
    shingle_sets,
    split_words,
    translate,
)

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "line_ends": b"\n",
}
STATISTICS = (
    "words",
    "word_length",
    *BYTE_CLASSES,
    "short_words",
    "letterless_words",
    "stutters",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
)
SHORT_WORD_LENGTH = 3
PHRASE_WORDS = 3
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class QualitySettings:
    """Covariance shrinkage weights: towards the pooled covariance, then the overall variances."""

    pooling: float = 0.3
    shrinkage: float = 0.1


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior, stored using its inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        squared_distances = np.square((statistics - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for label 0 (``poor``) and label 1 (``good``)."""

    poor: ClassDensity
    good: ClassDensity

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(statistics) - self.poor.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the transformed ``statistics`` of the full text, in STATISTICS order.

    Null and empty texts have all-zero statistics. Rows with a null id are dropped, duplicates are
    kept, and other columns are ignored. Empty input returns no rows.
    """

    def featurize(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "statistics": to_list_array(_statistics(chunk["text"])),
        }

    return map_chunks(
        select_texts(docs), featurize, "doc_id bigint, statistics array<double>"
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit both classes on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Tasks emit only sufficient statistics (sums of products). If either class has no examples, the
    model gives every document the same score: the smoothed prior of label 1.
    """
    dim = len(STATISTICS) + 1
    examples = statistics.select("doc_id", "statistics").join(
        clean_labels(labels), "doc_id"
    )
    by_cell = examples.mapInArrow(
        _compute_moments, "cell bigint, amount double"
    ).groupBy("cell")
    moments = np.zeros((2, dim, dim))
    for flat_index, value in by_cell.sum("amount").collect():
        moments.flat[flat_index] = value

    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    overall_params = _mean_and_covariance(moments.sum(axis=0))
    class_params = (
        [_mean_and_covariance(m) for m in moments]
        if class_counts.all()
        else [overall_params] * 2
    )
    pooled_cov = sum(prior * cov for prior, (_, cov) in zip(priors, class_params))
    diagonal_cov = np.diag(np.maximum(overall_params[1].diagonal(), MIN_VARIANCE))

    def build_density(
        prior: float, mean: np.ndarray, class_cov: np.ndarray
    ) -> ClassDensity:
        blended_cov = class_cov + settings.pooling * (pooled_cov - class_cov)
        factor = np.linalg.cholesky(
            blended_cov + settings.shrinkage * (diagonal_cov - blended_cov)
        )
        log_weight = np.log(prior) - np.log(factor.diagonal()).sum()
        return ClassDensity(mean, np.linalg.inv(factor), float(log_weight))

    return QualityModel(
        *(build_density(prior, *params) for prior, params in zip(priors, class_params))
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row of statistics."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(to_matrix(batch["statistics"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    features_df = statistics.select("doc_id", "statistics")
    return features_df.mapInArrow(score_batches, "doc_id bigint, score double")


def _statistics(texts: pa.Array) -> np.ndarray:
    """Compute features, stabilising variance with log1p for sizes and arcsine-sqrt for ratios."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(texts)
    n_bytes = np.diff(offsets)
    n_words = words.per_text
    text_index = parent_indices(words.per_text)

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return np.diff(
            np.flatnonzero(translate(data, byte_mask(byte_class))).searchsorted(offsets)
        )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_index, word_values, len(texts))

    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    has_letter = np.asarray(pc.match_substring_regex(words.distinct, r"\pL"))[
        words.codes
    ]
    text_word_keys = text_index << 32 | words.codes
    run_starts, run_lengths = find_runs(np.sort(text_word_keys))
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, text_index[run_starts], run_lengths)
    n_shingles = np.maximum(n_words - PHRASE_WORDS + 1, n_words > 0)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(sum_per_text(word_lengths) / np.maximum(n_words, 1)),
            *(
                arcsine_ratio(count_bytes(byte_class), n_bytes)
                for byte_class in BYTE_CLASSES.values()
            ),
            arcsine_ratio(sum_per_text(word_lengths <= SHORT_WORD_LENGTH), n_words),
            arcsine_ratio(sum_per_text(~has_letter), n_words),
            arcsine_ratio(
                sum_per_text(np.diff(text_word_keys, prepend=-1) == 0), n_words
            ),
            arcsine_ratio(
                n_words - np.bincount(text_index[run_starts], minlength=len(texts)),
                n_words,
            ),
            arcsine_ratio(np.maximum(max_word_freq - 1, 0), n_words),
            arcsine_ratio(
                n_shingles - shingle_sets(words, PHRASE_WORDS)[1], n_shingles
            ),
        ]
    )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield flattened per-class Gram matrices. A leading column of ones adds the count and sums."""
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["statistics"])]
        )
        class_matrices = [
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        moments = np.ravel([matrix.T @ matrix for matrix in class_matrices])
        yield pa.record_batch({"cell": np.arange(len(moments)), "amount": moments})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
