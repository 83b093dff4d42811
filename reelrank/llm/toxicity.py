"""Toxicity scoring with two class-conditional Kneser-Ney language models.

A text is scored by its length-normalised log-likelihood ratio between the toxic and the ordinary
model. Spark counts the n-grams of all labelled texts. Class-specific counts are kept only for
n-grams whose usage differs significantly between the classes. Rare and non-discriminative n-grams
use the shared back-off counts, so they cancel in the ratio. Otherwise a language or topic that
happens to be common among the few toxic examples would outweigh the insults themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.arrays import parent_indices, concat_ranges, find_runs
from reelrank.llm.kneser_ney import (
    BackoffTables,
    build_class_tables,
    ngram_keys,
    log_probabilities,
    extract_normalized_words,
    build_shared_model,
    extract_ngrams,
)
from reelrank.llm.rows import deduplicate_texts, clean_labels
from reelrank.llm.words import map_chunks
from reelrank.operators.joins import broadcast_if_few_rows, union_all
from reelrank.sources.scratch import materialize, release

CLASSES = ("ordinary", "toxic")
# Smaller than the default chunk size, because these arrays have one entry per byte, not per word.
CHUNK_BYTES = 1 << 20
# Per-word log ratios beyond this scale are compressed, so that outliers do not dominate the slope.
RATIO_SCALE = 0.02
CALIBRATION_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Model order and discount, and the thresholds for selecting discriminative n-grams.

    Votes are an n-gram's occurrence counts, capped at ``max_votes`` per document. An n-gram is
    discriminative if one class has at least ``min_contrast`` times the other's votes per document,
    with a G-statistic of at least ``min_evidence``. ``prior_words`` is added to every text length,
    so that one unusual word does not dominate a short text. A model with more than
    ``part_expressions`` n-grams is broadcast in shards, which does not affect the result.
    """

    order: int = 12
    discount: float = 0.75
    max_votes: int = 6
    min_evidence: float = 30.0
    min_contrast: float = 8.0
    prior_words: int = 30
    part_expressions: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast shards of both models, and the logistic calibration from log ratio to score."""

    settings: ToxicitySettings
    parts: tuple[Broadcast, ...]
    intercept: float = 0.0
    slope: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``label``) marks 1 (toxic) or 0 (ordinary).

    If either class has no examples, every text gets the same score: the smoothed fraction of toxic
    examples, which is below 0.5 if there are none.
    """
    texts = _sanitize_utf8(deduplicate_texts(docs))
    matched_labels = materialize(
        clean_labels(labels).join(texts.select("doc_id"), "doc_id")
    )
    class_sizes = dict.fromkeys((0, 1), 0) | dict(
        matched_labels.groupBy("label").count().collect()
    )
    examples = texts.join(broadcast_if_few_rows(matched_labels), "doc_id")

    counts = materialize(_count_ngrams(examples, settings))
    model = ToxicityModel(
        settings, _broadcast_model_shards(counts, class_sizes, settings)
    )
    release(counts)

    likelihoods = _log_likelihoods(examples, model).join(matched_labels, "doc_id")
    histogram = (
        likelihoods.groupBy(F.round(_scaled_log_ratio(settings), 2), "label")
        .count()
        .collect()
    )
    release(matched_labels)
    intercept, slope = _calibrate(np.array(histogram, float).reshape(-1, 3))
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], ``n_words`` and each model's log-likelihood.

    Texts are never truncated. A null, empty or wordless text is equally likely under both models
    and gets the baseline score given by the intercept. Rows with a null ``doc_id`` are dropped, the
    rest are deduplicated by ``doc_id``, extra columns are ignored, and empty input returns no rows.
    """
    likelihoods = _log_likelihoods(_sanitize_utf8(deduplicate_texts(docs)), model)
    log_odds = model.intercept + model.slope * _scaled_log_ratio(model.settings)
    score = 1 / (1 + F.exp(-log_odds))
    return likelihoods.select("doc_id", score.alias("score"), *likelihoods.columns[1:])


def _sanitize_utf8(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.make_valid_utf8("text"))


def _scaled_log_ratio(settings: ToxicitySettings) -> Column:
    length = F.greatest(F.col("n_words") + settings.prior_words, F.lit(1))
    return F.asinh(
        (F.col("toxic_log_p") - F.col("ordinary_log_p")) / length / RATIO_SCALE
    )


def _count_ngrams(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Count each n-gram's occurrences per class, both raw (uses) and capped per document (votes)."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words = extract_normalized_words(chunk["text"])
        history, trigram, ngrams_per_word = extract_ngrams(
            words.distinct, settings.order
        )
        _, first_indices, ngram_codes = np.unique(
            ngram_keys(history, trigram), True, True
        )
        lengths = ngrams_per_word[words.codes]
        ngram_ids = ngram_codes[
            concat_ranges(
                (np.cumsum(ngrams_per_word) - ngrams_per_word)[words.codes], lengths
            )
        ]
        ngram_doc_keys = np.sort(
            ngram_ids << 32 | np.repeat(parent_indices(words.per_text), lengths)
        )
        starts, term_freqs = find_runs(ngram_doc_keys)
        ngram_ids = ngram_doc_keys[starts] >> 32
        labels = chunk["label"].to_numpy()[ngram_doc_keys[starts] & 0xFFFFFFFF]

        columns = {"history": history[first_indices], "trigram": trigram[first_indices]}
        for label, name in enumerate(CLASSES):
            in_class = labels == label
            for metric, counts in (
                ("uses", term_freqs),
                ("votes", np.minimum(term_freqs, settings.max_votes)),
            ):
                totals = np.bincount(
                    ngram_ids[in_class], counts[in_class], len(first_indices)
                )
                columns[f"{name}_{metric}"] = totals.astype(np.int64)
        return columns

    count_cols = [
        f"{name}_{metric}" for name in CLASSES for metric in ("uses", "votes")
    ]
    schema = ", ".join(
        ["history bigint, trigram int", *(f"{name} bigint" for name in count_cols)]
    )
    partial_counts = map_chunks(examples, count_chunk, schema, CHUNK_BYTES).filter(
        F.greatest(*count_cols) > 0
    )
    return partial_counts.groupBy("history", "trigram").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _is_discriminative(
    class_sizes: dict[int, int], settings: ToxicitySettings
) -> Column:
    """Check whether an n-gram's per-class vote rates pass the contrast and G-test thresholds."""
    if not all(class_sizes.values()):
        return F.lit(False)
    votes = [F.col(f"{name}_votes") for name in CLASSES]
    rates = (votes[0] / class_sizes[0], votes[1] / class_sizes[1])
    pooled_rate = sum(votes) / sum(class_sizes.values())
    terms = (
        F.zeroifnull(observed * F.log(rate / pooled_rate))
        for observed, rate in zip(votes, rates)
    )
    has_contrast = F.greatest(*rates) >= settings.min_contrast * F.least(*rates)
    return has_contrast & (2 * sum(terms) >= settings.min_evidence)


def _broadcast_model_shards(
    counts: DataFrame, class_sizes: dict[int, int], settings: ToxicitySettings
) -> tuple[Broadcast, ...]:
    """Broadcast the back-off tables, sharded by history. There are at most 256³ shared counts."""
    continuations = counts.groupBy("trigram").count().toArrow()
    shared_model = build_shared_model(
        continuations["trigram"].to_numpy(),
        continuations["count"].to_numpy(),
        settings.discount,
    )

    history_window = Window.partitionBy("history")
    for name in CLASSES:
        occurrences = F.col(f"{name}_uses")
        counts = counts.withColumn(
            f"{name}_total", F.sum(occurrences).over(history_window)
        )
        counts = counts.withColumn(
            f"{name}_kinds", F.count_if(occurrences > 0).over(history_window)
        )
    discriminative_ngrams = materialize(
        counts.filter(_is_discriminative(class_sizes, settings))
    )
    n_shards = max(
        1, math.ceil(discriminative_ngrams.count() / settings.part_expressions)
    )

    def broadcast_shard(shard_id: int) -> Broadcast:
        in_shard = F.pmod(F.shiftright("history", 32), F.lit(n_shards)) == shard_id
        rows = discriminative_ngrams.filter(in_shard).toArrow()
        keys = rows["history"].to_numpy(), rows["trigram"].to_numpy()
        count_arrays = (
            np.column_stack([rows[f"{name}_{metric}"].to_numpy() for name in CLASSES])
            for metric in ("uses", "total", "kinds")
        )
        tables = build_class_tables(
            shared_model, *keys, *count_arrays, settings.discount
        )
        return counts.sparkSession.sparkContext.broadcast(tuple(tables))

    shards = tuple(map(broadcast_shard, range(n_shards)))
    release(discriminative_ngrams)
    return shards


def _log_likelihoods(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Sum per-class log-likelihoods over shards, each scoring the n-grams of its own histories."""
    n_shards = len(model.parts)
    order = model.settings.order
    log_prob_cols = [f"{name}_log_p" for name in CLASSES]

    def score_shard(shard_id: int, shard: Broadcast) -> DataFrame:
        def score_chunk(chunk: pa.RecordBatch) -> dict:
            words = extract_normalized_words(chunk["text"])
            history, trigram, ngrams_per_word = extract_ngrams(words.distinct, order)
            in_shard = (history >> 32) % n_shards == shard_id
            log_probs = log_probabilities(
                BackoffTables(*shard.value), history[in_shard], trigram[in_shard]
            )
            word_indices = parent_indices(ngrams_per_word)[in_shard]
            text_indices = parent_indices(words.per_text)

            columns = {"doc_id": chunk["doc_id"], "n_words": words.per_text}
            for name, class_log_probs in zip(log_prob_cols, log_probs.T):
                word_log_probs = np.bincount(
                    word_indices, class_log_probs, len(ngrams_per_word)
                )
                columns[name] = np.bincount(
                    text_indices, word_log_probs[words.codes], len(chunk)
                ).astype(float)
            return columns

        schema = f"doc_id bigint, n_words bigint, {log_prob_cols[0]} double, {log_prob_cols[1]} double"
        return map_chunks(texts, score_chunk, schema, CHUNK_BYTES)

    partial_sums = union_all(
        score_shard(shard_id, shard) for shard_id, shard in enumerate(model.parts)
    )
    if n_shards == 1:
        return partial_sums
    return partial_sums.groupBy("doc_id", "n_words").agg(
        *(F.sum(name).alias(name) for name in log_prob_cols)
    )


def _calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to (ratio, label, count) rows using Newton's method.

    Pseudo-counts at ratio zero (1 ordinary, 0.5 toxic) keep the intercept finite.
    """
    ratio, label, weight = np.vstack([histogram, [0, 0, 1], [0, 1, 0.5]]).T
    features = np.column_stack([np.ones(len(ratio)), ratio])
    penalty = np.diag([0, CALIBRATION_PENALTY])
    coefs = np.zeros(2)
    for _ in range(200):
        prob = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (weight * (prob - label)) + penalty @ coefs
        hessian = features.T * (weight * prob * (1 - prob)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
