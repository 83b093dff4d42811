"""Tests for the quality and toxicity classifiers, covering their formulas and held-out accuracy."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import kneser_ney, queries
from reelrank.llm.quality import (
    STATISTICS,
    QualitySettings,
    compute_document_statistics,
    fit_quality,
    score_quality,
)
from reelrank.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from reelrank.sources.tables import source_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_tables_equal, make_df, sample_data_dir

LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [
    (1, 1),
    (1, 0),
    (2, 0),
    (3, 1),
    (4, None),
    (5, 0),
    (6, 7),
    (None, 1),
    (99, 1),
]
CLASSIFIERS = {
    "quality": (queries.quality_scores, 4, 2, 0.7),
    "toxic": (queries.toxicity_scores, 5, 0, 0.5),
}


def quality_of(docs, labels):
    statistics_df = compute_document_statistics(docs)
    return score_quality(statistics_df, fit_quality(statistics_df, labels))


def toxicity_of(docs, labels):
    return score_toxicity(docs, fit_toxicity(docs, labels))


@pytest.fixture(scope="module")
def abuse(spark):
    """Documents (every fifth one toxic), their labels, and a model trained on all of them."""
    rng = Random(0)
    docs = documents(
        spark, [(prose if i % 5 else insulting)(rng, 80) for i in range(300)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(300)])
    return docs, labels, fit_toxicity(docs, labels)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_predicts_held_out_labels_accurately(spark, label):
    (query, num_folds, held_out_fold, threshold), data_dir = CLASSIFIERS[
        label
    ], sample_data_dir("sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    results = query(spark, data_dir).join(labels, "doc_id", "left").toPandas()

    assert sorted(results.doc_id) == list(range(10_000))
    assert (
        results.score.between(0, 1).all()
        and (results.predicted == (results.score >= threshold)).all()
    )
    assert [*results.held_out] == [
        zlib.crc32(b"%d" % doc_id) % num_folds == held_out_fold
        for doc_id in results.doc_id
    ]
    test_set = results[results.held_out].dropna()
    is_correct = test_set.predicted == test_set[label]
    assert (
        is_correct.mean() >= 0.98
        and is_correct.groupby(test_set[label]).mean().min() >= 0.9
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, label):
    (query, num_folds, held_out_fold, _), data_dir = CLASSIFIERS[
        label
    ], sample_data_dir("sf0.001")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels = queries.read_table(spark, data_dir, "labels").withColumn(
        label, flipped_label
    )
    labels.write.parquet(source_path(str(tmp_path), "labels"))
    (tmp_path / "documents.parquet").symlink_to(source_path(data_dir, "documents"))

    assert_tables_equal(query(spark, str(tmp_path)), query(spark, data_dir))


def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    num_features = len(STATISTICS)
    is_good = rng.random(400) < 0.7
    features = (
        rng.normal(size=(400, num_features))
        @ rng.normal(size=(num_features, num_features))
        + is_good[:, None]
    )
    statistics_df = make_df(
        spark, "doc_id bigint, statistics array<double>", enumerate(features)
    )
    labels = make_df(spark, LABELS_SCHEMA, enumerate(is_good.astype(int)))
    model = fit_quality(
        statistics_df.repartition(3), labels, QualitySettings(0.25, 0.5)
    )

    samples_by_class = [features[~is_good], features[is_good]]
    priors = [(len(samples) + 1) / 402 for samples in samples_by_class]
    pooled_cov = sum(
        prior * np.cov(samples.T, bias=True)
        for prior, samples in zip(priors, samples_by_class)
    )

    def weighted_density(prior: float, samples: np.ndarray) -> np.ndarray:
        blended_cov = 0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov
        covariance = (blended_cov + np.diag(features.var(axis=0))) / 2
        centered = features - samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            prior * np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    densities = list(map(weighted_density, priors, samples_by_class))
    scores = score_quality(statistics_df, model).sort("doc_id").toPandas().score
    assert scores.to_numpy() == pytest.approx(densities[1] / sum(densities))


def test_document_statistics_match_hand_computed_values(spark):
    [row] = compute_document_statistics(
        documents(spark, ["Go go go go go!\n12 #é wonderful"])
    ).collect()
    log_word_count, log_word_length, *transformed_ratios = row.statistics

    assert (log_word_count, log_word_length) == pytest.approx(
        (math.log(9), math.log(4))
    )
    byte_ratios = np.array([1, 2, 0, 1, 1, 1]) / 32
    word_ratios = np.array([7, 1, 2, 2, 2]) / 8
    assert np.sin(transformed_ratios) ** 2 == pytest.approx(
        [*byte_ratios, *word_ratios, 0]
    )


def test_ngram_probabilities_sum_to_one_for_each_history_and_class(abuse):
    tables = kneser_ney.BackoffTables(*abuse[2].parts[0].value)
    history, trigram, _ = kneser_ney.extract_ngrams(
        pa.array(["grobzik", "bala", "字?"]), order=12
    )
    continuations = ((trigram & ~255)[:, None] | np.arange(256)).ravel()

    probabilities = np.exp(
        kneser_ney.log_probabilities(tables, history.repeat(256), continuations)
    )
    assert np.isin(history, tables.histories).any()
    assert probabilities.reshape(-1, 256, 2).sum(axis=1) == pytest.approx(1)


def test_detects_toxicity_in_spelling_variants_and_at_end_of_long_text(spark, abuse):
    rng = Random(1)
    benign_texts = [
        prose(rng, 80),
        prose(rng, 5_000),
        "words that training never saw",
        "",
    ]
    toxic_texts = [
        f"{prose(rng, 40)} \u201cGROBZIKS\u201d, snivvoxish!",
        f"{prose(rng, 5_000)} {'quuxwad ' * 200}",
    ]
    scores = (
        score_toxicity(documents(spark, benign_texts + toxic_texts), abuse[2])
        .sort("doc_id")
        .collect()
    )

    assert [row.score >= 0.5 for row in scores] == [False] * 4 + [True] * 2


def test_sharded_model_matches_unsharded_scores(abuse):
    docs, labels, unsharded_model = abuse
    sharded_model = fit_toxicity(docs, labels, ToxicitySettings(part_expressions=10))

    assert len(sharded_model.parts) > 1
    assert_tables_equal(
        score_toxicity(docs, sharded_model), score_toxicity(docs, unsharded_model)
    )


@pytest.mark.parametrize(
    ("classify", "repeats"), [(quality_of, [1]), (toxicity_of, [])]
)
def test_handles_edge_case_rows_and_labels(spark, classify, repeats):
    scores = classify(
        make_edge_case_documents(spark), make_df(spark, LABELS_SCHEMA, EDGE_CASE_LABELS)
    ).toPandas()

    assert sorted(scores.doc_id) == sorted([*EDGE_CASE_TEXTS, *repeats])
    assert scores.score.between(0, 1).all()
    assert scores[scores.doc_id < 0].score.nunique() == 1


@pytest.mark.parametrize(
    ("classify", "share"), [(quality_of, 1 / 4), (toxicity_of, 1 / 7)]
)
def test_single_class_labels_fall_back_to_smoothed_prior(spark, classify, share):
    scores_df = classify(
        documents(spark, ["a b", "C!", None]),
        make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 0)]),
    )

    assert [row.score for row in scores_df.collect()] == pytest.approx([share] * 3)


@pytest.mark.parametrize("classify", [quality_of, toxicity_of])
def test_empty_input_returns_no_rows(spark, classify):
    assert classify(documents(spark, []), make_df(spark, LABELS_SCHEMA, [])).isEmpty()
