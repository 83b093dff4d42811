"""Tests for gradient-boosted trees, with a sequential reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.models import boosting
from reelrank.models.boosting import (
    BoostingParams,
    find_bin_thresholds,
    fit_boosted_trees,
)
from tests.support import configured, make_df

SINGLE_TREE_PARAMS = BoostingParams(n_trees=1, max_depth=4, learning_rate=1.0, reg=5.0)
STUMP_PARAMS = BoostingParams(n_trees=18, max_depth=1, learning_rate=0.3, reg=1.0)
DEEP_TREE_PARAMS = BoostingParams(n_trees=30, max_depth=3, learning_rate=0.1, reg=20.0)

RNG = np.random.default_rng(0)
FEATURE_MATRIX = np.column_stack(
    [RNG.normal(size=(900, 2)), RNG.integers(0, 2, 900), np.ones(900)]
)
LABELS = (
    np.sin(2 * FEATURE_MATRIX[:, 0])
    + FEATURE_MATRIX[:, 1] * FEATURE_MATRIX[:, 2]
    + RNG.normal(0, 0.1, 900)
)


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(
        spark, "features array<double>, label double", zip(FEATURE_MATRIX, LABELS)
    )


@pytest.fixture(scope="module")
def cuts(examples):
    return find_bin_thresholds(
        examples.withColumn("weight", F.lit(1)), FEATURE_MATRIX.shape[1]
    )


@pytest.fixture(scope="module")
def fitted(examples, cuts):
    all_params = [SINGLE_TREE_PARAMS, STUMP_PARAMS, DEEP_TREE_PARAMS]
    return dict(zip(all_params, fit_boosted_trees(examples, cuts, all_params, tasks=2)))


def reference_tree(features, residuals, cuts, depth: int, reg: float) -> np.ndarray:
    def leaf_score(mask) -> float:
        return residuals[mask].sum() ** 2 / (mask.sum() + reg)

    split_masks = [
        features[:, feature] <= cut
        for feature, feature_cuts in enumerate(cuts)
        for cut in feature_cuts
    ]
    all_rows_mask = np.ones(len(features), bool)
    left_mask = max(
        [all_rows_mask, *split_masks],
        key=lambda mask: leaf_score(mask) + leaf_score(~mask),
    )
    predictions = np.full(len(features), residuals.sum() / (len(features) + reg))
    if depth and not left_mask.all():
        for mask in (left_mask, ~left_mask):
            predictions[mask] = reference_tree(
                features[mask], residuals[mask], cuts, depth - 1, reg
            )
    return predictions


def reference_boosting(cuts, params: BoostingParams) -> np.ndarray:
    predictions = np.zeros(len(LABELS))
    for _ in range(params.n_trees):
        tree_predictions = reference_tree(
            FEATURE_MATRIX, LABELS - predictions, cuts, params.max_depth, params.reg
        )
        predictions += params.learning_rate * tree_predictions
    return predictions


def test_trees_are_independent_of_partitioning(
    spark, examples, cuts, fitted, monkeypatch
):
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        [[tree]] = fit_boosted_trees(
            examples.repartition(5), cuts, [SINGLE_TREE_PARAMS], tasks=7
        )

    assert tree.to_json() == fitted[SINGLE_TREE_PARAMS][0].to_json()
