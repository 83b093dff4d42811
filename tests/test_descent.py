"""Test sharded gradient descent on synthetic ratings with a known low-rank structure."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelrank.models.descent import MOVIE, NETWORK, USER, Shard, ShardedRatings
from reelrank.models.neural import NeuralLearner, NeuralParams, fit_neural
from reelrank.operators.evaluation import rating_errors
from tests.support import make_df, collect_sorted_rows

SCHEMA = "user_id bigint, seq_no bigint, movie_id bigint, rating double"
FAST_NEURAL_PARAMS = NeuralParams(n_factors=4, n_epochs=2)


@pytest.fixture(scope="module")
def planted(spark):
    """Return low-rank train and test ratings that a bias-only model cannot fit."""
    rng = np.random.default_rng(0)
    rating_matrix = 3 + rng.normal(0, 0.7, (300, 2)) @ rng.normal(0, 0.7, (2, 80))
    rows = [
        (user << 40, seq_no, movie, rating_matrix[user, movie].clip(1, 5))
        for user in range(300)
        for seq_no, movie in enumerate(rng.permutation(80)[:50], 1)
    ]
    ratings = make_df(spark, SCHEMA, rows)
    return ratings.filter("seq_no <= 40"), ratings.filter("seq_no > 40")


@pytest.fixture(scope="module")
def shards(planted):
    return ShardedRatings(planted[0], shards=4)


def test_network_learns_latent_factors_across_shards(planted, shards):
    params = NeuralParams(n_factors=8, n_epochs=10, learning_rate=0.01, dropout=0.1)
    [model] = fit_neural(shards, [params])

    assert (
        rating_errors(model.predict(planted[1])).first().rmse
        < 0.5 * shards.variance**0.5
    )


def test_fit_is_independent_of_row_order_and_other_models_in_batch(planted, shards):
    [standalone_model] = fit_neural(shards, [FAST_NEURAL_PARAMS])
    reshuffled = ShardedRatings(planted[0].repartition(5), shards=4)
    all_params = [
        NeuralParams(9, n_epochs=1),
        FAST_NEURAL_PARAMS,
        NeuralParams(2, n_epochs=3),
    ]
    _, batched_model, _ = fit_neural(reshuffled, all_params)

    assert collect_sorted_rows(batched_model.movies) == collect_sorted_rows(
        standalone_model.movies
    )


def test_tree_aggregation_matches_flat_aggregation(planted):
    [flat_model], [tree_model] = (
        fit_neural(
            ShardedRatings(planted[0], shards=5, fan_in=fan_in), [FAST_NEURAL_PARAMS]
        )
        for fan_in in (5, 2)
    )

    assert tree_model.epoch_losses() == pytest.approx(
        flat_model.epoch_losses(), rel=1e-5
    )
    assert tree_model.network == pytest.approx(flat_model.network, abs=1e-4)
    for side in ("users", "movies"):
        expected, actual = (
            dict(getattr(model, side).collect()) for model in (flat_model, tree_model)
        )
        assert actual == {
            key: pytest.approx(vector, abs=1e-4) for key, vector in expected.items()
        }


def test_task_retries_do_not_change_results(shards):
    class FlakyLearner(NeuralLearner):
        def run_epoch(self, *args):
            squared_error = super().run_epoch(*args)
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise OSError("This task is lost on purpose.")
            return squared_error

    retried, expected = shards.train(
        [FlakyLearner(FAST_NEURAL_PARAMS), NeuralLearner(FAST_NEURAL_PARAMS)]
    )

    assert retried.epochs == expected.epochs
    assert collect_sorted_rows(retried.vectors(MOVIE, 5)) == collect_sorted_rows(
        expected.vectors(MOVIE, 5)
    )


def test_hot_user_movie_pair_is_split_across_shards_without_divergence(spark, planted):
    hot_pair_ratings = make_df(
        spark, SCHEMA, [(7, seq_no, 1, 5.0) for seq_no in range(1, 8_001)]
    )
    skewed_shards = ShardedRatings(planted[0].union(hot_pair_ratings), shards=5)
    [model] = fit_neural(
        skewed_shards, [NeuralParams(8, dropout=0, learning_rate=0.01, n_epochs=5)]
    )

    assert (
        skewed_shards.ratings.groupBy("shard").count().agg(F.max("count")).first()[0]
        < 6_000
    )
    assert model.predict(hot_pair_ratings.limit(1)).first().prediction == pytest.approx(
        5, abs=0.1
    )


def test_weight_updates_follow_negative_numerical_gradient():
    params = NeuralParams(n_factors=3, dropout=0.3, learning_rate=1e-3, weight_decay=0)
    learner = NeuralLearner(params)
    frozen = NeuralLearner(replace(params, learning_rate=0))
    rng = np.random.default_rng(0)
    network = rng.normal(
        0.01, learner.initial_spreads(NETWORK, np.arange(learner.network_rows))
    )
    initial = np.vstack([rng.normal(size=(4, learner.width)), network])
    initial[:, learner.length :] = 0
    ratings = np.array([0, 0, 1]), np.array([2, 3, 3]), np.array([1.0, -2.0, 0.5])

    def loss(epoch_learner: NeuralLearner, weights: np.ndarray) -> float:
        shard = Shard(*ratings, weights[:4], weights[4:])
        return epoch_learner.run_epoch(shard, 1, np.random.default_rng(1))

    loss(learner, updated := initial.copy())
    weight_indices = np.flatnonzero(initial)
    for index in [
        *weight_indices[: 4 * learner.length],
        *rng.choice(weight_indices, 300),
    ]:
        perturbation = 1e-6 * (np.arange(initial.size) == index).reshape(initial.shape)
        gradient = (
            loss(frozen, initial + perturbation) - loss(frozen, initial - perturbation)
        ) / 2e-6
        assert np.sign((initial - updated).flat[index]) == np.sign(gradient)


def test_training_yields_one_vector_per_user_and_uses_all_rows_each_epoch(shards):
    [weights] = shards.train([NeuralLearner(NeuralParams(n_factors=4, n_epochs=2))])

    assert weights.vectors(USER, 5).count() == 300
    assert [epoch["train_rows"] for epoch in weights.epochs] == [12_000, 12_000]
