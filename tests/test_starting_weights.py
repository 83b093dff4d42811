"""Tests that user weights are initialized in the shards that train them, avoiding a shuffle."""

from reelrank.models import descent
from reelrank.models.neural import NeuralParams, fit_neural
from tests.traffic import measure_transferred_bytes

NUM_USERS = 10_000


def test_full_fit_shuffles_less_than_one_embedding_per_user(spark):
    ratings = spark.range(NUM_USERS).selectExpr(
        "id AS user_id", "1L AS seq_no", "id % 7 AS movie_id", "id % 5 + 1D AS rating"
    )
    shards = descent.ShardedRatings(ratings, shards=2)

    shuffled_bytes = measure_transferred_bytes(
        spark, lambda: fit_neural(shards, [NeuralParams(64, n_epochs=1)])
    )
    assert 0 < shuffled_bytes < NUM_USERS * 64 * 4
