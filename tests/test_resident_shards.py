"""Tests comparing gradient descent with shard-local user weights to shuffling all weights."""

import pytest
from pyspark.sql import functions as F

from reelrank.models import descent
from reelrank.models.neural import NeuralParams, fit_neural
from tests.support import collect_sorted_rows
from tests.traffic import measure_transferred_bytes

NUM_USERS = 6_000


@pytest.fixture(scope="module")
def shards(spark):
    """Shard ratings for many single-rating users and one user whose history spans two shards."""
    ratings = spark.range(NUM_USERS + 2_500).select(
        F.least("id", F.lit(NUM_USERS)).alias("user_id"),
        (F.greatest("id", F.lit(NUM_USERS)) - NUM_USERS + 1).alias("seq_no"),
        (F.col("id") % 17).alias("movie_id"),
        (F.pmod(F.hash("id"), F.lit(5)) + 1.0).alias("rating"),
    )
    return descent.ShardedRatings(ratings, shards=3, fan_in=2)


def test_epoch_shuffles_less_than_one_copy_of_user_state(spark, shards):
    one_epoch_bytes, two_epoch_bytes = (
        measure_transferred_bytes(
            spark, lambda n=n: fit_neural(shards, [NeuralParams(64, n_epochs=n)])
        )
        for n in (1, 2)
    )

    assert 0 < two_epoch_bytes - one_epoch_bytes < NUM_USERS * 3 * 65 * 4


def test_shard_local_weights_match_shuffled_weights_across_checkpoint(
    shards, monkeypatch
):
    monkeypatch.setattr(descent, "EPOCHS_PER_CHECKPOINT", 2)
    [local_model] = fit_neural(shards, [NeuralParams(4, n_epochs=3)])
    monkeypatch.setattr(descent, "SHARED_NUMBERS", 0)
    [shuffled_model] = fit_neural(shards, [NeuralParams(4, n_epochs=3)])

    assert local_model.network == shuffled_model.network
    assert local_model.epoch_losses() == pytest.approx(
        shuffled_model.epoch_losses(), rel=1e-12
    )
    assert collect_sorted_rows(local_model.users) == collect_sorted_rows(
        shuffled_model.users
    )
    assert collect_sorted_rows(local_model.movies) == collect_sorted_rows(
        shuffled_model.movies
    )
