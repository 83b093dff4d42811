"""Test that disk usage during neural training does not grow with the number of epochs."""

from reelrank.models import descent
from reelrank.models.neural import NeuralParams, fit_neural
from tests.traffic import count_leaked_shuffles


def test_shuffle_files_do_not_accumulate_across_epochs(spark):
    ratings = spark.range(200).selectExpr(
        "id AS user_id", "1L AS seq_no", "id % 7 AS movie_id", "id % 5 + 1D AS rating"
    )
    shards = descent.ShardedRatings(ratings, shards=2)

    assert (
        count_leaked_shuffles(
            spark, lambda: fit_neural(shards, [NeuralParams(2, n_epochs=9)])
        )
        < 9
    )
