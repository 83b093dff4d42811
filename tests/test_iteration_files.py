"""Test that disk usage during ALS training does not grow with the number of iterations."""

from reelrank.models.als import AlsParams, AlsTrainer
from tests.traffic import count_leaked_shuffles


def test_only_block_partitioning_shuffle_files_are_retained(spark):
    ratings = spark.range(200).selectExpr(
        "id AS user_id", "id % 7 AS movie_id", "2D AS rating"
    )
    trainer = AlsTrainer(ratings, implicit=True, blocks=2)

    assert (
        count_leaked_shuffles(
            spark, lambda: trainer.fit_all([AlsParams(2, 2), AlsParams(3, 3)])
        )
        <= 1
    )
