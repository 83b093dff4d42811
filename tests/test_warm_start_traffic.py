"""Tests that a warm start does not reshuffle the ratings on each iteration."""

from reelrank.models import warm_start
from tests.support import make_df
from tests.traffic import measure_transferred_bytes


def test_iteration_shuffles_less_than_one_byte_per_rating(spark):
    split_df = spark.range(9_000).selectExpr(
        "id AS user_id", "id % 2 AS movie_id", "4D AS rating", "'train' AS split_name"
    )
    initial_factors = make_df(
        spark, "movie_id bigint, vector array<float>", [(0, [1, 2]), (1, [2, 1])]
    )

    one_iter_bytes, two_iter_bytes = (
        measure_transferred_bytes(
            spark,
            lambda n=n: warm_start.refit(split_df, initial_factors, 2, n),
            "repartitionById",
        )
        for n in (1, 2)
    )
    assert 0 < two_iter_bytes - one_iter_bytes < 9_000
