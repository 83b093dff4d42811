"""Tests comparing ALS with block-local user factors to shuffling both user and movie factors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions.arrays import to_matrix
from reelrank.models import resident_users
from reelrank.models.als import AlsParams, AlsTrainer
from reelrank.models.alternating import RatingBlocks
from reelrank.models.least_squares import Objective
from tests.traffic import measure_transferred_bytes


def make_two_ratings_per_user(spark, num_users: int, num_rare_movies: int):
    """Build ratings in which each user rates one of three popular movies and one other movie."""
    user_id = F.floor(F.col("id") / 2)
    movie_id = F.when(F.col("id") % 2 == 0, user_id % 3).otherwise(
        3 + user_id % num_rare_movies
    )
    rating = (F.pmod(F.hash("id"), F.lit(5)) + 1.0).alias("rating")
    return spark.range(2 * num_users).select(
        user_id.alias("user_id"), movie_id.alias("movie_id"), rating
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_iteration_shuffles_less_than_one_float_per_user(spark, implicit):
    trainer = AlsTrainer(
        make_two_ratings_per_user(spark, 20_000, 7), implicit, blocks=2
    )

    one_iter_bytes, two_iter_bytes = (
        measure_transferred_bytes(spark, lambda n=n: trainer.fit(AlsParams(8, n)))
        for n in (1, 2)
    )
    assert one_iter_bytes > 0
    assert two_iter_bytes - one_iter_bytes < 4 * 20_000


def test_fit_from_moments_and_raw_ratings_matches_shuffling_both_sides(
    spark, monkeypatch
):
    monkeypatch.setattr(resident_users, "HOME_NUMBERS", 400)
    loss_terms = {
        "weight": F.col("rating") % 2 + 1,
        "pull": F.col("rating"),
        "ratings": F.lit(2.0),
    }
    pairs = make_two_ratings_per_user(spark, 300, 130).withColumns(loss_terms)
    variants = [{}, {"biased": True}, {"implicit": True}]
    objectives = [Objective(4, 2, 0.08, 42, **variant) for variant in variants]

    user_blocks = resident_users.pack_pairs(pairs, blocks=11)
    monkeypatch.setattr(resident_users, "MAX_MOVIES", 100)
    rating_blocks = resident_users.pack_pairs(pairs, blocks=1)

    assert isinstance(user_blocks, resident_users.UserBlocks) and isinstance(
        rating_blocks, RatingBlocks
    )
    for factor_dfs in zip(
        sum(user_blocks.fit(objectives), ()), sum(rating_blocks.fit(objectives), ())
    ):
        actual, expected = (df.toArrow().sort_by(df.columns[0]) for df in factor_dfs)
        assert actual[0].to_pylist() == expected[0].to_pylist()
        assert np.allclose(
            to_matrix(actual["vector"]), to_matrix(expected["vector"]), atol=1e-6
        )
