"""Test that the wide fact table is not shuffled by movie ID."""

from reelrank.operators import features
from tests.support import configured, physical_plan
from tests.traffic import NO_AUTO_BROADCAST_CONF


def test_build_interactions_broadcasts_small_catalogue(spark, odd):
    ratings = odd.ratings()
    counts = [
        ratings.groupBy(key).count().toDF(key, f"{key}_n")
        for key in ("user_id", "movie_id")
    ]
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        plan = physical_plan(
            features.build_interactions(ratings, odd.users(), odd.movies(), *counts)
        )

    assert "BroadcastHashJoin [movie_id" in plan
