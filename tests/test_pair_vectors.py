"""Tests that scoring user-movie pairs does not shuffle a user's vector once per rating."""

from reelrank.operators import joins
from tests.support import assert_tables_equal, configured, physical_plan
from tests.traffic import NO_AUTO_BROADCAST_CONF


def test_small_catalogue_is_broadcast_and_large_catalogue_is_shuffled(
    spark, odd, monkeypatch
):
    pairs = odd.events().select("user_id", "movie_id")
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        broadcast_df = odd.saved_model().predict(pairs)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
        shuffled_df = odd.saved_model().predict(pairs)

        assert "hashpartitioning(movie_id" not in physical_plan(broadcast_df)
        assert "Broadcast" not in physical_plan(shuffled_df)
        assert_tables_equal(broadcast_df, shuffled_df)
