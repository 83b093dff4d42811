"""Streaming latest-rating and popularity tables that tolerate late, duplicate or invalid events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid_event
from reelrank.models.popularity import rank_movies
from reelrank.operators import changes
from reelrank.operators.cleaning import get_latest_events
from reelrank.plans.deliveries import RatingStore
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.scratch import releasing_intermediates
from reelrank.streaming.runner import LiveTable, Sink, batch_label

POPULARITY_SCHEMA = f"movie_id bigint, {changes.MOMENT_SCHEMA}, mean_rating double, score double, pop_rank int"


def keep_latest_ratings(events: DataFrame, sink: Sink) -> LiveTable:
    """Upsert the latest rating for each user-movie pair.

    If the latest event is invalid, the pair is deleted from the table. The event stays in the state
    store as a tombstone, so that an older event cannot reinsert the pair.
    """
    return sink.upsert(
        get_latest_events(events), USER_MOVIE_KEY, delete_where=~is_valid_event()
    )


def keep_popularity(events: DataFrame, sink: Sink) -> LiveTable:
    """Update the popularity ranking by adding new ratings and retracting superseded ones.

    A streaming aggregation emits a pair's new rating but not its previous one, so the pairs are kept
    in a rating store alongside the ranking. A small batch reads only the store pages for its users.
    """
    store = RatingStore(events.sparkSession, f"{sink.path}/_store")
    popularity_table = KeyedTable(
        events.sparkSession, sink.path, POPULARITY_SCHEMA, ["movie_id"]
    )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        deltas_df = changes.compute_moment_deltas(
            store.merge(batch_df, label), "movie_id"
        )
        totals_df = changes.sum_by(
            popularity_table.read().select(deltas_df.columns).union(deltas_df),
            ["movie_id"],
        )
        movie_stats_df = changes.with_mean_and_stddev(
            totals_df.filter(F.col("rating_count") > 0)
        )
        with releasing_intermediates():
            popularity_table.replace(rank_movies(movie_stats_df), label)

    query = sink.start(events.writeStream.foreachBatch(update_ranking))
    return LiveTable(
        query, lambda: popularity_table.read().drop("unit_sum", "unit_square_sum")
    )
