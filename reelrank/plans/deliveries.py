"""Incrementally update ratings and their statistics from each delivery, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid_event
from reelrank.operators import changes, cleaning
from reelrank.operators.joins import union_all
from reelrank.session import map_concurrently
from reelrank.sources import schemas
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.scratch import materialize, releasing_intermediates

EVENT_SCHEMA = f"{schemas.RATINGS}, replaced_rating double, delivery string"
STATISTICS_SCHEMA = f"entity_id bigint, {changes.MOMENT_SCHEMA}, mean_rating double, rating_stddev double"


class RatingStore:
    """Stores the latest event per user-movie pair, and rating statistics per user and movie.

    Invalid events are kept as tombstones: they hide their pair and must supersede late-arriving
    older events. A delivery writes only the rows it changes, and merges are idempotent per label.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events = KeyedTable(spark, f"{path}/ratings", EVENT_SCHEMA, USER_MOVIE_KEY)
        self.features = {
            entity: KeyedTable(
                spark, f"{path}/{entity}_features", STATISTICS_SCHEMA, ["entity_id"]
            )
            for entity in ("user", "movie")
        }

    def ratings(self) -> DataFrame:
        """Return the processed ratings, equivalent to cleaning all deliveries in one batch."""
        valid_events = self.events.read().filter(is_valid_event())
        return cleaning.with_calendar_columns(
            valid_events.drop("replaced_rating", "delivery")
        )

    def statistics(self) -> DataFrame:
        """Return the rating count, mean and standard deviation per user and movie with ratings."""
        tables = [
            table.read().withColumn("entity", F.lit(name))
            for name, table in self.features.items()
        ]
        return union_all(tables).select(
            "entity", "entity_id", "rating_count", "mean_rating", "rating_stddev"
        )

    def merge(self, events: DataFrame, label: str) -> DataFrame:
        """Apply a delivery's inserts, updates and soft deletes, and return the events written."""
        incoming = cleaning.get_latest_events(events).withColumn(
            "delivery", F.lit(label)
        )
        if self.events.is_new():
            initial_load = incoming.withColumn(
                "replaced_rating", F.lit(None).cast("double")
            )
            self.events.replace(initial_load, label)
        elif not self.events.has(label):
            with releasing_intermediates():
                incoming = materialize(incoming, self.spark)
                existing = self.events.read_for(incoming)
                self.events.upsert(changes.winning_events(existing, incoming), label)
            self.events.compact_if_due()
        return self.events.written_under(label)

    def refresh_statistics(self) -> None:
        """Update the user and movie statistics tables with all deliveries merged so far."""
        delivery_labels = self.events.labels()

        def refresh_entity(entity: str) -> None:
            table = self.features[entity]
            for label in delivery_labels[len(table.labels()) :]:
                deltas = changes.compute_moment_deltas(
                    self.events.written_under(label), f"{entity}_id"
                )
                deltas = deltas.withColumnRenamed(f"{entity}_id", "entity_id")
                if label == delivery_labels[0]:
                    table.replace(changes.with_mean_and_stddev(deltas), label)
                    continue
                totals = changes.apply_deltas(table.read(), deltas, ["entity_id"])
                has_no_ratings = F.col("rating_count") == 0
                table.upsert(
                    changes.with_mean_and_stddev(totals),
                    label,
                    delete_where=has_no_ratings,
                )
            table.compact_if_due()

        map_concurrently(self.spark, refresh_entity, self.features)

    def effect_of_last_delivery(self) -> DataFrame:
        """Return each pair rated before or after the last delivery, with its ``change_kind``."""
        in_last_delivery = F.col("delivery").isin(self.events.labels()[-1:])
        change_kind = F.when(in_last_delivery, changes.classify_change()).when(
            is_valid_event(), "unchanged"
        )
        is_rated = is_valid_event()
        value_cols = (
            F.when(is_rated, F.col(name)).alias(name) for name in ("rating", "rated_at")
        )
        classified = self.events.read().select(
            *USER_MOVIE_KEY, *value_cols, change_kind.alias("change_kind")
        )
        return classified.filter(F.isnotnull("change_kind"))
