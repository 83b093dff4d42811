"""Incrementally refresh all processed tables after a delivery, without the earlier raw files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning, features, quality
from reelrank.operators.joins import union_all
from reelrank.operators.ordering import first_per_group
from reelrank.plans.deliveries import RatingStore
from reelrank.plans.preprocess import write_quality_report
from reelrank.session import map_concurrently
from reelrank.settings import Paths
from reelrank.sources.delimited import FILE_SCHEMAS
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.tables import overwrite_table

PROFILE_KEYS = {"movies": "movie_id", "users": "user_id"}
LEDGER_SCHEMA = "delivery string, table_name string, raw_rows bigint"


class DeliveryStore:
    """The state needed to rebuild the processed tables, updated incrementally with each delivery.

    Ratings accumulate across deliveries. Movies and users are upserted by id, storing only the row
    that cleaning would keep and the id's raw row count. A ledger counts the rows that are never
    replaced: ratings and rows with a null id. Every write is tagged with the delivery's label, so
    merges are idempotent: a retry or a restart after an interruption applies only what is missing.
    """

    def __init__(self, spark: SparkSession, paths: Paths):
        self.spark, self.paths = spark, paths
        self.ratings = RatingStore(spark, paths.store)
        self.profiles = {
            name: self._table(name, f"{FILE_SCHEMAS[name]}, raw_rows bigint", key)
            for name, key in PROFILE_KEYS.items()
        }
        self.ledger = self._table("ledger", LEDGER_SCHEMA, "delivery", "table_name")

    def merge(self, raw_tables: Mapping[str, DataFrame], label: str) -> None:
        """Merge a delivery of typed ``ratings``, ``movies`` and ``users``, or a subset of them."""

        def merge_table(name: str) -> DataFrame:
            if name in PROFILE_KEYS:
                self.profiles[name].upsert(
                    _deduplicate_with_counts(raw_tables[name], PROFILE_KEYS[name]),
                    label,
                )
                self.profiles[name].compact_if_due()
                append_only_df = raw_tables[name].filter(F.isnull(PROFILE_KEYS[name]))
            else:
                self.ratings.merge(append_only_df := raw_tables[name], label)
                self.ratings.refresh_statistics()
            return append_only_df.agg(
                F.lit(name).alias("table_name"), F.count("*").alias("raw_rows")
            )

        ledger_entries = union_all(
            map_concurrently(self.spark, merge_table, raw_tables)
        )
        self.ledger.upsert(ledger_entries.withColumn("delivery", F.lit(label)), label)

    def publish(self) -> dict[str, DataFrame]:
        """Write and return the eight processed tables, and write their quality report.

        The output matches a full rebuild. One new rating changes the statistics on every
        interaction of its movie, so the interactions table is rewritten in full. Parsing,
        deduplication and per-user aggregation are not repeated for it.
        """
        if missing := [name for name, table in self.profiles.items() if table.is_new()]:
            raise FileNotFoundError(
                f"No delivery has brought {' or '.join(missing)} yet."
            )
        profiles = {name: table.read() for name, table in self.profiles.items()}
        outputs = self._write(
            ratings=self.ratings.ratings(),
            users=cleaning.clean_users(profiles["users"]),
            movies=cleaning.clean_movies(profiles["movies"]),
            user_features=self._statistics("user"),
            movie_features=self._statistics("movie"),
        )
        outputs |= self._write(
            interactions=features.build_interactions(*outputs.values()),
            genre_counts=features.count_genres(outputs["movies"]),
            rating_distribution=features.compute_rating_distribution(
                outputs["ratings"]
            ),
        )

        profile_counts = [
            df.withColumn("table_name", F.lit(name)) for name, df in profiles.items()
        ]
        counts_df = union_all([self.ledger.read(), *profile_counts], fill_missing=True)
        raw_rows = dict(counts_df.groupBy("table_name").sum("raw_rows").collect())
        cleaned_rows = quality.row_counts({name: outputs[name] for name in raw_rows})
        write_quality_report(self.spark, self.paths, raw_rows, cleaned_rows)
        return outputs

    def _table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.paths.store}/{name}", schema, keys)

    def _statistics(self, entity: str) -> DataFrame:
        column_names = (f"{entity}_{name}" for name in ("id", *features.STATISTICS))
        stats_df = self.ratings.features[entity].read()
        return stats_df.select("entity_id", *features.STATISTICS).toDF(*column_names)

    def _write(self, **tables: DataFrame) -> dict[str, DataFrame]:
        def write_table(name: str) -> DataFrame:
            return overwrite_table(tables[name], self.paths.processed_table(name))

        return dict(zip(tables, map_concurrently(self.spark, write_table, tables)))


def _deduplicate_with_counts(raw_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by non-null key and add each key's raw row count.

    Keeps the first row when sorted by all columns ascending, nulls last, to match cleaning.
    """
    keyed_df = raw_df.dropna(subset=[key])
    deduped_df = first_per_group(
        keyed_df, [key], [F.asc_nulls_last(name) for name in raw_df.columns]
    )
    return deduped_df.join(
        keyed_df.groupBy(key).agg(F.count("*").alias("raw_rows")), key
    )
