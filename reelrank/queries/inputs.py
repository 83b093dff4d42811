"""Accessors for the source tables in a data directory and the derived views shared by queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.factors import FactorModel
from reelrank.operators import cleaning, splits
from reelrank.plans.families import HybridInputs
from reelrank.plans.holdout import Holdout
from reelrank.session import map_concurrently
from reelrank.settings import Paths, Settings
from reelrank.sources import delimited, schemas
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.tables import read_source, source_path
from reelrank.streaming.runner import Sink, read_stream

LINE_TABLES = {
    "ratings": "rating_lines",
    "movies": "movie_lines",
    "users": "user_lines",
}


@dataclass(frozen=True)
class Inputs:
    """Query inputs: ``events`` is raw ratings; ``ratings``, ``movies`` and ``users`` are cleaned."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        return read_stream(
            self.spark, source_path(self.folder, name), schemas.SOURCE_TABLES[name]
        )

    def raw(self) -> dict[str, DataFrame]:
        return {
            name: self.table(f"raw_{name}") for name in ("ratings", "movies", "users")
        }

    def events(self) -> DataFrame:
        return self.table("raw_ratings")

    def ratings(self) -> DataFrame:
        return cleaning.get_current_ratings(self.events())

    def movies(self) -> DataFrame:
        return cleaning.clean_movies(self.table("raw_movies"))

    def users(self) -> DataFrame:
        return cleaning.clean_users(self.table("raw_users"))

    def content(self) -> HybridInputs:
        return HybridInputs(self.users(), self.movies())

    def requests(self) -> DataFrame:
        return self.table("api_requests")

    def ratio_split(self) -> DataFrame:
        return splits.ratio_split(self.ratings())

    def ratio_train(self) -> DataFrame:
        return splits.filter_splits(self.ratio_split(), splits.TRAIN).drop("split_name")

    def temporal_split(self) -> DataFrame:
        return splits.temporal_split(self.events())

    def temporal_train(self) -> DataFrame:
        return splits.filter_splits(self.temporal_split(), splits.TRAIN).drop(
            "split_name"
        )

    def holdout(self) -> Holdout:
        return Holdout(self.events())

    def saved_model(self) -> FactorModel:
        return FactorModel.from_export(
            self.table("user_factors"), self.table("movie_factors")
        )

    def promoted_models(self) -> dict[int, FactorModel]:
        """Return every model that has ever held the champion alias, keyed by run ID."""
        factor_dfs = self.table("run_user_factors"), self.table("run_movie_factors")
        return {
            run_id: FactorModel.from_export(
                *(df.filter(F.col("run_id") == run_id) for df in factor_dfs)
            )
            for [run_id] in self.table("champion_moves")
            .select("run_id")
            .distinct()
            .collect()
        }

    def deliver(self, paths: Paths, *table_names: str) -> None:
        """Write the delivered lines of the given tables (default: all three) as raw input files."""

        def write_raw_file(table_name: str) -> None:
            delimited.write_lines(
                self.table(LINE_TABLES[table_name]), paths.raw_file(table_name)
            )

        map_concurrently(self.spark, write_raw_file, table_names or LINE_TABLES)


def create_workspace(spark: SparkSession, label: str) -> Settings:
    """Return default settings with all paths under a new, empty scratch directory."""
    return Settings(paths=Paths.under(new_scratch_path(spark, label)))


def create_sink(spark: SparkSession, label: str) -> Sink:
    """Return a sink at a new scratch path, for a stream that stops after all available input."""
    return Sink(new_scratch_path(spark, label))
