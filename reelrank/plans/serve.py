"""Batch serving of recommendations from published models and tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import number_or_zero
from reelrank.models.base import Recommender
from reelrank.models.loading import load_model
from reelrank.operators import requests, serving
from reelrank.operators.features import with_metadata
from reelrank.operators.joins import join_lookup
from reelrank.plans.tracking import Tracker
from reelrank.settings import Paths, Settings
from reelrank.sources import schemas
from reelrank.sources.scratch import materialize, release
from reelrank.sources.tables import from_records, overwrite_table, read_or_empty
from reelrank.sources.versions import publish, read_latest_version

# Model names that are valid directory names on any file system. Other names are MD5-hashed.
SAFE_NAME_PATTERN = r"\A[a-z0-9_-]{1,64}\z"
# Errors raised when a model is missing, malformed or fails numerically. Any other error, such as
# a full disk or a cancelled job, is unrelated to the model and must fail the batch.
MODEL_ERRORS = (
    FileNotFoundError,
    LookupError,
    TypeError,
    ValueError,
    AnalysisException,
    PythonException,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Service:
    """Serves the champion model, if any, with precomputed lists and popularity as fallbacks."""

    settings: Settings
    champion: Recommender | None
    lists: DataFrame
    popularity: DataFrame
    load_error: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        settings: Settings,
        load_champion: Callable[[], Recommender | None] = lambda: None,
    ) -> Service:
        """Load the service, treating missing tables as empty and a broken champion as absent."""
        recs = read_latest_version(
            spark, settings.paths.recommendations, schemas.RECOMMENDATIONS
        )
        popularity = read_latest_version(
            spark, settings.paths.popularity, schemas.POPULARITY
        )
        try:
            champion = load_champion()
            if champion and (champion.users.isEmpty() or champion.movies.isEmpty()):
                raise ValueError("The model knows no user or no movie.")
        except MODEL_ERRORS as error:
            logger.warning(
                "Serving without a champion, which cannot be loaded: %s", error
            )
            return cls(
                settings, None, recs, popularity, f"loading: {type(error).__name__}"
            )
        return cls(settings, champion, recs, popularity)

    def close(self) -> None:
        """Release the cached movie metadata, if it was materialized."""
        release(vars(self).get("metadata"))

    def readiness(self) -> dict:
        """Report whether requests can be served. Precomputed lists alone cover too few users."""
        popularity_rows = self.popularity.count()
        is_ready = self.champion is not None or popularity_rows > 0
        return {
            "popularity_rows": popularity_rows,
            "list_rows": self.lists.count(),
            "champion_loaded": self.champion is not None,
            "is_ready": is_ready,
            "health_status": "ok" if is_ready else "model_artifacts_missing",
        }

    @cached_property
    def metadata(self) -> DataFrame:
        """Movie display metadata from the serving tables, since models only store movie ids."""
        return materialize(
            serving.collect_display_metadata(self.popularity, self.lists),
            outlive_scope=True,
        )

    def respond(self, valid_requests: DataFrame) -> DataFrame:
        """Return one response for each request with a ``user_id`` and an ``effective_k``.

        If the champion failed to load or score, ``champion_error`` holds the reason.
        """
        return serving.build_responses(self._choose_lists(valid_requests))

    def answer(self, request_log: DataFrame) -> DataFrame:
        """Return one row per served movie for every valid recommendation request in the log."""
        valid_requests = requests.validate_requests(
            request_log, self.settings.serving
        ).filter("accepted")
        request_params = materialize(
            valid_requests.select("request_id", "user_id", "effective_k")
        )
        return serving.explode_recommendations(self._choose_lists(request_params))

    def answer_into(self, request_log: DataFrame, path: str) -> DataFrame:
        """Write the served recommendations to ``path`` and return the table."""
        return overwrite_table(self.answer(request_log), path)

    def _choose_lists(self, valid_requests: DataFrame) -> DataFrame:
        (champion_recs, error), max_k = (
            self._champion_lists(valid_requests),
            self.settings.serving.max_k,
        )
        selected = serving.choose_lists(
            valid_requests, champion_recs, self.lists, self.popularity, max_k
        )
        return selected.withColumn("champion_error", F.lit(error).cast("string"))

    def _champion_lists(
        self, valid_requests: DataFrame
    ) -> tuple[DataFrame, str | None]:
        """Score only the requesting users, eagerly, so a model failure can trigger the fallback."""
        failure_reason = self.load_error
        if self.champion is not None:
            try:
                recs = materialize(
                    self.champion.recommend(self.settings.serving.max_k, valid_requests)
                )
            except MODEL_ERRORS as error:
                logger.exception(
                    "The champion failed to score; serving from the next source."
                )
                failure_reason = f"scoring: {type(error).__name__}"
            else:
                return (
                    serving.fill_missing_metadata(
                        join_lookup(recs, self.metadata, "movie_id")
                    ),
                    None,
                )
        return (
            from_records(valid_requests.sparkSession, [], schemas.RECOMMENDATIONS),
            failure_reason,
        )


def load_deployed_service(spark: SparkSession, settings: Settings) -> Service:
    """Load the service with the model that the registry's champion alias points to."""

    def load_champion() -> Recommender | None:
        version = Tracker(spark, settings).champion()
        return version and load_model(spark, settings.paths.run_model(version.run_id))

    return Service.open(spark, settings, load_champion)


def quarantine_rejected_requests(
    request_log: DataFrame, settings: Settings, path: str
) -> DataFrame:
    """Validate recommendation requests, write rejected ones to ``path``, and return all results."""
    validation_results = requests.validate_requests(request_log, settings.serving)
    overwrite_table(validation_results.filter(~F.col("accepted")), path)
    return validation_results


def publish_lists(
    recommendations: DataFrame, movies: DataFrame, paths: Paths
) -> DataFrame:
    """Publish the live model's recommendations, and write each other model's to its own partition.

    Returns the stored rows. Any model absent from ``recommendations``, including the live one,
    keeps its existing data.
    """
    enriched_df = with_metadata(recommendations, movies).select(
        "model_name",
        "user_id",
        "item_rank",
        "movie_id",
        number_or_zero("score").alias("score"),
        *serving.display_columns(),
        (F.col("model_name") == serving.LIVE_MODEL).alias("is_serving"),
    )
    model_name = F.col("model_name")
    partition_value = F.when(model_name.rlike(SAFE_NAME_PATTERN), model_name).otherwise(
        F.md5(model_name)
    )
    experiments_df = enriched_df.filter(~F.col("is_serving")).withColumn(
        "experiment", partition_value
    )
    writer = experiments_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("experiment").parquet(paths.experiments)

    live_df = enriched_df.filter("is_serving")
    if not recommendations.filter(model_name == serving.LIVE_MODEL).isEmpty():
        live_df = publish(live_df, paths.recommendations)
    stored_df = read_or_empty(
        recommendations.sparkSession, paths.experiments, experiments_df.schema
    )
    return live_df.unionByName(stored_df.drop("experiment"))
