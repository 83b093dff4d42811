"""Queries for request validation and for publishing and serving recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.loading import load_model
from reelrank.operators import serving
from reelrank.plans import serve, train
from reelrank.plans.serve import Service
from reelrank.queries.inputs import Inputs, create_sink, create_workspace
from reelrank.session import map_concurrently, run_concurrently
from reelrank.settings import Settings
from reelrank.sources.scratch import new_scratch_path
from reelrank.sources.tables import from_records
from reelrank.streaming.responses import (
    MIN_EPOCH_MICROS,
    ChampionChange,
    start_response_stream,
    answer_stream_with_reloads,
)


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each recommendation request and quarantine the rejected ones."""
    requests_df = Inputs(spark, sf_dir).requests()
    return serve.quarantine_rejected_requests(
        requests_df, Settings(), new_scratch_path(spark, "rejected-requests")
    )


def serve_stored_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve stored recommendations, falling back to popular movies for users who have none."""
    inputs = Inputs(spark, sf_dir)
    return Service.open(spark, _create_serving_workspace(inputs)).answer(
        inputs.requests()
    )


def serve_champion_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write responses using the fallback chain: saved model, stored lists, then popularity."""
    inputs = Inputs(spark, sf_dir)
    service = Service.open(spark, _create_serving_workspace(inputs), inputs.saved_model)
    return service.answer_into(inputs.requests(), new_scratch_path(spark, "answers"))


def stream_serve_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one nested response per streamed request, using the champion fallback chain."""
    inputs = Inputs(spark, sf_dir)
    service = Service.open(spark, _create_serving_workspace(inputs), inputs.saved_model)
    response_stream = start_response_stream(
        inputs.stream("api_requests"), service, create_sink(spark, "responses")
    )
    return response_stream.when_caught_up().drop("list_source", "champion_error")


def stream_champion_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the request stream, switching at each reload to the champion version at that time."""
    inputs = Inputs(spark, sf_dir)
    settings = _create_serving_workspace(inputs)
    models = inputs.promoted_models()
    map_concurrently(
        spark,
        lambda run_id: models[run_id].save(settings.paths.run_model(run_id)),
        models,
    )

    sorted_changes_df = inputs.table("champion_moves").sort("moved_at", "move_id")
    rows = sorted_changes_df.select(
        F.unix_micros("moved_at"), "version_no", "run_id"
    ).collect()
    changes = [
        ChampionChange(MIN_EPOCH_MICROS),
        *(ChampionChange(*row) for row in rows),
    ]
    start_micros = (
        inputs.requests()
        .agg(F.zeroifnull(F.min(F.unix_micros("requested_at"))))
        .first()[0]
    )
    history = changes[sum(change.since <= start_micros for change in changes) - 1 :]
    request_stream = inputs.stream("api_requests")
    sink = create_sink(spark, "reloading-responses")
    return answer_stream_with_reloads(
        request_stream, settings, sink, history
    ).when_caught_up()


def movie_metadata_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return display metadata for every servable movie, and the serving table it came from."""
    inputs = Inputs(spark, sf_dir)
    metadata_df = Service.open(spark, _create_serving_workspace(inputs)).metadata
    model_movie_ids_df = inputs.table("movie_factors").select("movie_id")
    return serving.fill_missing_metadata(
        model_movie_ids_df.join(metadata_df, "movie_id", "full")
    )


def publish_stored_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every model's lists in the serving schema, storing experiments separately."""
    inputs = Inputs(spark, sf_dir)
    paths = create_workspace(spark, "lists").paths
    return serve.publish_lists(inputs.table("stored_lists"), inputs.movies(), paths)


def serving_readiness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report service readiness for a complete deployment and for ones with missing artifacts."""
    inputs = Inputs(spark, sf_dir)
    full_settings = _create_serving_workspace(inputs)
    partial_settings = create_workspace(spark, "serving")
    inputs.saved_model().save(full_settings.paths.factor_model)
    _publish_live_recommendations(inputs, partial_settings)
    # Deployment name -> (settings that locate the serving tables, champion model path).
    deployments = {
        "complete": (full_settings, full_settings.paths.factor_model),
        "no_champion": (full_settings, partial_settings.paths.factor_model),
        "no_popularity": (partial_settings, full_settings.paths.factor_model),
        "lists_only": (partial_settings, partial_settings.paths.factor_model),
    }

    def check_readiness(name: str) -> dict:
        settings, champion_path = deployments[name]
        service = Service.open(
            spark, settings, lambda: load_model(spark, champion_path)
        )
        return {"deployment": name} | service.readiness()

    return from_records(
        spark,
        map_concurrently(spark, check_readiness, deployments),
        "deployment string, popularity_rows bigint, list_rows bigint, champion_loaded boolean, "
        "is_ready boolean, health_status string",
    )


def _create_serving_workspace(inputs: Inputs) -> Settings:
    """Create a workspace with the popularity ranking and the live model's recommendations."""
    settings = create_workspace(inputs.spark, "serving")
    run_concurrently(
        inputs.spark,
        lambda: train.publish_popularity(
            inputs.ratio_train(), inputs.movies(), settings.paths
        ),
        lambda: _publish_live_recommendations(inputs, settings),
    )
    return settings


def _publish_live_recommendations(inputs: Inputs, settings: Settings) -> None:
    live_df = inputs.table("stored_lists").filter(
        F.col("model_name") == serving.LIVE_MODEL
    )
    train.publish_recommendations(
        live_df.drop("model_name"), inputs.movies(), settings.paths
    )
