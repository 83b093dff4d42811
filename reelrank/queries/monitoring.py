"""Queries for traffic, latency and drift metrics over the API request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import audits, counters, drift, monitoring
from reelrank.operators.serving import LIVE_MODEL
from reelrank.queries.inputs import Inputs, create_sink
from reelrank.sources.scratch import materialize, new_scratch_path
from reelrank.sources.tables import overwrite_table
from reelrank.streaming import dashboards


def monitor_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dashboard's traffic, fallback and latency metrics from the request stream."""
    return _run_panel_stream("overview", spark, sf_dir)


def stream_request_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream requests per second by endpoint and outcome over a five-minute sliding window."""
    return _run_panel_stream("request_rate", spark, sf_dir)


def stream_fallback_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the percentage of fallback responses, which rises as the model's user coverage drops."""
    return _run_panel_stream("fallback_ratio", spark, sf_dir)


def stream_score_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream cumulative histograms of served scores per five-minute window."""
    return _run_panel_stream("score_histogram", spark, sf_dir)


def _run_panel_stream(panel_name: str, spark: SparkSession, sf_dir: str) -> DataFrame:
    requests_df = Inputs(spark, sf_dir).stream("api_requests")
    return dashboards.start_panel_stream(
        panel_name, requests_df, create_sink(spark, panel_name)
    ).when_caught_up()


def stream_release_year_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the hourly distribution of served movies by release-year bucket."""
    inputs = Inputs(spark, sf_dir)
    sink = create_sink(spark, "release-year-mix")
    year_stream = dashboards.start_year_distribution_stream(
        inputs.stream("api_requests"), inputs.movies(), sink
    )
    return year_stream.when_caught_up()


def stream_request_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the request stream into a deduplicated, date-partitioned table and return it."""
    requests_df = Inputs(spark, sf_dir).stream("api_requests")
    ingested_df = dashboards.land_request_log(
        requests_df, create_sink(spark, "request-log")
    ).when_caught_up()
    detail_columns = [
        name for name in requests_df.columns if name not in ("request_id", "served")
    ]
    return ingested_df.select(
        "request_id", "request_date", *detail_columns, "item_count"
    )


def latency_p95(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p95 latency per endpoint and five-minute window from histogram buckets."""
    return monitoring.latency_p95(Inputs(spark, sf_dir).requests())


def prediction_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute predictions and returned movies per second over a five-minute sliding window."""
    return monitoring.prediction_throughput(Inputs(spark, sf_dir).requests())


def score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p50 and p95 of served scores from histogram buckets, as a drift signal."""
    return monitoring.score_quantiles(Inputs(spark, sf_dir).requests())


def score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly drift (PSI) of served scores against the stored first-day baseline."""
    return _compute_drift_since_first_day(
        drift.compute_hourly_score_histograms(Inputs(spark, sf_dir).requests())
    )


def release_year_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly drift (PSI) of served release years against the stored first-day baseline."""
    inputs = Inputs(spark, sf_dir)
    return _compute_drift_since_first_day(
        drift.compute_hourly_era_histograms(inputs.requests(), inputs.movies())
    )


def _compute_drift_since_first_day(hourly_df: DataFrame) -> DataFrame:
    hourly_df = materialize(hourly_df)
    baseline_df = overwrite_table(
        drift.compute_first_day_baseline(hourly_df),
        new_scratch_path(hourly_df.sparkSession, "baseline"),
    )
    return drift.compute_psi_drift(hourly_df, baseline_df)


def fallback_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hourly fallbacks by cause: list not served, not in model, no ratings or unknown user."""
    inputs = Inputs(spark, sf_dir)
    live_recs_df = inputs.table("stored_lists").filter(
        F.col("model_name") == LIVE_MODEL
    )
    covered_users_df = live_recs_df.select("user_id").union(
        inputs.saved_model().users.select("user_id")
    )
    requests_df = inputs.requests()
    registered_users_df = inputs.table("raw_users")
    return audits.count_fallback_causes(
        requests_df, covered_users_df, inputs.events(), registered_users_df
    )


def service_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute service counters and histograms from the full log, so restarts do not reset them."""
    inputs = Inputs(spark, sf_dir)
    return counters.compute_service_counters(inputs.requests(), inputs.movies())


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly and daily latency percentiles more precisely than fixed buckets allow."""
    return monitoring.compute_latency_percentiles(Inputs(spark, sf_dir).requests())


def approx_audience_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of served users, fallback users and served movies per period."""
    return monitoring.estimate_audience_reach(Inputs(spark, sf_dir).requests())
