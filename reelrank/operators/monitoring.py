"""Traffic, latency and score metrics computed from the request log.

Each windowed metric is a single aggregation over deduplicated requests, so the same function
works in batch and streaming. All of them partially aggregate before the shuffle, so a traffic
spike in one window does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.histograms import (
    bound_labels,
    bucket_quantile,
    cumulative_counts,
    total_count,
)
from reelrank.functions.numbers import is_finite, is_number
from reelrank.functions.times import DAY_SECONDS, HOUR_SECONDS, period_start
from reelrank.operators.joins import join_lookup
from reelrank.operators.requests import (
    is_fallback,
    hour_start,
    is_prediction,
    item_count,
    deduplicate_requests,
    get_predictions,
)

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60

# Upper bounds of the histogram buckets, for latencies in seconds and for served scores.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1,
    2.5,
    5,
    7.5,
    10,
)
SCORE_BOUNDS = (0, 1, 2, 3, 4, 5, 10, 20, 50, 100)

# Served movies are bucketed by release decade within this range; the last bucket is open-ended.
FIRST_DECADE = 1980
LAST_DECADE = 2020

# Percentile rank error is at most 1/accuracy; distinct count error is about 0.6%.
PERCENTILE_ACCURACY = 10_000
SKETCH_LG_K = 15


def _tumbling_window() -> Column:
    return F.window("requested_at", f"{WINDOW_SECONDS} seconds")


def _sliding_window() -> Column:
    return F.window(
        "requested_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )


def _window_start() -> Column:
    return F.col("window.start").alias("window_start")


def _per_second(count_col: str) -> Column:
    return F.col(count_col) / WINDOW_SECONDS


def _fallback_pct() -> Column:
    return F.try_divide(F.col("fallbacks") * 100, "predictions").alias("fallback_pct")


def service_overview(log: DataFrame) -> DataFrame:
    """Compute the dashboard's traffic, fallback and latency metrics per five-minute window."""
    requests = deduplicate_requests(
        log,
        "outcome",
        "latency_s",
        is_prediction().alias("predicted"),
        (is_prediction() & is_fallback()).alias("fell_back"),
        F.when(is_prediction(), item_count()).otherwise(0).alias("items"),
    )
    count_exprs = {
        "requests": F.count("outcome"),
        "not_ready": F.count_if(F.col("outcome") == "not_ready"),
        "predictions": F.count_if("predicted"),
        "fallbacks": F.count_if("fell_back"),
        "items_returned": F.sum("items"),
    }
    window_metrics = requests.groupBy(_tumbling_window()).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        cumulative_counts("latency_s", LATENCY_BOUNDS).alias("latencies"),
    )
    return window_metrics.select(
        _window_start(),
        *count_exprs,
        _fallback_pct(),
        F.try_divide("items_returned", "predictions").alias("items_per_prediction"),
        bucket_quantile("latencies", LATENCY_BOUNDS, 0.95).alias("latency_p95_s"),
    )


def request_rate(log: DataFrame) -> DataFrame:
    """Compute requests per second by endpoint and outcome over a five-minute sliding window."""
    return (
        deduplicate_requests(log.filter(F.isnotnull("outcome")), "endpoint", "outcome")
        .groupBy(_sliding_window(), "endpoint", "outcome")
        .agg(F.count("*").alias("requests"))
        .select(
            _window_start(),
            "endpoint",
            "outcome",
            "requests",
            _per_second("requests").alias("requests_per_s"),
        )
    )


def latency_p95(log: DataFrame) -> DataFrame:
    """Estimate p95 latency per endpoint and five-minute window from fixed histogram buckets."""
    return (
        deduplicate_requests(
            log.filter(is_number("latency_s")), "endpoint", "latency_s"
        )
        .groupBy(_tumbling_window(), "endpoint")
        .agg(cumulative_counts("latency_s", LATENCY_BOUNDS).alias("latencies"))
        .select(
            _window_start(),
            "endpoint",
            total_count("latencies").alias("timed_requests"),
            bucket_quantile("latencies", LATENCY_BOUNDS, 0.95).alias("latency_p95_s"),
        )
    )


def prediction_throughput(log: DataFrame) -> DataFrame:
    """Compute prediction and item rates by fallback flag over a five-minute sliding window."""
    return (
        get_predictions(log, item_count().alias("items"))
        .groupBy(_sliding_window(), "fallback")
        .agg(F.count("*").alias("predictions"), F.sum("items").alias("items_returned"))
        .select(
            _window_start(),
            "fallback",
            "predictions",
            "items_returned",
            _per_second("predictions").alias("predictions_per_s"),
            _per_second("items_returned").alias("items_per_s"),
            (F.col("items_returned") / F.col("predictions")).alias(
                "items_per_prediction"
            ),
        )
    )


def fallback_ratio(log: DataFrame) -> DataFrame:
    """Compute the fallback percentage over a five-minute sliding window; null during an outage."""
    return (
        deduplicate_requests(
            log, F.when(is_prediction(), is_fallback()).alias("fell_back")
        )
        .groupBy(_sliding_window())
        .agg(
            F.count("fell_back").alias("predictions"),
            F.count_if("fell_back").alias("fallbacks"),
        )
        .select(_window_start(), "predictions", "fallbacks", _fallback_pct())
    )


def explode_served_scores(log: DataFrame) -> DataFrame:
    """Return one row per served movie with a numeric ``score``, plus its time and fallback flag."""
    predictions = get_predictions(log, F.col("served.score").alias("all_scores"))
    scores = predictions.select(
        "requested_at", "fallback", F.explode("all_scores").alias("score")
    )
    return scores.filter(is_number("score"))


def compute_score_histogram(log: DataFrame, period: Column) -> DataFrame:
    """Aggregate served scores into a ``scores`` histogram per period and fallback flag."""
    grouped = explode_served_scores(log).groupBy(period, "fallback")
    return grouped.agg(cumulative_counts("score", SCORE_BOUNDS).alias("scores"))


def score_histogram(log: DataFrame) -> DataFrame:
    """Return cumulative score counts per five-minute window, fallback flag and bucket bound."""
    labels = F.lit(bound_labels(SCORE_BOUNDS))
    buckets = F.inline(F.arrays_zip(labels, "scores")).alias(
        "upper_bound", "item_count"
    )
    return (
        compute_score_histogram(log, _tumbling_window())
        .select(_window_start(), "fallback", buckets)
        .withColumn("items_per_s", _per_second("item_count"))
    )


def score_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50 and p95 of served scores per five-minute window from fixed histogram buckets."""
    return compute_score_histogram(log, _tumbling_window()).select(
        _window_start(),
        "fallback",
        total_count("scores").alias("item_count"),
        bucket_quantile("scores", SCORE_BOUNDS, 0.5).alias("score_p50"),
        bucket_quantile("scores", SCORE_BOUNDS, 0.95).alias("score_p95"),
    )


def served_movies(log: DataFrame) -> DataFrame:
    """Return one row per movie in each prediction, with its hour and fallback flag."""
    predictions = get_predictions(log, F.col("served.movie_id").alias("movie_ids"))
    return predictions.select(
        hour_start(), "fallback", F.explode("movie_ids").alias("movie_id")
    )


def movie_exposure(served: DataFrame) -> DataFrame:
    """Count impressions per movie, hour and fallback flag from ``served_movies`` output."""
    return served.groupBy("hour_start", "fallback", "movie_id").agg(
        F.count("*").alias("item_count")
    )


def release_year_mix(exposure: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up ``movie_exposure`` output by release decade."""
    decade = F.least(F.floor(F.col("release_year") / 10) * 10, F.lit(LAST_DECADE))
    year_bucket = (
        F.when(F.isnull("release_year"), "unknown")
        .when(decade < FIRST_DECADE, f"pre_{FIRST_DECADE}")
        .otherwise(F.format_string("%ds", decade))
    )
    return (
        join_lookup(exposure, movies.select("movie_id", "release_year"), "movie_id")
        .groupBy("hour_start", "fallback", year_bucket.alias("year_bucket"))
        .agg(F.sum("item_count").alias("item_count"))
    )


def _explode_hour_and_day(timestamp_col: str) -> Column:
    """Return a generator expression that emits each row at both hourly and daily grain."""
    return F.stack(
        F.lit(2),
        F.lit("hour"),
        period_start(timestamp_col, HOUR_SECONDS),
        F.lit("day"),
        period_start(timestamp_col, DAY_SECONDS),
    ).alias("grain", "period_start")


def compute_latency_percentiles(log: DataFrame) -> DataFrame:
    """Estimate hourly and daily latency percentiles.

    Uses mergeable sketches, which are more precise than fixed histogram buckets.
    """
    percents = (50, 95, 99)
    estimates = F.percentile_approx(
        "latency_s", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return (
        deduplicate_requests(log.filter(is_finite("latency_s")), "latency_s")
        .select(_explode_hour_and_day("requested_at"), "latency_s")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("timed_requests"),
            *(estimates[index].alias(f"p{p}_s") for index, p in enumerate(percents)),
            F.max("latency_s").alias("max_s"),
        )
    )


def estimate_audience_reach(log: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per hour and day by merging hourly HLL sketches."""
    predictions = get_predictions(
        log, "user_id", F.col("served.movie_id").alias("movie_ids")
    )
    entries = predictions.select(
        "*", F.posexplode_outer("movie_ids").alias("entry", "movie_id")
    )
    is_first_entry = F.zeroifnull("entry") == 0
    sketch_inputs = {
        "served_users": F.when(is_first_entry, F.col("user_id")),
        "fallback_users": F.when(is_first_entry & F.col("fallback"), F.col("user_id")),
        "served_movies": F.col("movie_id"),
    }
    hourly_sketches = entries.groupBy(hour_start()).agg(
        F.count_if(is_first_entry).alias("predictions"),
        *(
            F.hll_sketch_agg(ids, SKETCH_LG_K).alias(name)
            for name, ids in sketch_inputs.items()
        ),
    )
    return (
        hourly_sketches.select(
            _explode_hour_and_day("hour_start"), "predictions", *sketch_inputs
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("predictions").alias("predictions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
