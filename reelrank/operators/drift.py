"""Distribution drift of served recommendations relative to a baseline day.

Drift is computed from hourly histograms with columns ``hour_start``, ``fallback`` and
``histogram``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.histograms import population_stability_index, total_count
from reelrank.functions.times import DAY_SECONDS, period_start
from reelrank.operators import monitoring
from reelrank.operators.joins import join_lookup
from reelrank.operators.requests import hour_start

# Inclusive upper bound on release year per era. The first bucket is for movies without a year.
NO_YEAR = -1
ERA_BOUNDS = (NO_YEAR, *range(monitoring.FIRST_DECADE - 1, monitoring.LAST_DECADE, 10))


def compute_hourly_score_histograms(request_log: DataFrame) -> DataFrame:
    """Compute hourly histograms of the served scores."""
    return monitoring.compute_score_histogram(
        request_log, hour_start()
    ).withColumnRenamed("scores", "histogram")


def compute_hourly_era_histograms(
    request_log: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute hourly histograms of the served movies by release era."""
    exposure = monitoring.movie_exposure(monitoring.served_movies(request_log))
    year = F.coalesce("release_year", F.lit(NO_YEAR))
    bucket_counts = [
        F.sum(F.when(year <= bound, F.col("item_count")).otherwise(0))
        for bound in ERA_BOUNDS
    ]
    return (
        join_lookup(exposure, movies.select("movie_id", "release_year"), "movie_id")
        .groupBy("hour_start", "fallback")
        .agg(F.array(*bucket_counts, F.sum("item_count")).alias("histogram"))
    )


def compute_first_day_baseline(histograms: DataFrame) -> DataFrame:
    """Sum the earliest day's hourly histograms into a ``baseline`` for each fallback value."""
    with_day = histograms.withColumn(
        "day_start", period_start("hour_start", DAY_SECONDS)
    )
    return (
        with_day.filter(F.col("day_start") == with_day.agg(F.min("day_start")).scalar())
        .select(
            "day_start", "fallback", F.posexplode("histogram").alias("bucket", "count")
        )
        .groupBy("day_start", "fallback", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("day_start", "fallback")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "count")))["count"].alias(
                "baseline"
            )
        )
    )


def compute_psi_drift(histograms: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) for each hour after the baseline day."""
    baseline_day = baseline.agg(F.min("day_start")).scalar()
    after_baseline = histograms.filter(
        period_start("hour_start", DAY_SECONDS) > baseline_day
    )
    zero_histogram = F.array_repeat(F.lit(0), F.size("histogram"))
    return (
        join_lookup(after_baseline, baseline, "fallback")
        .withColumn("baseline", F.coalesce("baseline", zero_histogram))
        .select(
            "hour_start",
            "fallback",
            total_count("histogram").alias("item_count"),
            total_count("baseline").alias("baseline_count"),
            population_stability_index("histogram", "baseline").alias("psi"),
        )
    )
