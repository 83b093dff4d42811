"""Lifetime service counters and histograms, rebuilt from the request log.

A server's in-memory metrics reset on every restart. Metrics derived from the log cover all
replicas and the full history, in the format a metrics store expects: name, labels and value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.histograms import bound_labels, cumulative_counts, total_count
from reelrank.functions.numbers import is_number
from reelrank.operators import monitoring
from reelrank.operators.joins import union_all
from reelrank.operators.requests import (
    item_count,
    deduplicate_requests,
    get_predictions,
)

LABELS = ("endpoint", "outcome", "fallback", "year_bucket", "upper_bound")


def compute_service_counters(request_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per ``metric`` and label combination; labels that do not apply are null."""
    outcomes = deduplicate_requests(
        request_log.filter(F.isnotnull("outcome")), "endpoint", "outcome"
    )
    latencies = deduplicate_requests(
        request_log.filter(is_number("latency_s")), "endpoint", "latency_s"
    )
    exposure = monitoring.movie_exposure(monitoring.served_movies(request_log))
    samples = [
        _aggregate_counters(
            outcomes, ["endpoint", "outcome"], requests_total=F.count("*")
        ),
        _aggregate_counters(
            get_predictions(request_log, item_count().alias("items")),
            ["fallback"],
            predictions_total=F.count("*"),
            items_returned_total=F.sum("items"),
        ),
        _aggregate_counters(
            monitoring.release_year_mix(exposure, movies),
            ["fallback", "year_bucket"],
            release_year_total=F.sum("item_count"),
        ),
        _aggregate_histogram(
            latencies, "endpoint", "latency_s", monitoring.LATENCY_BOUNDS
        ),
        _aggregate_histogram(
            monitoring.explode_served_scores(request_log),
            "fallback",
            "score",
            monitoring.SCORE_BOUNDS,
        ),
    ]
    return union_all(samples, fill_missing=True).select("metric", *LABELS, "value")


def _aggregate_counters(
    df: DataFrame, label_cols: list[str], **counters: Column
) -> DataFrame:
    agg_exprs = (expr.cast("double").alias(name) for name, expr in counters.items())
    return (
        df.groupBy(label_cols)
        .agg(*agg_exprs)
        .unpivot(label_cols, list(counters), "metric", "value")
    )


def _aggregate_histogram(
    df: DataFrame, label_col: str, value_col: str, bounds: Sequence[float]
) -> DataFrame:
    """Compute the cumulative bucket counts, total count and sum of ``value_col`` per label."""

    def build_sample(
        suffix: str, value: Column, upper_bound: str | None = None
    ) -> Column:
        return F.struct(
            F.lit(f"{value_col}_{suffix}").alias("metric"),
            F.lit(upper_bound).cast("string").alias("upper_bound"),
            value.cast("double").alias("value"),
        )

    summary = df.groupBy(label_col).agg(
        cumulative_counts(value_col, bounds).alias("counts"),
        F.sum(value_col).alias("sum"),
    )
    samples = [
        build_sample("count", total_count("counts")),
        build_sample("sum", F.col("sum")),
    ]
    samples += [
        build_sample("bucket", F.get("counts", i), b)
        for i, b in enumerate(bound_labels(bounds))
    ]
    return summary.select(label_col, F.inline(F.array(*samples)))
