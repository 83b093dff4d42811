"""Helpers for reading the request log, which may contain duplicate requests.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.times import HOUR_SECONDS, period_start
from reelrank.settings import Serving

RECOMMENDATION_ENDPOINT = "/recommendations/{user_id}"
RELOAD_ENDPOINT = "/admin/reload-model"


def deduplicate_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests, keeping the request id, timestamp and the given columns.

    Columns are pruned first, so the served lists are shuffled only when the caller needs them.
    Streaming state holds just the id and timestamp, which lets a watermark evict it if one is set.
    """
    projected = log.select("request_id", "requested_at", *columns)
    if not log.isStreaming:
        return projected.distinct()
    return projected.dropDuplicates(["request_id", "requested_at"])


def is_prediction() -> Column:
    """Return whether a log row is a successful recommendation request; never null."""
    return (F.col("endpoint") == RECOMMENDATION_ENDPOINT) & F.col("outcome").eqNullSafe(
        "ok"
    )


def is_fallback() -> Column:
    """Return whether the popularity fallback was served. A null flag counts as personalised."""
    return F.coalesce("fallback", F.lit(False))


def item_count() -> Column:
    """Return the number of movies in a response."""
    return F.zeroifnull(F.array_size("served"))


def hour_start() -> Column:
    """Return the request timestamp truncated to the UTC hour."""
    return period_start("requested_at", HOUR_SECONDS).alias("hour_start")


def get_predictions(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated successful recommendation requests with ``fallback`` and ``columns``."""
    return deduplicate_requests(
        log.filter(is_prediction()), is_fallback().alias("fallback"), *columns
    )


def with_validation_result(
    requests: DataFrame, limits: Serving = Serving()
) -> DataFrame:
    """Apply the default ``k`` and add the accepted flag and reject reason, never clamping ``k``."""
    k = F.coalesce("k", F.lit(limits.default_k))
    reason = (
        F.when(F.isnull("user_id"), "missing_user")
        .when(k < 1, "k_too_small")
        .when(k > limits.max_k, "k_too_large")
    )
    validation_cols = {
        "effective_k": k,
        "accepted": reason.isNull(),
        "reject_reason": reason,
    }
    return requests.withColumns(validation_cols).drop("k")


def validate_requests(log: DataFrame, limits: Serving = Serving()) -> DataFrame:
    """Deduplicate recommendation requests and mark each as accepted or rejected."""
    requests = deduplicate_requests(
        log.filter(F.col("endpoint") == RECOMMENDATION_ENDPOINT), "user_id", "k"
    )
    return with_validation_result(requests, limits).drop("requested_at")
