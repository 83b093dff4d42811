"""DuckDB reference SQL for the expected results of the monitoring queries."""

from reelrank.queries.inputs_sql import (
    CLEAN_MOVIES,
    IS_PREDICTION,
    PREDICTIONS,
    REQUESTS,
    USER_VECTORS,
    build_period_start_sql,
)

_LATENCY_BOUNDS = (
    "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]"
)
_SCORE_BOUNDS = "[0, 1, 2, 3, 4, 5, 10, 20, 50, 100]"

_TUMBLING_WINDOW = f"{build_period_start_sql(300)} AS window_start"
_SLIDING_WINDOW = (
    f"{build_period_start_sql(60)} - to_minutes(unnest(range(5))) AS window_start"
)


def _histogram_quantile_sql(values_col: str, bounds: str, quantile: float) -> str:
    """Build SQL that estimates a quantile of a list column by interpolating within histogram buckets."""
    edges = f"list_prepend(0, {bounds})::DOUBLE[]"
    target_rank = f"{quantile} * len({values_col})"
    cum_count = f"len([v FOR v IN {values_col} IF v <= ({edges})[i + 1]])"
    prev_cum_count = f"len([v FOR v IN {values_col} IF i > 1 AND v <= ({edges})[i]])"
    return f"""
    CASE WHEN len({values_col}) > 0 THEN coalesce([
        ({edges})[i]
            + (({edges})[i + 1] - ({edges})[i]) * ({target_rank} - {prev_cum_count}) / ({cum_count} - {prev_cum_count})
        FOR i IN generate_series(1, len({bounds})) IF {cum_count} >= {target_rank}
    ][1], {bounds}[-1]) END
    """


SERVICE_OVERVIEW = f"""
SELECT * EXCLUDE latencies, 100 * fallbacks / nullif(predictions, 0) AS fallback_pct,
    items_returned / nullif(predictions, 0) AS items_per_prediction,
    {_histogram_quantile_sql("latencies", _LATENCY_BOUNDS, 0.95)} AS latency_p95_s
FROM (
    SELECT {_TUMBLING_WINDOW}, count(outcome) AS requests,
        count(*) FILTER (outcome = 'not_ready') AS not_ready,
        count(*) FILTER ({IS_PREDICTION}) AS predictions,
        count(*) FILTER ({IS_PREDICTION} AND fallback) AS fallbacks,
        coalesce(sum(len(served)) FILTER ({IS_PREDICTION}), 0)::BIGINT AS items_returned,
        list(latency_s) FILTER (NOT isnan(latency_s)) AS latencies
    FROM ({REQUESTS}) GROUP BY ALL
)
"""

INGESTED_REQUESTS = f"""
SELECT request_id, {build_period_start_sql(86400)}::DATE AS request_date,
    make_timestamp(epoch_us(requested_at)) AS requested_at,
    endpoint, user_id, k, outcome, fallback, latency_s, coalesce(len(served), 0)::INT AS item_count
FROM ({REQUESTS})
"""

REQUEST_RATE = f"""
SELECT window_start, endpoint, outcome, count(*) AS requests, count(*) / 300 AS requests_per_s
FROM (SELECT *, {_SLIDING_WINDOW} FROM ({REQUESTS})) WHERE outcome IS NOT NULL GROUP BY ALL
"""

LATENCY_P95 = f"""
SELECT window_start, endpoint, len(latencies) AS timed_requests,
    {_histogram_quantile_sql("latencies", _LATENCY_BOUNDS, 0.95)} AS latency_p95_s
FROM (
    SELECT {_TUMBLING_WINDOW}, endpoint, list(latency_s) AS latencies
    FROM ({REQUESTS}) WHERE NOT isnan(latency_s) GROUP BY ALL
)
"""

PREDICTION_THROUGHPUT = f"""
SELECT window_start, fallback, count(*) AS predictions,
    coalesce(sum(len(served)), 0)::BIGINT AS items_returned,
    predictions / 300 AS predictions_per_s, items_returned / 300 AS items_per_s,
    items_returned / predictions AS items_per_prediction
FROM (SELECT *, {_SLIDING_WINDOW} FROM ({PREDICTIONS})) GROUP BY window_start, fallback
"""

FALLBACK_RATIO = f"""
SELECT window_start, count(*) FILTER ({IS_PREDICTION}) AS predictions,
    count(*) FILTER ({IS_PREDICTION} AND fallback) AS fallbacks,
    100 * fallbacks / nullif(predictions, 0) AS fallback_pct
FROM (SELECT *, {_SLIDING_WINDOW} FROM ({REQUESTS})) GROUP BY window_start
"""

_SERVED_ITEMS = f"SELECT requested_at, fallback, unnest(served, recursive := true) FROM ({PREDICTIONS})"


def _scores_by_period_sql(period_expr: str) -> str:
    return f"""
    SELECT {period_expr}, fallback, list(score) AS scores
    FROM ({_SERVED_ITEMS}) WHERE NOT isnan(score) GROUP BY ALL
    """


SCORE_HISTOGRAM = f"""
SELECT window_start, fallback, upper_bound,
    len([v FOR v IN scores IF v <= upper_bound::DOUBLE]) AS item_count,
    item_count / 300 AS items_per_s
FROM (
    SELECT *, unnest(list_append({_SCORE_BOUNDS}::TEXT[], '+Inf')) AS upper_bound
    FROM ({_scores_by_period_sql(_TUMBLING_WINDOW)})
)
"""

SCORE_QUANTILES = f"""
SELECT window_start, fallback, len(scores) AS item_count,
    {_histogram_quantile_sql("scores", _SCORE_BOUNDS, 0.5)} AS score_p50,
    {_histogram_quantile_sql("scores", _SCORE_BOUNDS, 0.95)} AS score_p95
FROM ({_scores_by_period_sql(_TUMBLING_WINDOW)})
"""

RELEASE_YEAR_DISTRIBUTION = f"""
SELECT {build_period_start_sql(3600)} AS hour_start, fallback,
    CASE WHEN release_year IS NULL THEN 'unknown' WHEN release_year < 1980 THEN 'pre_1980'
        ELSE least(release_year // 10, 202) || '0s' END AS year_bucket,
    count(*) AS item_count
FROM ({_SERVED_ITEMS}) LEFT JOIN ({CLEAN_MOVIES}) USING (movie_id) GROUP BY ALL
"""


def _psi_sql(bucketed_sql: str, num_buckets: int) -> str:
    """Build SQL for the hourly population stability index of rows with a zero-based ``bucket``."""
    return f"""
    WITH entries AS (
        SELECT {build_period_start_sql(3600)} AS hour_start, fallback, bucket,
            hour_start::DATE = min(hour_start::DATE) OVER () AS in_baseline
        FROM ({bucketed_sql})
    ), hours AS (
        SELECT hour_start, fallback, list(bucket) AS seen
        FROM entries WHERE NOT in_baseline GROUP BY ALL
    ), baseline AS (
        SELECT fallback, list(bucket) AS usual FROM entries WHERE in_baseline GROUP BY ALL
    ), shares AS (
        SELECT hour_start, fallback, len(seen) AS item_count,
            coalesce(len(usual), 0) AS baseline_count,
            (len([b FOR b IN seen IF b = bucket]) + 1) / (item_count + {num_buckets}) AS p,
            (coalesce(len([b FOR b IN usual IF b = bucket]), 0) + 1)
                / (baseline_count + {num_buckets}) AS q
        FROM (
            SELECT *, unnest(range({num_buckets})) AS bucket
            FROM hours LEFT JOIN baseline USING (fallback)
        )
    )
    SELECT hour_start, fallback, item_count, baseline_count, sum((p - q) * ln(p / q)) AS psi
    FROM shares GROUP BY ALL
    """


_SCORE_BUCKETS = f"""
SELECT *, len([b FOR b IN {_SCORE_BOUNDS} IF b < score]) AS bucket
FROM ({_SERVED_ITEMS}) WHERE NOT isnan(score)
"""
SCORE_DRIFT = _psi_sql(_SCORE_BUCKETS, 11)

_RELEASE_YEAR_BUCKETS = f"""
SELECT *, if(release_year IS NULL, 0, least(greatest(release_year // 10 - 196, 1), 6)) AS bucket
FROM ({_SERVED_ITEMS}) LEFT JOIN ({CLEAN_MOVIES}) USING (movie_id)
"""
RELEASE_YEAR_DRIFT = _psi_sql(_RELEASE_YEAR_BUCKETS, 7)


def _histogram_samples_sql(
    source_sql: str, label_col: str, value_col: str, bounds: str
) -> str:
    upper_bounds = [*bounds.strip("[]").split(", "), "+Inf"]
    return f"""
    SELECT unnest(['{value_col}_count', '{value_col}_sum']) AS metric, {label_col},
        unnest([count(*), sum({value_col})]) AS value
    FROM ({source_sql}) WHERE NOT isnan({value_col}) GROUP BY {label_col}
    UNION ALL BY NAME
    SELECT '{value_col}_bucket' AS metric, {label_col}, upper_bound,
        count(*) FILTER ({value_col} <= upper_bound::DOUBLE) AS value
    FROM (SELECT *, unnest({upper_bounds}) AS upper_bound FROM ({source_sql}) WHERE NOT isnan({value_col}))
    GROUP BY ALL
    """


SERVICE_COUNTERS = f"""
SELECT metric, endpoint, outcome, fallback, year_bucket, upper_bound, value::DOUBLE AS value FROM (
    SELECT 'requests_total' AS metric, endpoint, outcome, count(*) AS value
    FROM ({REQUESTS}) WHERE outcome IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT unnest(['predictions_total', 'items_returned_total']) AS metric, fallback,
        unnest([count(*), coalesce(sum(len(served)), 0)]) AS value
    FROM ({PREDICTIONS}) GROUP BY fallback
    UNION ALL BY NAME
    SELECT 'release_year_total' AS metric, fallback, year_bucket, sum(item_count) AS value
    FROM ({RELEASE_YEAR_DISTRIBUTION}) GROUP BY ALL
    UNION ALL BY NAME {_histogram_samples_sql(REQUESTS, "endpoint", "latency_s", _LATENCY_BOUNDS)}
    UNION ALL BY NAME {_histogram_samples_sql(_SERVED_ITEMS, "fallback", "score", _SCORE_BOUNDS)}
)
"""

FALLBACK_CAUSES = f"""
SELECT hour_start, cause, count(*) AS fallbacks, count(DISTINCT user_id) AS affected_users,
    100 * count(*) / any_value(answers) AS fallback_pct
FROM (
    SELECT {build_period_start_sql(3600)} AS hour_start, user_id, fallback,
        count(*) OVER (PARTITION BY hour_start) AS answers,
        CASE WHEN user_id IN (SELECT user_id FROM stored_lists WHERE model_name = 'live')
                OR user_id IN (SELECT user_id FROM ({USER_VECTORS})) THEN 'list_not_served'
            WHEN EXISTS (
                SELECT 1 FROM raw_ratings r
                WHERE r.user_id = p.user_id AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
                    AND rated_at > 0 AND rated_at::HUGEINT * 1000000 < epoch_us(requested_at)
            ) THEN 'not_in_model'
            WHEN user_id IN (SELECT user_id FROM raw_users) THEN 'no_ratings'
            ELSE 'unknown_user' END AS cause
    FROM ({PREDICTIONS}) p
) WHERE fallback GROUP BY hour_start, cause
"""
