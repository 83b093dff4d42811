"""Tests of metrics and orderings against hand-computed results on small tables."""

import math
from datetime import UTC, datetime
from reelrank.operators import counters, drift, monitoring, selection, splits
from reelrank.operators.requests import RECOMMENDATION_ENDPOINT
from reelrank.sources import schemas
from reelrank.sources.tables import from_records
from tests.support import assert_rows_equal, make_df

MOVIES_SCHEMA = "movie_id bigint, release_year int"
# Both movies have two ratings, and their means differ only well past the ninth decimal place.
NEARLY_TIED_RATINGS = [
    (1, 1, 1.2, 1),
    (2, 1, 1.2, 1),
    (1, 2, 1.2, 1),
    (2, 2, 1.2 + 1e-12, 1),
]


def make_request_log(spark, *responses: tuple[int, float, list[tuple]]):
    """Build a request log from (day, latency, [(movie, score), ...]) tuples, duplicating each row."""
    records = [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 1, day, tzinfo=UTC),
            "endpoint": RECOMMENDATION_ENDPOINT,
            "outcome": "ok",
            "latency_s": latency,
            "served": served,
        }
        for request_id, (day, latency, served) in enumerate(responses)
    ]
    return from_records(spark, records * 2, schemas.REQUESTS)


def test_quantiles_are_interpolated_within_their_bucket(spark):
    log = make_request_log(
        spark, (1, 0.004, [(1, 0.5), (1, 3.5), (1, 3.9)]), (1, 0.3, [(1, 7.0)])
    )

    assert_rows_equal(
        monitoring.latency_p95(log).select("latency_p95_s"), [(0.25 + 0.9 * 0.25,)]
    )
    assert_rows_equal(
        monitoring.score_quantiles(log).select("score_p50", "score_p95"), [(3.5, 9.0)]
    )


def test_psi_drift_when_two_items_change_bucket(spark):
    log = make_request_log(spark, (1, 0.1, [(1, 0.5)] * 2), (2, 0.1, [(2, 4.5)] * 2))
    movies = make_df(spark, MOVIES_SCHEMA, [(1, 1975), (2, 1999)])

    for histograms, num_buckets in (
        (drift.compute_hourly_score_histograms(log), 11),
        (drift.compute_hourly_era_histograms(log, movies), 7),
    ):
        drift_df = drift.compute_psi_drift(
            histograms, drift.compute_first_day_baseline(histograms)
        )
        assert_rows_equal(
            drift_df.select("psi"), [(2 * 2 / (num_buckets + 2) * math.log(3),)]
        )


def test_counters_deduplicate_requests(spark):
    log = make_request_log(spark, (1, 0.25, [(1, 0.5), (2, 4.0)]), (2, 0.5, [(1, 1.0)]))
    samples = counters.compute_service_counters(
        log, make_df(spark, MOVIES_SCHEMA, [(1, 1975)])
    )

    assert_rows_equal(
        samples.filter("nvl(upper_bound, '1') = '1'").select("metric", "value"),
        [
            ("requests_total", 2.0),
            ("predictions_total", 2.0),
            ("items_returned_total", 3.0),
            ("release_year_total", 2.0),
            ("release_year_total", 1.0),
            ("latency_s_count", 2.0),
            ("latency_s_sum", 0.75),
            ("latency_s_bucket", 2.0),
            ("score_count", 3.0),
            ("score_sum", 5.5),
            ("score_bucket", 2.0),
        ],
    )


def test_shortlist_orders_by_rmse_or_by_f1_for_ranking_only_families(spark):
    trials = [
        ("svd", 0.9),
        ("svd", 0.7),
        ("svd", 1.0),
        ("svd", 0.8),
        ("als", 0.1),
        ("als", 0.2),
    ]
    records = [
        {
            "run_id": run_id,
            "parent_run_id": 99,
            "stage": "tuning_trial",
            "model_family": family,
        }
        | {"rmse": metric_value, "f1_at_10": metric_value}
        for run_id, (family, metric_value) in enumerate(trials)
    ]
    shortlist = selection.shortlist_trials(from_records(spark, records, schemas.RUNS))

    assert_rows_equal(
        shortlist.select("run_id", "trial_rank"), [(1, 1), (3, 2), (0, 3), (5, 1)]
    )


def test_movies_are_indexed_by_first_appearance_in_training(spark):
    rows = [
        (2**40, 1, 5, "train"),
        (7, 1, 9, "train"),
        (7, 2, 5, "train"),
        (7, 3, 1, "test"),
    ]
    split_df = make_df(
        spark, "user_id bigint, seq_no bigint, movie_id bigint, split_name string", rows
    )

    assert_rows_equal(
        splits.build_dense_index(split_df),
        [
            ("user", 7, 1),
            ("user", 2**40, 2),
            ("movie", 9, 1),
            ("movie", 5, 2),
            ("movie", 1, 0),
        ],
    )
