"""Test rating error and ranking metrics against hand-computed results."""

from datetime import UTC, datetime
from math import sqrt

import pytest

from reelrank.operators import evaluation
from reelrank.operators.requests import RECOMMENDATION_ENDPOINT
from reelrank.sources import schemas
from reelrank.sources.tables import from_records
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def lists(spark):
    rows = [(1, 1, 10), (1, 2, 10), (1, 3, 11), (1, 4, 12), (2, 1, 10), (4, 1, 10)]
    return make_df(spark, "user_id bigint, item_rank int, movie_id bigint", rows)


@pytest.fixture
def liked(spark):
    return make_df(
        spark, "user_id bigint, movie_id bigint", [(1, 10), (1, 13), (2, 11), (3, 10)]
    )


def test_rating_errors_skip_null_predictions(spark):
    predictions = make_df(
        spark, "rating double, prediction double", [(4.0, 3.0), (2.0, 5.0), (1.0, None)]
    )

    assert_rows_equal(evaluation.rating_errors(predictions), [(2, 1, sqrt(5), 2.0)])


def test_precision_at_k_excludes_users_without_recommendations(lists, liked):
    assert_rows_equal(evaluation.precision_at_k(lists, liked), [(2, 1, 1 / 20)])


def test_ranking_metrics_count_users_without_recommendations_as_misses(lists, liked):
    precision, recall, f1 = 1 / 4, 1 / 2, 1 / 3

    means = (precision / 3, recall / 3, f1 / 3)
    assert_rows_equal(
        evaluation.compute_ranking_metrics(lists, liked), [(3, 2, *means)]
    )


def test_hit_rate_counts_likes_within_one_hour_after_request(spark):
    hits_by_delay = {-1: 0, 0: 0, 1: 1, 3_600: 1, 3_601: 0}
    times = [
        datetime(2025, 1, 1, hour, 30, tzinfo=UTC) for hour in range(len(hits_by_delay))
    ]
    response = {
        "endpoint": RECOMMENDATION_ENDPOINT,
        "outcome": "ok",
        "served": [{"movie_id": 1}],
    }
    request_log = [
        response | {"request_id": n, "user_id": n, "requested_at": t}
        for n, t in enumerate(times)
    ]
    likes = [
        (n, 1, 4.0, int(times[n].timestamp()) + delay)
        for n, delay in enumerate(hits_by_delay)
    ]

    hourly_hits = evaluation.compute_served_hit_rate(
        from_records(spark, request_log, schemas.REQUESTS),
        make_df(spark, schemas.RATINGS, likes),
    )
    assert [row.hits for row in hourly_hits.orderBy("hour_start").collect()] == list(
        hits_by_delay.values()
    )
