"""Tests comparing approximate monitoring metrics to their exact values."""

import numpy as np
import pytest

from reelrank.queries import monitoring
from reelrank.queries.inputs_sql import PREDICTIONS, REQUESTS, build_period_start_sql
from tests.support import collect_sorted_rows, run_sql

PERIODS = f"unnest(['hour', 'day']) AS grain, unnest([{build_period_start_sql(3600)}, {build_period_start_sql(86400)}]) AS start"


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param).folder


def index_by_period(table) -> dict:
    return {row[:2]: row[2:] for row in collect_sorted_rows(table)}


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    latencies_sql = (
        f"SELECT {PERIODS}, latency_s FROM ({REQUESTS}) WHERE isfinite(latency_s)"
    )
    query = f"SELECT grain, start, list(latency_s) FROM ({latencies_sql}) GROUP BY ALL"
    exact = index_by_period(run_sql(folder, query))
    estimated = index_by_period(monitoring.approx_latency_percentiles(spark, folder))

    assert estimated.keys() == exact.keys()
    for period, (count, *estimates, max_latency) in estimated.items():
        latencies = np.array(exact[period][0])
        assert (count, max_latency) == (len(latencies), latencies.max())
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (latencies < estimate).mean() <= quantile + 0.005
            assert (latencies <= estimate).mean() >= quantile - 0.005


def test_distinct_counts_are_within_two_percent(spark, folder):
    query = f"""
    SELECT grain, start, count(*), count(DISTINCT user_id),
        count(DISTINCT user_id) FILTER (fallback),
        list_unique(flatten(list([entry.movie_id FOR entry IN served])))
    FROM (SELECT {PERIODS}, * FROM ({PREDICTIONS})) GROUP BY grain, start
    """
    exact = index_by_period(run_sql(folder, query))
    estimated = index_by_period(monitoring.approx_audience_reach(spark, folder))

    assert estimated.keys() == exact.keys()
    for period, counts in estimated.items():
        assert counts[0] == exact[period][0]
        assert counts == pytest.approx(exact[period], rel=0.02)
