"""Tests for streaming queries under out-of-order input, restarts and micro-batch replay."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from reelrank.operators import splits
from reelrank.operators.requests import RELOAD_ENDPOINT, validate_requests
from reelrank.queries import (
    evaluation_sql,
    inputs_sql,
    monitoring_sql,
    recommenders_sql,
    serving,
    serving_sql,
)
from reelrank.sources import schemas
from reelrank.sources.tables import from_records
from reelrank.streaming import dashboards, evaluation, ratings
from reelrank.streaming.runner import Sink, read_stream
from tests.support import assert_rows_equal, assert_tables_equal, run_sql


@pytest.fixture
def rough_ride(spark, tmp_path):
    """Return a runner that streams rows in random order and forces a micro-batch replay.

    It processes two thirds of the rows, deletes the last checkpoint commit, and restarts the
    query with the remaining rows.
    """

    def run(df, start_query):
        input_dir = tmp_path / "arrivals"
        sink = Sink(str(tmp_path / "table"))
        table = df.toArrow()
        chunks = np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
        input_dir.mkdir()

        def process_chunks(*chunk_ids: int):
            for chunk_id in chunk_ids:
                pq.write_table(
                    table.take(chunks[chunk_id]), input_dir / f"{chunk_id}.parquet"
                )
            stream = read_stream(spark, str(input_dir), df.schema, bytes_per_batch=1)
            return start_query(stream, sink).when_caught_up()

        process_chunks(0, 1)
        for filename in ("1", ".1.crc"):
            Path(sink.path, "_checkpoint", "commits", filename).unlink()
        return process_chunks(2)

    return run


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends (minute, endpoint) requests to a log and streams the log."""

    def append(*requests: tuple[int, str]):
        records = [
            {
                "request_id": minute,
                "requested_at": datetime.fromtimestamp(60 * minute, UTC),
                "endpoint": endpoint,
                "user_id": 1,
                "outcome": "ok",
            }
            for minute, endpoint in requests
        ]
        log = from_records(spark, records, schemas.REQUESTS).coalesce(1)
        log.write.mode("append").parquet(str(tmp_path / "log"))
        return read_stream(spark, str(tmp_path / "log"), schemas.REQUESTS)

    return append


@pytest.mark.parametrize("panel", dashboards.PANELS)
def test_panel_stream_matches_batch_metrics(odd, rough_ride, panel):
    result_df = rough_ride(
        odd.requests(),
        lambda log, sink: dashboards.start_panel_stream(panel, log, sink),
    )

    assert_tables_equal(result_df, dashboards.PANELS[panel].figures(odd.requests()))


def test_year_distribution_counts_each_served_movie_exactly_once(odd, rough_ride):
    result_df = rough_ride(
        odd.requests(),
        lambda log, sink: dashboards.start_year_distribution_stream(
            log, odd.movies(), sink
        ),
    )

    assert_tables_equal(
        result_df, run_sql(odd.folder, monitoring_sql.RELEASE_YEAR_DISTRIBUTION)
    )


def test_request_log_is_deduplicated_and_partitioned_by_request_date(
    odd, rough_ride, tmp_path
):
    result_df = rough_ride(odd.requests(), dashboards.land_request_log)

    assert_tables_equal(
        result_df.select(odd.requests().columns), odd.requests().distinct()
    )
    partitions = {path.name for path in (tmp_path / "table").glob("request_date=*")}
    assert partitions == {"request_date=2025-12-19", "request_date=2025-12-20"}


def test_latest_ratings_stream_matches_batch_cleaning(odd, rough_ride):
    result_df = rough_ride(odd.events(), ratings.keep_latest_ratings)

    assert_tables_equal(result_df, run_sql(odd.folder, inputs_sql.CURRENT_RATINGS))


def test_popularity_excludes_superseded_and_deleted_ratings(odd, rough_ride):
    result_df = rough_ride(odd.events(), ratings.keep_popularity)

    assert_tables_equal(
        result_df, run_sql(odd.folder, recommenders_sql.CURRENT_POPULARITY)
    )


def test_daily_errors_count_each_test_row_exactly_once(odd, rough_ride):
    test_df = splits.filter_splits(odd.temporal_split(), splits.TEST).select(
        odd.events().columns
    )
    result_df = rough_ride(
        test_df,
        lambda events, sink: evaluation.start_daily_errors_stream(
            events, odd.saved_model(), sink
        ),
    )

    assert_tables_equal(
        result_df, run_sql(odd.folder, evaluation_sql.DAILY_TEST_ERRORS)
    )


def test_burst_of_duplicate_requests_is_written_once(send, tmp_path):
    query = dashboards.land_request_log(
        send(*[(1, "/ready")] * 25_000), Sink(str(tmp_path / "out"))
    )

    assert query.when_caught_up().count() == 1


def test_watermark_drops_late_rows(send, tmp_path):
    for minutes in ([600], [601, 590, 10]):
        log = send(*((minute, "/ready") for minute in minutes))
        watermarked_df = dashboards.with_watermark(log, "1 hour")
        sink = Sink(str(tmp_path / "table"))
        result_df = dashboards.start_panel_stream(
            "overview", watermarked_df, sink
        ).when_caught_up()

    counts_df = result_df.selectExpr(
        "unix_seconds(window_start) / 60 AS minute", "requests"
    )
    assert_rows_equal(counts_df, [(590.0, 1), (600.0, 2)])


ACTIVE_VERSIONS_SQL = f"""
WITH loads AS (
    SELECT requested_at FROM api_requests WHERE endpoint = '{RELOAD_ENDPOINT}'
    UNION SELECT min(requested_at) FROM api_requests
), whole AS (SELECT run_id FROM run_user_factors INTERSECT SELECT run_id FROM run_movie_factors)
SELECT request_id, CASE WHEN run_id IN (FROM whole) THEN version_no END AS champion_version,
    coalesce(run_id NOT IN (FROM whole), false) AS failed
FROM ({serving_sql.VALIDATED_REQUESTS}) JOIN ({inputs_sql.REQUESTS}) asked USING (request_id)
ASOF JOIN loads ON asked.requested_at >= loads.requested_at
LEFT JOIN champion_moves ON moved_at <= loads.requested_at
WHERE accepted
QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY moved_at DESC, move_id DESC)
"""


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_replay_uses_model_version_loaded_at_request_time(spark, request, tables):
    folder = request.getfixturevalue(tables).folder
    responses = serving.stream_champion_reload(spark, folder)

    failed = responses.champion_error.isNotNull().alias("failed")
    versions_df = responses.select("request_id", "champion_version", failed)
    assert_tables_equal(versions_df, run_sql(folder, ACTIVE_VERSIONS_SQL))
    assert responses.filter(
        "list_source = 'champion' AND champion_version IS NULL"
    ).isEmpty()
