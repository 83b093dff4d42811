"""Streaming jobs that update the service's dashboards from the request log.

By default there is no watermark: late rows are always counted and duplicates are always dropped, so
the state store retains every request id. ``with_watermark`` trades that guarantee for bounded state.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.times import utc_date
from reelrank.operators import monitoring, requests
from reelrank.operators.changes import apply_deltas
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.tables import read_or_empty
from reelrank.streaming.runner import LiveTable, Sink, batch_label


class Panel(NamedTuple):
    """A dashboard panel's metrics function and the key columns of its rows within a window."""

    figures: Callable[[DataFrame], DataFrame]
    labels: tuple[str, ...] = ()


PANELS = {
    "overview": Panel(monitoring.service_overview),
    "request_rate": Panel(monitoring.request_rate, ("endpoint", "outcome")),
    "latency_p95": Panel(monitoring.latency_p95, ("endpoint",)),
    "throughput": Panel(monitoring.prediction_throughput, ("fallback",)),
    "fallback_ratio": Panel(monitoring.fallback_ratio),
    "score_histogram": Panel(monitoring.score_histogram, ("fallback", "upper_bound")),
    "score_quantiles": Panel(monitoring.score_quantiles, ("fallback",)),
}
YEAR_DISTRIBUTION_KEYS = ["hour_start", "fallback", "year_bucket"]
YEAR_DISTRIBUTION_SCHEMA = (
    "hour_start timestamp, fallback boolean, year_bucket string, item_count bigint"
)


def with_watermark(log: DataFrame, delay: str | None) -> DataFrame:
    """Add a watermark if ``delay`` is set, e.g. "3 days", to drop late rows and evict old state."""
    return log.withWatermark("requested_at", delay) if delay else log


def start_panel_stream(panel_name: str, log: DataFrame, sink: Sink) -> LiveTable:
    """Start the stream for one of the ``PANELS``. Late rows update their event-time window."""
    compute_metrics, label_columns = PANELS[panel_name]
    return sink.upsert(compute_metrics(log), ["window_start", *label_columns])


def start_year_distribution_stream(
    log: DataFrame, movies_df: DataFrame, sink: Sink
) -> LiveTable:
    """Count served movies by hour and release-year bucket, aggregating by movie before the join."""
    table = KeyedTable(
        log.sparkSession, sink.path, YEAR_DISTRIBUTION_SCHEMA, YEAR_DISTRIBUTION_KEYS
    )

    def upsert_batch(exposure_df: DataFrame, batch_id: int) -> None:
        deltas_df = monitoring.release_year_mix(exposure_df, movies_df)
        table.upsert(
            apply_deltas(table.read(), deltas_df, YEAR_DISTRIBUTION_KEYS),
            batch_label(batch_id),
        )
        table.compact_if_due()

    query = sink.for_each_batch(
        monitoring.served_movies(log), upsert_batch, monitoring.movie_exposure
    )
    return LiveTable(query, table.read)


def land_request_log(log: DataFrame, sink: Sink) -> LiveTable:
    """Deduplicate requests and append them to a table partitioned by UTC date."""
    payload_columns = [
        name for name in log.columns if name not in ("request_id", "requested_at")
    ]
    deduplicated_df = requests.deduplicate_requests(log, *payload_columns).withColumns(
        {
            "item_count": requests.item_count(),
            "request_date": utc_date(F.unix_seconds("requested_at")),
        }
    )
    writer = deduplicated_df.writeStream.format("parquet").partitionBy("request_date")
    return LiveTable(
        sink.start(writer.option("path", sink.path)),
        lambda: read_or_empty(log.sparkSession, sink.path, deduplicated_df.schema),
    )
