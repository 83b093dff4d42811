"""Exactly-once responses to a request stream, with hot reloading of the champion model."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.loading import load_model
from reelrank.operators import requests
from reelrank.operators.joins import union_all
from reelrank.operators.requests import RECOMMENDATION_ENDPOINT, RELOAD_ENDPOINT
from reelrank.plans.serve import Service
from reelrank.plans.tracking import Tracker
from reelrank.settings import Settings
from reelrank.sources import filesystem
from reelrank.sources.tables import read_or_empty
from reelrank.streaming.runner import LiveTable, Sink

RESPONSE_SCHEMA = (
    "request_id bigint, user_id bigint, effective_k int, list_source string, fallback boolean, "
    "recommendations array<struct<movie_id: bigint, title: string, genres: string, score: double, "
    "item_rank: int, release_year: int>>, champion_error string"
)
VERSIONED_RESPONSE_SCHEMA = (
    f"{RESPONSE_SCHEMA}, requested_at timestamp, champion_version bigint"
)
INITIAL_BATCH_ID = -1
MIN_EPOCH_MICROS = -(2**63) + 1


class ChampionChange(NamedTuple):
    """A change of champion version, effective from ``since`` (epoch microseconds)."""

    since: int
    version_no: int | None = None
    run_id: int | None = None


def start_response_stream(log: DataFrame, service: Service, sink: Sink) -> LiveTable:
    """Append one response for each valid request, using a service that is never reloaded.

    Invalid requests are written to the table at ``rejected_path`` with their rejection reason.
    """

    def respond(validated_df: DataFrame, batch_id: int) -> DataFrame:
        return service.respond(_route_rejected_requests(validated_df, sink, batch_id))

    return _start_append_stream(
        requests.validate_requests(log, service.settings.serving),
        respond,
        sink,
        RESPONSE_SCHEMA,
    )


def answer_stream_with_reloads(
    log: DataFrame,
    settings: Settings,
    sink: Sink,
    history: Sequence[ChampionChange] | None = None,
) -> LiveTable:
    """Serve requests from the champion model, resolving it again on each reload request.

    A promotion has no effect until the next reload. Each request is served by the model loaded as
    of its event time, however late it arrives. The response has either that ``champion_version`` or
    a ``champion_error``. Reloads query the model registry, unless a past log is replayed with the
    alias's ``history``, whose first entry is the initial champion.
    """
    deployments = _DeploymentHistory(
        log.sparkSession, settings, f"{sink.path}/_champions", history
    )

    def respond(batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_reload = F.col("endpoint") == RELOAD_ENDPOINT
        loads = deployments.after_batch(batch_id, batch_df.filter(is_reload))
        validated_df = requests.with_validation_result(
            batch_df.filter(~is_reload), settings.serving
        )
        return deployments.respond(
            loads, _route_rejected_requests(validated_df, sink, batch_id)
        )

    filtered_df = log.filter(
        F.col("endpoint").isin(RECOMMENDATION_ENDPOINT, RELOAD_ENDPOINT)
    )
    deduplicated_df = requests.deduplicate_requests(
        filtered_df, "endpoint", "user_id", "k"
    )
    return _start_append_stream(
        deduplicated_df, respond, sink, VERSIONED_RESPONSE_SCHEMA
    )


def rejected_path(sink: Sink) -> str:
    return f"{sink.path}_rejected"


def _route_rejected_requests(
    validated_df: DataFrame, sink: Sink, batch_id: int
) -> DataFrame:
    _write_batch(validated_df.filter(~F.col("accepted")), rejected_path(sink), batch_id)
    return validated_df.filter("accepted").drop("accepted", "reject_reason", "endpoint")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the batch's own partition, so that replaying the batch is idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _start_append_stream(
    stream_df: DataFrame,
    respond: Callable[[DataFrame, int], DataFrame],
    sink: Sink,
    schema: str,
) -> LiveTable:
    def write_responses(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch(respond(batch_df, batch_id), sink.path, batch_id)

    def read_responses() -> DataFrame:
        return read_or_empty(stream_df.sparkSession, sink.path, schema).drop("batch")

    return LiveTable(sink.for_each_batch(stream_df, write_responses), read_responses)


def _as_of_index(timestamps: list[int]) -> Column:
    """Return the index of the last of the sorted ``timestamps`` at or before the request time."""
    boundaries = F.lit(timestamps[1:]).cast("array<bigint>")
    return F.size(
        F.filter(boundaries, lambda since: since <= F.unix_micros("requested_at"))
    )


class _ModelLoad(NamedTuple):
    """The champion resolved by a reload at ``since``. Each batch reloads even the same version."""

    since: int
    batch_id: int
    version_no: int | None
    run_id: int | None


class _DeploymentHistory:
    """All model loads so far, persisted per batch so that replays and restarts are deterministic."""

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        state_dir: str,
        history: Sequence[ChampionChange] | None,
    ):
        self.spark = spark
        self.settings = settings
        self.folder = state_dir
        self.history = history
        self.services: dict[tuple, Service] = {}
        if not self._stored(INITIAL_BATCH_ID):
            _, *champion = self._moves()[0]
            self._store(
                INITIAL_BATCH_ID,
                [_ModelLoad(MIN_EPOCH_MICROS, INITIAL_BATCH_ID, *champion)],
            )

    def after_batch(self, batch_id: int, reloads_df: DataFrame) -> list[_ModelLoad]:
        """Return all loads in time order. A batch adds only its first reload per champion change."""
        if not self._stored(batch_id):
            changes = self._moves()
            by_change = reloads_df.groupBy(
                _as_of_index([change.since for change in changes])
            )
            first_reloads = by_change.agg(
                F.min(F.unix_micros("requested_at"))
            ).collect()
            new_loads = [
                _ModelLoad(timestamp, batch_id, *changes[index][1:])
                for index, timestamp in first_reloads
            ]
            self._store(batch_id, sorted(self._stored(batch_id - 1) + new_loads))
        return self._stored(batch_id)

    def respond(self, loads: list[_ModelLoad], requests_df: DataFrame) -> DataFrame:
        """Call each service the batch needs once, and close unused services except the latest."""
        assigned_df = requests_df.withColumn(
            "load", _as_of_index([load.since for load in loads])
        )
        used_indexes = {
            row.load for row in assigned_df.select("load").distinct().collect()
        }
        indexes_by_service = defaultdict(list)
        for index in used_indexes | {len(loads) - 1}:
            indexes_by_service[loads[index].batch_id, loads[index].run_id].append(index)
        for key in self.services.keys() - indexes_by_service:
            self.services.pop(key).close()
        for key in indexes_by_service.keys() - self.services:
            self.services[key] = self._open(run_id=key[1])

        responses_df = union_all(
            self.services[key].respond(assigned_df.filter(F.col("load").isin(indexes)))
            for key, indexes in indexes_by_service.items()
        )
        versions = F.lit([load.version_no for load in loads]).cast("array<bigint>")
        version = F.when(F.isnull("champion_error"), F.get(versions, "load"))
        return responses_df.withColumn("champion_version", version).drop("load")

    def _moves(self) -> Sequence[ChampionChange]:
        if self.history:
            return self.history
        champion = Tracker(self.spark, self.settings).champion()
        return [
            (
                ChampionChange(MIN_EPOCH_MICROS, champion.version_no, champion.run_id)
                if champion
                else ChampionChange(MIN_EPOCH_MICROS)
            )
        ]

    def _open(self, run_id: int | None) -> Service:
        if run_id is None:
            return Service.open(self.spark, self.settings)
        model_path = self.settings.paths.run_model(run_id)
        return Service.open(
            self.spark, self.settings, lambda: load_model(self.spark, model_path)
        )

    def _stored(self, batch_id: int) -> list[_ModelLoad]:
        state = filesystem.read_json(self.spark, f"{self.folder}/{batch_id}.json")
        return [_ModelLoad(*load) for load in state["loads"]] if state else []

    def _store(self, batch_id: int, loads: list[_ModelLoad]) -> None:
        filesystem.write_json(
            self.spark, f"{self.folder}/{batch_id}.json", {"loads": loads}
        )
