"""Distributed stochastic gradient descent over sharded ratings, in two grouped stages per epoch.

Ratings are partitioned by user into shards of bounded size, and long histories span several shards.
A model's weights are rows: one per user, one per movie, and a few for its network. In each epoch,

1. each shard is cogrouped with replicas of the rows its ratings reference and runs one SGD pass;
2. the replicas are shuffled to their *home* partition, a hash of the id, and merged.

The replicas exchanged between one shard and one home partition are packed into a single message
(``parcels``). With many shards, messages are tree-aggregated in shard groups (``team``), so that no
task holds all replicas of the network or of a hot movie. Messages are checkpointed every few epochs
to bound recomputation after executor loss. All fits of a hyperparameter search share these stages.

Nearly all rows belong to a user who appears in only one shard, and need no merging. If the other
rows are few enough, each shard therefore initializes its local rows (``own``) and caches them on
its executor across epochs. Only the ``shared`` rows are tree-aggregated, and their sums broadcast.

This is parallel SGD with periodic averaging (Zinkevich et al., 2010; McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    flatten,
    from_blobs,
    parent_indices,
    sum_by_row,
    to_blobs,
    to_list_array,
    with_columns,
)
from reelrank.functions.numbers import hash_bucket
from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.functions.workers import freeze_loaded_modules
from reelrank.session import get_block_count, map_concurrently, task_slots
from reelrank.settings import DEFAULT_SEED
from reelrank.sources.scratch import (
    broadcast,
    collect_and_cleanup,
    materialize,
    release,
    releasing_intermediates,
)

USER, MOVIE, NETWORK = 0, 1, 2
# Default number of shards (model replicas). More are used if shards would exceed SHARD_ROWS.
SHARDS, SHARD_ROWS = 8, 250_000
# A user's history is split across consecutive shards in segments of this many ratings.
SEGMENT_ROWS = 2_048
EPOCHS_PER_CHECKPOINT = 5
# Maximum number of replicas of a row that one task merges.
FAN_IN = 64
# Broadcast threshold for a fit's shared rows, as a number of elements.
SHARED_NUMBERS = 25_000_000

PACKED_SCHEMA = "shard int, user_rows binary, movie_rows binary, targets binary"
# ``ratings`` counts each row's ratings in the shard and ``all_ratings`` those in all shards. One
# message per shard holds the shard's loss ``history``, with an entry per epoch.
MESSAGE_SCHEMA = (
    "fit int, shard int, side int, home int, ids binary, ratings binary, all_ratings binary, "
    "weights binary, history array<struct<visited: bigint, squared_error: double>>"
)
SHARD_STATE_SCHEMA = f"{PACKED_SCHEMA}, own array<struct<{MESSAGE_SCHEMA}>>, shared array<struct<{MESSAGE_SCHEMA}>>"
MESSAGE_KEY = ["fit", "shard", "side", "home"]
SHARD_GROUP_KEY = ["fit", "team", "side", "home"]
WEIGHT_SCHEMA = "fit int, side int, id bigint, vector array<float>"
HISTORY_TYPE = pa.list_(
    pa.struct({"visited": pa.int64(), "squared_error": pa.float64()})
)


@dataclass
class Shard:
    """One task's ratings and its replica of the weights, which a learner updates in place.

    ``user_rows`` and ``movie_rows`` index into ``vectors`` for each rating, and ``targets`` holds
    the mean-centred ratings. ``network`` holds the weight rows that all ratings share.
    """

    user_rows: np.ndarray
    movie_rows: np.ndarray
    targets: np.ndarray
    vectors: np.ndarray
    network: np.ndarray

    def batches(
        self, size: int, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield shuffled (user rows, movie rows, targets) mini-batches of at most ``size``."""
        order = rng.permutation(len(self.targets))
        for batch in np.array_split(order, -(-len(order) // size)):
            yield self.user_rows[batch], self.movie_rows[batch], self.targets[batch]


class Learner(Protocol):
    """Interface for model-specific training logic.

    A weight row has ``width`` elements, of which the fitted model needs the first ``length``.
    """

    n_epochs: int
    length: int
    width: int
    network_rows: int

    def initial_spreads(self, side: int, ids: np.ndarray) -> np.ndarray:
        """Return the standard deviation of each initial weight in the given rows of one side."""

    def run_epoch(self, shard: Shard, epoch_no: int, rng: np.random.Generator) -> float:
        """Run one pass over the shard's ratings and return the sum of squared errors."""


@dataclass(frozen=True)
class Weights:
    """The result of one fit. ``epochs`` holds each epoch's training row count and mean loss."""

    table: DataFrame
    epochs: list[dict]

    def vectors(self, side: int, width: int) -> DataFrame:
        """Return the user or movie vectors, dropping any learner state beyond ``width``."""
        rows = self.table.filter(F.col("side") == side)
        vector = F.slice("vector", 1, width)
        return rows.select(
            F.col("id").alias(USER_MOVIE_KEY[side]), vector.alias("vector")
        )

    def network(self, width: int) -> list[float]:
        """Collect the network weights, whose size depends on the architecture, not the data."""
        rows = self.table.filter(F.col("side") == NETWORK).toArrow().sort_by("id")
        return flatten(pc.list_slice(rows["vector"], 0, width))[0].tolist()


class ShardedRatings:
    """Training rows, with the ``seq_no`` of a temporal split, sharded once and reused across fits."""

    def __init__(
        self,
        train: DataFrame,
        seed: int = DEFAULT_SEED,
        shards: int = SHARDS,
        fan_in: int = FAN_IN,
    ):
        self.seed, self.fan_in = seed, fan_in
        n_rows, n_movies, self.mean, self.variance = train.agg(
            F.count("*"),
            F.count_distinct("movie_id"),
            F.zeroifnull(F.avg("rating")),
            F.var_pop("rating"),
        ).first()
        self.count = max(shards, math.ceil(n_rows / SHARD_ROWS))
        # A user's home partition is their shard. Other rows use the fewest partitions that can hold
        # all their replicas.
        n_replicas = min(n_rows, min(self.count, fan_in) * n_movies)
        self.shared_homes = min(self.count, get_block_count(n_replicas, SHARD_ROWS))

        segment = F.floor((F.col("seq_no") - 1) / SEGMENT_ROWS)
        shard = (hash_bucket("user_id", self.count) + segment) % self.count
        multi_segment_users = train.filter(segment != 0).select("user_id").distinct()
        self.shared_rows = n_movies + multi_segment_users.count()
        self.ratings = train.select(
            shard.cast("int").alias("shard"),
            *USER_MOVIE_KEY,
            "seq_no",
            (F.col("rating") - self.mean).cast("float").alias("target"),
        )
        shards = self.ratings.repartitionById(self.count, "shard").groupBy("shard")
        self.packed = materialize(shards.applyInArrow(_pack_shard, PACKED_SCHEMA))

    def train(self, learners: Sequence[Learner]) -> list[Weights]:
        """Fit every learner for its number of epochs, from seeded initial weights."""
        if not all(map(self._can_stay_in_place, learners)):
            return self._train_by_parcels(learners)
        # Each running fit persists all its weights, so run only enough to saturate the executors.
        spark = self.packed.sparkSession
        max_concurrency = math.ceil(2 * task_slots(spark) / self.count)
        return map_concurrently(spark, self._train_in_place, learners, max_concurrency)

    def _can_stay_in_place(self, learner: Learner) -> bool:
        n_elements = (self.shared_rows + learner.network_rows) * learner.width
        return (
            self.shared_rows > 0
            and learner.n_epochs > 0
            and n_elements <= SHARED_NUMBERS
        )

    def _train_in_place(self, learner: Learner) -> Weights:
        """Train with one state row per shard, cached each epoch and checkpointed periodically."""
        spark = self.packed.sparkSession
        ratings = self.packed.withColumn("fit", F.lit(0))
        seed = self.seed

        def init_state(packed: pa.Table, parcels: pa.Table) -> pa.Table:
            return _init_shard_state(packed, parcels.drop("task"), learner, seed)

        with releasing_intermediates(), ExitStack() as cleanup:
            initial_messages = self._first_parcels([learner], shards_draw_users=True)
            shards = (
                self._grouped(ratings, [0], "shard")
                .cogroup(self._grouped(initial_messages, [0], "shard"))
                .applyInArrow(init_state, SHARD_STATE_SCHEMA)
            )
            merged = checkpoint = None
            for epoch_no in range(1, learner.n_epochs + 1):
                merged_bc = cleanup.enter_context(broadcast(spark, merged))
                previous, shards = shards, _after_epoch(
                    shards, learner, merged_bc, seed, epoch_no
                )
                if (
                    epoch_no % EPOCHS_PER_CHECKPOINT == 0
                    and epoch_no < learner.n_epochs
                ):
                    shards = materialize(shards)
                    cleanup.close()
                    release(checkpoint)
                    checkpoint = shards
                else:
                    cleanup.callback(shards.persist(StorageLevel.DISK_ONLY).unpersist)
                merged = collect_and_cleanup(
                    self._summed(shards.select(F.inline("shared")))
                )
                previous.unpersist()
            local_messages = shards.select(F.inline("own"))
            messages = local_messages.union(
                spark.createDataFrame(merged, MESSAGE_SCHEMA)
            )
            table = materialize(
                _to_weight_rows(messages, learner.length), outlive_scope=True
            )
            return _build_fit_results(table, local_messages, [0], learner.n_epochs)[0]

    def _summed(self, partials: DataFrame) -> DataFrame:
        """Tree-aggregate the shards' partial weights into one message per home partition."""
        n_senders = self.count
        while n_senders > 1:
            partials = self._teams(partials).applyInArrow(
                _sum_group_partials, MESSAGE_SCHEMA
            )
            n_senders = math.ceil(n_senders / self.fan_in)
        return partials

    def _train_by_parcels(self, learners: Sequence[Learner]) -> list[Weights]:
        results: dict[int, Weights] = {}
        checkpoint, epoch_no = None, 0
        while running := [fit for fit in range(len(learners)) if fit not in results]:
            stop = min(
                epoch_no + EPOCHS_PER_CHECKPOINT,
                *(learners[i].n_epochs for i in running),
            )
            with releasing_intermediates():
                messages = (
                    self._first_parcels(learners) if checkpoint is None else checkpoint
                )
                messages = messages.filter(F.col("fit").isin(running))
                while epoch_no < stop:
                    epoch_no += 1
                    messages = self._run_epoch(messages, learners, running, epoch_no)
                previous, checkpoint = checkpoint, materialize(
                    messages, outlive_scope=True
                )
            release(previous)
            if finished := [
                fit for fit in running if learners[fit].n_epochs <= epoch_no
            ]:
                results |= self._outcomes(checkpoint, finished, epoch_no)
        release(checkpoint)
        return [results[fit] for fit in range(len(learners))]

    def _first_parcels(
        self, learners: Sequence[Learner], shards_draw_users: bool = False
    ) -> DataFrame:
        """Find the rows that each shard references and initialize them in their home partitions.

        With ``shards_draw_users``, a user's row holds only its index within the home partition, and
        the shard samples the weights itself.
        """
        seed, fits = self.seed, list(range(len(learners)))

        def init_weights(parcels: pa.Table) -> pa.Table:
            learner = learners[parcels["fit"][0].as_py()]
            return _init_requested_weights(
                parcels.drop("task"), learner, seed, shards_draw_users
            )

        row_keys = F.expr(
            f"stack(3, {USER}, user_id, {MOVIE}, movie_id, {NETWORK}, 0L)"
        )
        network_rows = F.get(
            F.lit([learner.network_rows for learner in learners]), "fit"
        )
        network_ids = F.slice(F.sequence(F.lit(0), network_rows), 1, network_rows)
        ids = F.when(F.col("side") == NETWORK, network_ids).otherwise(F.array("id"))
        n_partitions = F.when(F.col("side") == USER, self.count).otherwise(
            self.shared_homes
        )
        requested_ids = (
            self.ratings.select("shard", row_keys.alias("side", "id"))
            .groupBy("shard", "side", "id")
            .count()
            .withColumn("fit", F.explode(F.lit(fits)))
            .withColumn("id", F.explode(ids))
            .withColumn("home", hash_bucket("id", n_partitions))
            .groupBy(MESSAGE_KEY)
            .agg(F.collect_list(F.struct("id", "count")).alias("uses"))
            .select(*MESSAGE_KEY, "uses.id", "uses.count")
        )
        requests = requested_ids.mapInArrow(_build_weight_requests, MESSAGE_SCHEMA)
        return self._answered_at_home(requests, self.count, fits, init_weights)

    def _run_epoch(
        self,
        parcels: DataFrame,
        learners: Sequence[Learner],
        fits: list[int],
        epoch_no: int,
    ) -> DataFrame:
        seed = self.seed

        def train(ratings: pa.Table, replicas: pa.Table) -> pa.Table:
            learner = learners[replicas["fit"][0].as_py()]
            rng = np.random.default_rng([seed, epoch_no, replicas["shard"][0].as_py()])
            return _train_shard(learner, ratings, replicas.drop("task"), epoch_no, rng)

        def merge(partials: pa.Table) -> pa.Table:
            return _merge_partial_weights(partials.drop("task"))

        ratings = self.packed.withColumn("fit", F.explode(F.lit(fits)))
        partials = (
            self._grouped(ratings, fits, "shard")
            .cogroup(self._grouped(parcels, fits, "shard"))
            .applyInArrow(train, MESSAGE_SCHEMA)
        )
        return self._answered_at_home(partials, self.count, fits, merge)

    def _answered_at_home(
        self,
        parcels: DataFrame,
        n_senders: int,
        fits: list[int],
        answer: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Tree-aggregate messages, apply ``answer`` per home partition and scatter the results."""
        if n_senders <= self.fan_in:
            return self._grouped(parcels, fits, "home", "side").applyInArrow(
                answer, MESSAGE_SCHEMA
            )
        groups = self._teams(materialize(parcels))
        sums = groups.applyInArrow(_sum_group_partials, MESSAGE_SCHEMA)
        responses = self._answered_at_home(
            sums, math.ceil(n_senders / self.fan_in), fits, answer
        )
        by_group = responses.withColumnRenamed("shard", "team").groupBy(SHARD_GROUP_KEY)
        return groups.cogroup(by_group).applyInArrow(_scatter_to_shards, MESSAGE_SCHEMA)

    def _outcomes(
        self, parcels: DataFrame, fits: list[int], epochs: int
    ) -> dict[int, Weights]:
        """Unpack the final messages of finished fits into weight tables and aggregate the losses."""
        parcels = parcels.filter(F.col("fit").isin(fits))
        replicas, n_senders = parcels, self.count
        while n_senders > self.fan_in:
            replicas = self._teams(replicas).applyInArrow(
                _deduplicate_group_weights, MESSAGE_SCHEMA
            )
            n_senders = math.ceil(n_senders / self.fan_in)
        by_home = self._grouped(replicas, fits, "home", "side")
        table = materialize(
            by_home.applyInArrow(_deduplicate_weight_rows, WEIGHT_SCHEMA)
        )
        return _build_fit_results(table, parcels, fits, epochs)

    def _grouped(
        self, rows: DataFrame, fits: list[int], place: str, *keys: str
    ) -> GroupedData:
        """Group rows with one task per fit and ``place`` (shard or home), regardless of size."""
        task_offsets = ", ".join(
            f"{fit}, {i * self.count}" for i, fit in enumerate(fits)
        )
        with_task = rows.selectExpr("*", f"map({task_offsets})[fit] + {place} AS task")
        return with_task.repartitionById(len(fits) * self.count, "task").groupBy(
            "task", *keys
        )

    def _teams(self, parcels: DataFrame) -> GroupedData:
        return parcels.selectExpr("*", f"int(shard div {self.fan_in}) AS team").groupBy(
            SHARD_GROUP_KEY
        )


def _build_fit_results(
    table: DataFrame, parcels: DataFrame, fits: list[int], epochs: int
) -> dict[int, Weights]:
    losses = (
        parcels.select("fit", F.posexplode("history").alias("index", "epoch"))
        .groupBy("fit", F.col("index") + 1)
        .agg(
            F.sum("epoch.visited"),
            F.sum("epoch.squared_error") / F.sum("epoch.visited"),
        )
    )
    metrics = {(fit, epoch_no): totals for fit, epoch_no, *totals in losses.collect()}

    def get_epoch_metrics(fit: int, epoch_no: int) -> dict:
        n_rows, loss = metrics.get((fit, epoch_no), (0, None))
        return {"epoch_no": epoch_no, "train_rows": n_rows, "train_loss": loss}

    epoch_range = range(1, epochs + 1)
    return {
        fit: Weights(
            table.filter(F.col("fit") == fit),
            [get_epoch_metrics(fit, i) for i in epoch_range],
        )
        for fit in fits
    }


def _init_shard_state(
    ratings: pa.Table, parcels: pa.Table, learner: Learner, seed: int
) -> pa.Table:
    """Build a shard's initial state row, with all its shard-local users in one message."""
    is_user = pc.field("side") == USER
    users = parcels.filter(is_user)
    ids, indices, lengths = _unpack_messages(users)
    by_home = (
        np.split(values, np.cumsum(lengths))
        for values in (ids, indices[:, 0].astype(int))
    )
    init_args = zip(users["home"].to_pylist(), *by_home)
    weights = np.vstack(
        [_sample_initial_weights(learner, seed, USER, *args) for args in init_args]
    )
    counts = {
        name: from_blobs(users[name], np.float64)[0]
        for name in ("ratings", "all_ratings")
    }
    columns = {"ids": ids, "weights": weights} | counts
    is_local = counts["ratings"] == counts["all_ratings"]
    n_shared = np.bincount(parent_indices(lengths)[~is_local], minlength=len(lengths))
    local_cols = {
        name: [values[is_local].tobytes()] for name, values in columns.items()
    }
    shared_cols = {
        name: to_blobs(values[~is_local], n_shared) for name, values in columns.items()
    }
    shared = [
        with_columns(users, **shared_cols).filter(n_shared > 0),
        parcels.filter(~is_user),
    ]
    return _build_shard_state_row(
        ratings, with_columns(users.slice(0, 1), **local_cols), _concat_messages(shared)
    )


def _after_epoch(
    shards: DataFrame, learner: Learner, merged_bc: Broadcast, seed: int, epoch_no: int
) -> DataFrame:
    """Run one epoch and return shard states with updated local rows and partial shared weights."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_loaded_modules()
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            local, shared = (
                pa.Table.from_struct_array(row[name].flatten())
                for name in ("own", "shared")
            )
            if merged_bc.value is not None:
                shared = _apply_merged_weights(shared, merged_bc.value)
            ratings = pa.Table.from_batches([row])
            rng = np.random.default_rng([seed, epoch_no, row["shard"][0].as_py()])
            partials = _train_shard(
                learner, ratings, _concat_messages([local, shared]), epoch_no, rng
            )
            yield from _build_shard_state_row(
                ratings, partials.slice(0, 1), partials.slice(1)
            ).to_batches()

    return shards.mapInArrow(train, SHARD_STATE_SCHEMA)


def _apply_merged_weights(parcels: pa.Table, merged: pa.Table) -> pa.Table:
    """Replace the weights in each message with the merged weights, looked up by side and id."""
    updated = []
    for side in np.unique(parcels["side"]):
        target, source = (
            rows.filter(pc.equal(rows["side"], side)) for rows in (parcels, merged)
        )
        (ids, lengths), (source_ids, weights, _) = from_blobs(
            target["ids"], np.int64
        ), _unpack_messages(source)
        order = np.argsort(source_ids)
        matched = weights[order[source_ids[order].searchsorted(ids)]]
        updated.append(with_columns(target, weights=to_blobs(matched, lengths)))
    return _concat_messages(updated)


def _build_shard_state_row(
    ratings: pa.Table, own: pa.Table, shared: pa.Table
) -> pa.Table:
    def as_list(parcels: pa.Table) -> pa.ListArray:
        structs = parcels.to_struct_array().combine_chunks()
        return pa.ListArray.from_arrays([0, len(structs)], structs)

    packed = ratings.select(["shard", "user_rows", "movie_rows", "targets"])
    return with_columns(packed, own=as_list(own), shared=as_list(shared))


def _concat_messages(parcels: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(parcels, promote_options="default")


def _to_weight_rows(parcels: DataFrame, length: int) -> DataFrame:
    """Explode messages into weight rows truncated to ``length``. Assumes no duplicate rows."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, weights, lengths = _unpack_messages(batch)
            keys = batch.select(["fit", "side"]).take(parent_indices(lengths))
            rows = with_columns(keys, id=ids, vector=to_list_array(weights[:, :length]))
            yield from rows.to_batches()

    non_empty = parcels.filter(F.length("ids") > 0).select(
        "fit", "side", "ids", "weights"
    )
    return non_empty.mapInArrow(unpack, WEIGHT_SCHEMA)


def _pack_shard(ratings: pa.Table) -> pa.Table:
    """Pack a shard into one row, encoding each id as its index among the shard's sorted ids."""
    ratings = ratings.sort_by([("user_id", "ascending"), ("seq_no", "ascending")])
    users, movies = (
        np.unique(ratings[key], return_inverse=True)[1] for key in USER_MOVIE_KEY
    )
    return with_columns(
        ratings.select(["shard"]).slice(0, 1),
        user_rows=[users.astype(np.int32).tobytes()],
        movie_rows=[movies.astype(np.int32).tobytes()],
        targets=[np.asarray(ratings["target"]).tobytes()],
    )


def _build_weight_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build request messages with the ids a shard needs and their rating counts, but no weights."""
    for batch in batches:
        (ids, lengths), (counts, _) = flatten(batch["id"]), flatten(batch["count"])
        rating_counts = to_blobs(counts.astype(np.float64), lengths)
        yield from with_columns(
            batch.select(MESSAGE_KEY),
            ids=to_blobs(ids, lengths),
            ratings=rating_counts,
            all_ratings=rating_counts,
            weights=pa.repeat(b"", len(lengths)),
            history=pa.nulls(len(lengths), HISTORY_TYPE),
        ).to_batches()


def _init_requested_weights(
    requests: pa.Table, learner: Learner, seed: int, shards_draw_users: bool
) -> pa.Table:
    """Fill one home partition's requests with initial weights and total rating counts.

    All shards that request the same row receive identical values.
    """
    ids, lengths = from_blobs(requests["ids"], np.int64)
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    totals = np.bincount(inverse, from_blobs(requests["ratings"], np.float64)[0])
    side = requests["side"][0].as_py()
    home = requests["home"][0].as_py()
    indices = np.arange(len(unique_ids))
    if shards_draw_users and side == USER:
        weights = indices[:, None].astype(np.float32)
    else:
        weights = _sample_initial_weights(
            learner, seed, side, home, unique_ids, indices
        )
    return with_columns(
        requests,
        all_ratings=to_blobs(totals[inverse], lengths),
        weights=to_blobs(weights[inverse], lengths),
    )


def _sample_initial_weights(
    learner: Learner,
    seed: int,
    side: int,
    home: int,
    ids: np.ndarray,
    indices: np.ndarray,
) -> np.ndarray:
    """Sample initial weights for the rows at ``indices`` among a home partition's sorted ids."""
    rng = np.random.default_rng([seed, 0, side, home])
    noise = rng.standard_normal((indices.max() + 1, learner.width))[indices]
    stddevs = learner.initial_spreads(side, ids)
    return np.multiply(
        noise, stddevs, out=np.zeros(noise.shape, np.float32), where=stddevs != 0
    )


def _train_shard(
    learner: Learner,
    ratings: pa.Table,
    parcels: pa.Table,
    epoch_no: int,
    rng: np.random.Generator,
) -> pa.Table:
    """Train one shard for an epoch and return its partial weights.

    Each replica is scaled by the shard's share of the row's ratings, so summing the partials over
    all shards gives the weighted average.
    """
    ids, weights, lengths = _unpack_messages(parcels)
    sides = np.repeat(parcels["side"], lengths)
    order = np.lexsort((ids, sides))
    vectors = weights[order]
    movie_offset, network_offset = sides[order].searchsorted([MOVIE, NETWORK])
    shard = Shard(
        user_rows=from_blobs(ratings["user_rows"], np.int32)[0],
        movie_rows=from_blobs(ratings["movie_rows"], np.int32)[0] + movie_offset,
        targets=from_blobs(ratings["targets"], np.float32)[0],
        vectors=vectors[:network_offset],
        network=vectors[network_offset:],
    )
    squared_error = learner.run_epoch(shard, epoch_no, rng)
    epoch_metrics = {"visited": len(shard.targets), "squared_error": squared_error}

    shard_counts = from_blobs(parcels["ratings"], np.float64)[0][order, None]
    total_counts = from_blobs(parcels["all_ratings"], np.float64)[0][order, None]
    weights[order] = (shard_counts / total_counts).astype(np.float32) * vectors
    history = [
        *parcels["history"].combine_chunks().flatten().to_pylist(),
        epoch_metrics,
    ]
    return with_columns(
        parcels,
        weights=to_blobs(weights, lengths),
        history=pa.array([history] + [None] * (len(lengths) - 1), HISTORY_TYPE),
    )


def _merge_partial_weights(parcels: pa.Table) -> pa.Table:
    """Replace each partial with the sum of all partials for its id, added in shard order."""
    parcels = parcels.sort_by("shard")
    ids, partials, lengths = _unpack_messages(parcels)
    unique_ids, sums, _ = sum_by_row(ids, partials)
    return with_columns(
        parcels, weights=to_blobs(sums[unique_ids.searchsorted(ids)], lengths)
    )


def _sum_group_partials(team: pa.Table) -> pa.Table:
    """Sum a shard group's partial weights by id, in shard order, into one message."""
    team = team.sort_by("shard")
    ids, partials, _ = _unpack_messages(team)
    return _build_group_message(team, ids, sum_by_row(ids, partials)[1])


def _deduplicate_group_weights(team: pa.Table) -> pa.Table:
    """Deduplicate a shard group's identical replicas by id into one message."""
    ids, replicas, _ = _unpack_messages(team)
    return _build_group_message(
        team, ids, replicas[np.unique(ids, return_index=True)[1]]
    )


def _build_group_message(
    team: pa.Table, ids: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Build a shard group's message, sorted by id, with the group id as its shard id."""
    unique_ids, first_idx, inverse = np.unique(
        ids, return_index=True, return_inverse=True
    )
    return with_columns(
        team.select(SHARD_GROUP_KEY).slice(0, 1).rename_columns(MESSAGE_KEY),
        ids=[unique_ids.tobytes()],
        ratings=[
            np.bincount(inverse, from_blobs(team["ratings"], np.float64)[0]).tobytes()
        ],
        all_ratings=[
            from_blobs(team["all_ratings"], np.float64)[0][first_idx].tobytes()
        ],
        weights=[weights.tobytes()],
        history=pa.nulls(1, HISTORY_TYPE),
    )


def _scatter_to_shards(team: pa.Table, answer: pa.Table) -> pa.Table:
    """Fill each shard's message with its rows from the shard group's response."""
    (ids, lengths), (unique_ids, weights, _) = from_blobs(
        team["ids"], np.int64
    ), _unpack_messages(answer)
    rows = unique_ids.searchsorted(ids)
    return with_columns(
        team.drop("team"),
        all_ratings=to_blobs(
            from_blobs(answer["all_ratings"], np.float64)[0][rows], lengths
        ),
        weights=to_blobs(weights[rows], lengths),
    )


def _deduplicate_weight_rows(parcels: pa.Table) -> pa.Table:
    ids, weights, _ = _unpack_messages(parcels)
    unique_ids, first_idx = np.unique(ids, return_index=True)
    keys = parcels.select(["fit", "side"]).take(np.zeros(len(unique_ids), int))
    return with_columns(keys, id=unique_ids, vector=to_list_array(weights[first_idx]))


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids and weights of all rows in the messages, and each message's row count."""
    ids, lengths = from_blobs(parcels["ids"], np.int64)
    return (
        ids,
        from_blobs(parcels["weights"], np.float32)[0].reshape(len(ids), -1),
        lengths,
    )
