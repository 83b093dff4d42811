"""Alternating least squares (ALS) on 64-bit ids, with results independent of the block count.

Ratings are packed twice, into user blocks and movie blocks, and are not shuffled after that. In
each half-step, a block solves exactly for its ids and sends each updated vector once to every block
on the other side that needs it. The ratings of a hot id are salted across multiple blocks. These
blocks send partial normal equations instead, which are summed and solved in every half-step.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    from_blobs,
    parent_indices,
    find_runs,
    to_list_array,
)
from reelrank.functions.numbers import hash_bucket
from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.models.least_squares import (
    Objective,
    build_normal_equations,
    solve_batched,
    solve_normal_equations,
)
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import find_hot_groups
from reelrank.session import get_block_count, map_concurrently
from reelrank.sources.scratch import cached, materialize, release

PAIRS_PER_BLOCK = 500_000
HOT_KEY_THRESHOLD = 50_000
STEPS_PER_CHECKPOINT = 10

# Arrays stored in each block, with one entry per id, per pair, or per (id, destination block).
BLOCK_ARRAYS = {
    "ids": np.int64,
    "lengths": np.int64,
    "ratings": np.float64,
    "is_hot": np.bool_,
    "other_rows": np.int32,
    "weights": np.float64,
    "pulls": np.float64,
    "sent_rows": np.int32,
    "sent_to": np.int64,
}
BLOCK_SCHEMA = ", ".join(["block int", *(f"{name} binary" for name in BLOCK_ARRAYS)])

# A message is routed to a block on the other side or to one of these sentinel destinations.
TO_MODEL, TO_HOT_ID, TO_GRAM = -1, -2, -3
MESSAGE_SCHEMA = (
    "block int, hot_id bigint, ids binary, numbers binary, gram array<double>"
)
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "hot_id": pa.int64(),
        "ids": pa.binary(),
        "numbers": pa.binary(),
        "gram": pa.list_(pa.float64()),
    }
)


class RatingBlocks:
    """User-movie pairs packed into blocks once and reused across fits.

    ``pairs`` is a materialized table with one row per user and movie. For a prediction p, each row
    adds ``weight`` * p^2 - 2 * ``pull`` * p to the loss. ``ratings`` is the row's rating count.
    """

    def __init__(
        self,
        pairs: DataFrame,
        blocks: int | None = None,
        hot_pairs: int = HOT_KEY_THRESHOLD,
    ):
        self.spark = pairs.sparkSession
        self.count = blocks or get_block_count(pairs.count(), PAIRS_PER_BLOCK)
        hot_ids_by_side = map_concurrently(
            self.spark,
            lambda key: find_hot_groups(pairs, key, hot_pairs),
            USER_MOVIE_KEY,
        )
        self.has_hot_ids = {
            key: hot_ids is not None
            for key, hot_ids in zip(USER_MOVIE_KEY, hot_ids_by_side)
        }
        for key, other_key, hot_ids in zip(
            USER_MOVIE_KEY, USER_MOVIE_KEY[::-1], hot_ids_by_side
        ):
            with_counts = (
                pairs.withColumn("count", F.lit(1))
                if hot_ids is None
                else join_lookup(pairs, hot_ids, key)
            )
            n_salts = F.ceil(F.coalesce("count", F.lit(1)) / hot_pairs)
            block_id = (
                hash_bucket(key, self.count) + hash_bucket(other_key, n_salts)
            ) % self.count
            assigned_pairs = with_counts.withColumns(
                {f"{key}_block": block_id, f"{key}_hot": n_salts > 1}
            )
            pairs = assigned_pairs.drop("count")
        key_orders = [USER_MOVIE_KEY, USER_MOVIE_KEY[::-1]]
        packed = map_concurrently(
            self.spark, lambda keys: self._packed(pairs, *keys), key_orders
        )
        self.packed = dict(zip(USER_MOVIE_KEY, packed))

    def fit(self, objectives: list[Objective]) -> list[tuple[DataFrame, DataFrame]]:
        """Fit the objectives concurrently and return the user and movie vectors for each."""
        with ExitStack() as stack:
            blocks_by_key = {
                key: stack.enter_context(
                    cached(packed.repartitionById(self.count, "block"))
                )
                for key, packed in self.packed.items()
            }
            return map_concurrently(
                self.spark,
                lambda objective: self._alternate(blocks_by_key, objective),
                objectives,
            )

    def _packed(self, assigned_pairs: DataFrame, key: str, other_key: str) -> DataFrame:
        columns = f"{key}_block", key, f"{key}_hot", other_key, f"{other_key}_block"
        rows = assigned_pairs.select(*columns, "weight", "pull", "ratings").toDF(
            "block",
            "id",
            "is_hot",
            "other_id",
            "other_block",
            "weight",
            "pull",
            "ratings",
        )
        blocks = rows.repartitionById(self.count, "block").groupBy("block")
        return materialize(blocks.applyInArrow(_pack_block, BLOCK_SCHEMA))

    def _alternate(
        self, blocks_by_key: dict, objective: Objective
    ) -> tuple[DataFrame, DataFrame]:
        """Run ALS, materializing messages periodically and whenever multiple steps read them."""
        keys = ["user_id", *USER_MOVIE_KEY[::-1] * max(1, objective.iterations)]
        vectors = {}
        incoming, checkpoints, gram = None, [], None
        for steps_left, key in zip(reversed(range(len(keys))), keys):
            step = _HalfStep(objective, gram, is_final=steps_left < 2)
            messages = self._solved(blocks_by_key[key], incoming, step)
            needs_gram = objective.implicit and steps_left > 0
            if (
                self.has_hot_ids[key]
                or needs_gram
                or steps_left % STEPS_PER_CHECKPOINT == 1
            ):
                stale_checkpoints, checkpoints = checkpoints, [
                    messages := materialize(messages)
                ]
                if self.has_hot_ids[key]:
                    checkpoints.append(materialize(_solve_hot_ids(messages, step)))
                    messages = messages.union(checkpoints[-1])
                release(*stale_checkpoints)
            if needs_gram:
                gram = _sum_gram_matrices(messages, objective.width)
            if step.is_final:
                vectors[key] = materialize(
                    _to_vector_table(messages, key, objective.width)
                )
            incoming = messages.filter(F.col("block") >= 0).select(
                "block", "ids", "numbers"
            )
        release(*checkpoints)
        return vectors["user_id"], vectors["movie_id"]

    def _solved(
        self, blocks: DataFrame, incoming: DataFrame | None, step: _HalfStep
    ) -> DataFrame:
        def initialize(block: pa.Table) -> pa.Table:
            return step.solve_block(block, None)

        def solve(block: pa.Table, received: pa.Table) -> pa.Table:
            return step.solve_block(block, received)

        if incoming is None:
            return blocks.groupBy("block").applyInArrow(initialize, MESSAGE_SCHEMA)
        messages_by_block = incoming.repartitionById(self.count, "block").groupBy(
            "block"
        )
        return (
            blocks.groupBy("block")
            .cogroup(messages_by_block)
            .applyInArrow(solve, MESSAGE_SCHEMA)
        )


@dataclass(frozen=True)
class _HalfStep:
    """Executor-side logic for one ALS half-step. ``gram`` is the other side's Gram matrix."""

    objective: Objective
    gram: np.ndarray | None
    is_final: bool

    def solve_block(self, packed: pa.Table, received: pa.Table | None) -> pa.Table:
        block = {
            name: from_blobs(packed[name], dtype)[0]
            for name, dtype in BLOCK_ARRAYS.items()
        }
        ids, is_hot = block["ids"], block["is_hot"]
        regular_rows = np.flatnonzero(~is_hot)
        hot_rows = np.flatnonzero(is_hot)
        if received is None:
            vectors, hot_equations = self._start(ids, regular_rows, hot_rows)
        else:
            vectors, hot_equations = self._solve(
                block, received, regular_rows, hot_rows
            )

        is_regular_route = ~is_hot[block["sent_rows"]]
        routes = (
            regular_rows.searchsorted(block["sent_rows"][is_regular_route]),
            block["sent_to"][is_regular_route],
        )
        hot_messages = (
            {
                "block": TO_HOT_ID,
                "hot_id": ids[row],
                "ids": block["sent_to"][block["sent_rows"] == row].tobytes(),
                "numbers": equations.tobytes(),
            }
            for row, equations in zip(hot_rows, hot_equations)
        )
        return pa.Table.from_pylist(
            [*self._messages(ids[regular_rows], vectors, *routes), *hot_messages],
            MESSAGE_ARROW_SCHEMA,
        )

    def solve_hot_id(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        width = self.objective.width
        equations = 0
        dest_blocks = np.empty(0, np.int64)
        for batch in batches:
            partial_equations = from_blobs(batch["numbers"], np.float64)[0]
            equations += partial_equations.reshape(-1, width, width + 1).sum(axis=0)
            dest_blocks = np.union1d(dest_blocks, from_blobs(batch["ids"], np.int64)[0])
            ids = batch["hot_id"].to_numpy()[:1]
        vectors = solve_normal_equations(equations, self.gram)[None]
        messages = self._messages(ids, vectors, np.zeros_like(dest_blocks), dest_blocks)
        return pa.RecordBatch.from_pylist(list(messages), MESSAGE_ARROW_SCHEMA)

    def _start(
        self, ids: np.ndarray, regular_rows: np.ndarray, hot_rows: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return initial vectors for regular ids and equivalent normal equations for hot ids.

        The summed equations have the same solution regardless of how many blocks contribute.
        """
        vectors = self.objective.starting_vectors(ids)
        identity = np.eye(self.objective.width)
        return vectors[regular_rows], [
            np.column_stack([identity, vector]) for vector in vectors[hot_rows]
        ]

    def _solve(
        self,
        block: dict,
        received: pa.Table,
        regular_rows: np.ndarray,
        hot_rows: np.ndarray,
    ) -> tuple[np.ndarray, list]:
        """Return solved vectors for regular ids and partial normal equations for hot ids."""
        order = np.argsort(from_blobs(received["ids"], np.int64)[0])
        other_vectors = from_blobs(received["numbers"], np.float32)[0].reshape(
            len(order), -1
        )[order]
        loss_terms = block["other_rows"], block["weights"], block["pulls"]
        pairs = self.objective.observe(other_vectors, *loss_terms)
        lengths = block["lengths"]
        per_id_arrays = (
            np.cumsum(lengths) - lengths,
            lengths,
            self.objective.reg * block["ratings"],
        )
        vectors = solve_batched(
            pairs, *(values[regular_rows] for values in per_id_arrays), self.gram
        )
        return vectors, [
            build_normal_equations(pairs, *(values[row] for values in per_id_arrays))
            for row in hot_rows
        ]

    def _messages(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        source_rows: np.ndarray,
        dest_blocks: np.ndarray,
    ) -> Iterator[dict]:
        vectors = vectors.astype(np.float32)
        for start, length in zip(*find_runs(dest_blocks)):
            rows = source_rows[start : start + length]
            payload = {"ids": ids[rows].tobytes(), "numbers": vectors[rows].tobytes()}
            yield payload | {"block": dest_blocks[start]}
        if self.is_final:
            yield {
                "block": TO_MODEL,
                "ids": ids.tobytes(),
                "numbers": vectors.tobytes(),
            }
        if self.objective.implicit:
            yield {
                "block": TO_GRAM,
                "gram": (vectors.T.astype(float) @ vectors).ravel(),
            }


def _pack_block(pairs: pa.Table) -> pa.Table:
    pairs = pairs.sort_by([("id", "ascending"), ("other_id", "ascending")])
    columns = {name: pairs[name].to_numpy() for name in pairs.column_names}
    starts, lengths = find_runs(columns["id"])
    _, other_rows = np.unique(columns["other_id"], return_inverse=True)
    routes = np.unique(
        columns["other_block"].astype(np.int64) << 32 | parent_indices(lengths)
    )
    arrays = {
        "ids": columns["id"][starts],
        "lengths": lengths,
        "ratings": np.add.reduceat(columns["ratings"], starts),
        "is_hot": columns["is_hot"][starts],
        "other_rows": other_rows,
        "weights": columns["weight"],
        "pulls": columns["pull"],
        "sent_rows": routes & 0xFFFFFFFF,
        "sent_to": routes >> 32,
    }
    blobs = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in BLOCK_ARRAYS.items()
    }
    return pa.table({"block": pairs["block"][:1]} | blobs)


def _solve_hot_ids(messages: DataFrame, step: _HalfStep) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield step.solve_hot_id(batches)

    messages_by_id = messages.filter(F.col("block") == TO_HOT_ID).groupBy("hot_id")
    return messages_by_id.applyInArrow(solve, MESSAGE_SCHEMA)


def _sum_gram_matrices(messages: DataFrame, width: int) -> np.ndarray:
    entries = (
        messages.select(F.posexplode("gram"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
    )
    gram = np.zeros((width, width))
    sums = entries.toArrow()
    gram.flat[sums["pos"].to_numpy()] = sums["sum"].to_numpy()
    return gram


def _to_vector_table(messages: DataFrame, key: str, width: int) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_list_array(
                from_blobs(batch["numbers"], np.float32)[0].reshape(-1, width)
            )
            yield pa.record_batch(
                {key: from_blobs(batch["ids"], np.int64)[0], "vector": vectors}
            )

    model_messages = messages.filter(F.col("block") == TO_MODEL).select(
        "ids", "numbers"
    )
    return model_messages.mapInArrow(unpack, f"{key} bigint, vector array<float>")
