"""Alternating least squares (ALS) that does not store or ship user factors between iterations.

This suits any number of users, provided that a count shows the catalogue to be small. Ratings are
packed into user blocks once. In each iteration, the movie vectors are broadcast and every task
solves the users in its blocks, then pre-aggregates their ratings into one set of moments (normal
equation terms) per popular movie. Only those moments and the few ratings of long-tail movies are
shuffled to the reducers, keyed by ``home``, that solve the movies. Shuffle volume per iteration
therefore stops growing once the moments are smaller than the ratings they summarize.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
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
from reelrank.functions.workers import freeze_loaded_modules
from reelrank.models.alternating import PAIRS_PER_BLOCK, HOT_KEY_THRESHOLD, RatingBlocks
from reelrank.models.least_squares import (
    MIN_PENALTY,
    Objective,
    solve_batched,
    solve_normal_equations,
)
from reelrank.operators.ordering import find_hot_groups
from reelrank.session import get_block_count, map_concurrently, task_slots
from reelrank.sources.scratch import broadcast, cached, collect_and_cleanup, materialize

MAX_MOVIES = 100_000
# Size limits, in array elements, for one task's moments and for one reducer's total input.
TASK_NUMBERS, HOME_NUMBERS = 16_000_000, 4_000_000
# Pairs added to the moments per batch, sized so that their user vectors fit in the CPU cache.
PAIR_BATCH_SIZE = 512

# Dtypes of a block's per-user and per-pair arrays.
BLOCK_ARRAYS = {
    "ids": np.int64,
    "lengths": np.int64,
    "ratings": np.float64,
    "movie_rows": np.int32,
    "weights": np.float64,
    "pulls": np.float64,
}
BLOCK_SCHEMA = ", ".join(["block int", *(f"{name} binary" for name in BLOCK_ARRAYS)])

MOMENTS, RATINGS, RATERS, GRAM = 0, 1, 2, 3
# A block sends each user vector at most once per reducer. ``rater`` indexes into those vectors.
RATING_DTYPE = np.dtype(
    [("row", "<i4"), ("rater", "<i4"), ("weight", "<f8"), ("pull", "<f8")]
)
MESSAGE_SCHEMA = "home int, kind int, sender int, numbers binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"home": "int32", "kind": "int32", "sender": "int32", "numbers": "binary"}
)

Batches = Iterator[pa.RecordBatch]


def pack_pairs(
    pairs: DataFrame, blocks: int | None = None, hot_pairs: int = HOT_KEY_THRESHOLD
) -> UserBlocks | RatingBlocks:
    """Pack pairs into blocks for ALS.

    Use ``UserBlocks`` if the catalogue and any single user's history fit in one task. Otherwise use
    ``RatingBlocks``, which partitions both users and movies.
    """
    aggregations = F.count("*").alias("pairs"), F.sum("ratings").alias("ratings")
    movies = (
        pairs.groupBy("movie_id").agg(*aggregations).limit(MAX_MOVIES + 1).toArrow()
    )
    if 0 < movies.num_rows <= MAX_MOVIES:
        if (
            movies.num_rows <= hot_pairs
            or find_hot_groups(pairs, "user_id", hot_pairs) is None
        ):
            return UserBlocks(pairs, movies, blocks)
    return RatingBlocks(pairs, blocks, hot_pairs)


class UserBlocks:
    """Alternative to ``RatingBlocks`` that partitions by user only.

    ``movies`` holds the ``pairs`` and ``ratings`` counts for each movie.
    """

    def __init__(self, pairs: DataFrame, movies: pa.Table, blocks: int | None = None):
        self.spark = pairs.sparkSession
        self.movies = movies.sort_by(
            [("pairs", "descending"), ("movie_id", "ascending")]
        )
        self.count = blocks or get_block_count(
            pc.sum(movies["pairs"]).as_py(), PAIRS_PER_BLOCK
        )
        movie_ids = self.movies["movie_id"].to_numpy()

        def pack(rows: pa.Table) -> pa.Table:
            return _pack_block(rows, movie_ids)

        block = hash_bucket("user_id", self.count).alias("block")
        rows = pairs.select(block, *USER_MOVIE_KEY, "weight", "pull", "ratings")
        by_block = rows.repartitionById(self.count, "block").groupBy("block")
        self.packed = {
            "user_id": materialize(by_block.applyInArrow(pack, BLOCK_SCHEMA))
        }

    def fit(self, objectives: list[Objective]) -> list[tuple[DataFrame, DataFrame]]:
        """Fit the objectives concurrently and return the user and movie vectors for each.

        Every task shuffles its own moments, so the fits share a budget of two waves of tasks in
        proportion to their cost.
        """
        slots = task_slots(self.spark)
        num_partitions = min(self.count, slots)
        costs = {
            objective: objective.width * max(1, objective.iterations)
            for objective in objectives
        }
        with cached(
            self.packed["user_id"].repartitionById(num_partitions, "block")
        ) as blocks:

            def fit_objective(objective: Objective) -> tuple[DataFrame, DataFrame]:
                tasks = min(
                    num_partitions,
                    math.ceil(2 * slots * costs[objective] / sum(costs.values())),
                )
                return self._alternate(
                    blocks.coalesce(tasks), self._planned(objective, tasks)
                )

            return map_concurrently(self.spark, fit_objective, objectives)

    def _planned(self, objective: Objective, tasks: int) -> _AlsIteration:
        """Choose the movies to pre-aggregate and the number of reducers.

        A movie qualifies if its moments from all tasks take fewer bytes than its raw ratings could.
        """
        pair_counts = self.movies["pairs"].to_numpy()
        width = objective.width
        moment_size = len(_get_upper_triangle_indices(width))
        should_aggregate = (
            pair_counts * (RATING_DTYPE.itemsize + width * 4) > tasks * moment_size * 8
        )
        num_popular = min(
            int(should_aggregate.sum()), max(1, TASK_NUMBERS // moment_size)
        )
        shuffle_size = (
            num_popular * tasks * moment_size
            + int(pair_counts[num_popular:].sum()) * width
        )
        num_reducers = max(1, math.ceil(shuffle_size / HOME_NUMBERS))
        return _AlsIteration(
            objective, self.movies["ratings"].to_numpy(), num_popular, num_reducers
        )

    def _alternate(
        self, blocks: DataFrame, step: _AlsIteration
    ) -> tuple[DataFrame, DataFrame]:
        vectors = None
        for _ in range(max(1, step.objective.iterations)):
            vectors = _update_movie_vectors(blocks, step, vectors)
        movies = pa.table(
            {"movie_id": self.movies["movie_id"], "vector": to_list_array(vectors)}
        )
        movies_df = self.spark.createDataFrame(
            movies, "movie_id bigint, vector array<float>"
        )
        return _build_user_factors(blocks, step, vectors), materialize(movies_df)


@dataclass(frozen=True)
class _AlsIteration:
    """The map and reduce steps of one ALS iteration, using ``homes`` reducers.

    Movies are identified by row index. The first ``popular`` are pre-aggregated into moments.
    """

    objective: Objective
    movie_ratings: np.ndarray
    popular: int
    homes: int

    def solve_users(self, block: dict, movies: np.ndarray | None) -> np.ndarray:
        """Solve for a block's user vectors, or return their initial values if ``movies`` is None."""
        objective = self.objective
        lengths = block["lengths"]
        if movies is None:
            return objective.starting_vectors(block["ids"]).astype(np.float32)
        gram = movies.T.astype(float) @ movies if objective.implicit else None
        observations = objective.observe(
            movies, block["movie_rows"], block["weights"], block["pulls"]
        )
        user_groups = (
            np.cumsum(lengths) - lengths,
            lengths,
            objective.reg * block["ratings"],
        )
        return solve_batched(observations, *user_groups, gram, np.float32)

    def messages(self, blocks: Iterable[dict], movies: np.ndarray | None) -> Batches:
        """Yield the messages that the reducers need from one task's blocks."""
        width, sender = self.objective.width, None
        moments = np.zeros((self.popular, len(_get_upper_triangle_indices(width))))
        gram = 0
        for block in blocks:
            sender = block["block"]
            users = self.solve_users(block, movies)
            rows = block["movie_rows"]
            columns = (
                rows,
                parent_indices(block["lengths"]),
                block["weights"],
                block["pulls"],
            )
            # Narrow integer types sort in linear time, which is cheaper than storing the order.
            movie_order = np.argsort(
                rows.astype(np.min_scalar_type(rows.max())), kind="stable"
            )
            popular_indices, tail_indices = np.split(
                movie_order, [np.count_nonzero(rows < self.popular)]
            )
            self._add_moments(
                moments, users, *(values[popular_indices] for values in columns)
            )
            yield from self._listed(
                sender, users, *(values[tail_indices] for values in columns)
            )
            if self.objective.implicit:
                users_f64 = users.astype(float)
                gram += users_f64.T @ users_f64
        for home in range(0 if sender is None else self.homes):
            yield _build_message(home, MOMENTS, sender, moments[home :: self.homes])
            if self.objective.implicit:
                yield _build_message(home, GRAM, sender, gram)

    def solve_movies(self, messages: pa.Table) -> pa.Table:
        """Return one reducer's movie row indices and vectors, summing messages in sender order."""
        objective = self.objective
        width = self.objective.width
        payloads = ([], [], [], [])
        for i in np.argsort(messages["sender"].to_numpy()):
            payloads[messages["kind"][i].as_py()].append(
                messages["numbers"][i].as_buffer()
            )
        gram = (
            sum(map(np.frombuffer, payloads[GRAM])).reshape(width, width)
            if objective.implicit
            else None
        )
        penalties = objective.reg * self.movie_ratings

        records, user_vectors = _merge_rating_blocks(
            payloads[RATINGS], payloads[RATERS], width
        )
        starts, lengths = find_runs(records["row"])
        tail_rows = records["row"][starts]
        observations = objective.observe(
            user_vectors, records["rater"], records["weight"], records["pull"]
        )
        vectors = [
            solve_batched(observations, starts, lengths, penalties[tail_rows], gram)
        ]

        home = messages["home"][0].as_py()
        index_map = _get_symmetric_index_map(width)
        popular_rows = np.arange(home, self.popular, self.homes)
        moments = sum(map(np.frombuffer, payloads[MOMENTS])).reshape(
            -1, index_map.max() + 1
        )
        for penalty, movie_moments in zip(
            np.maximum(penalties[popular_rows], MIN_PENALTY), moments
        ):
            movie_moments[index_map.diagonal()] += penalty
            vectors.append(solve_normal_equations(movie_moments.take(index_map), gram))
        rows = np.concatenate([tail_rows, popular_rows])
        solved = np.vstack(vectors).astype(np.float32)
        return pa.table({"rows": [rows.tobytes()], "vectors": [solved.tobytes()]})

    def _add_moments(
        self,
        moments: np.ndarray,
        users: np.ndarray,
        movie_rows: np.ndarray,
        user_rows: np.ndarray,
        weights: np.ndarray,
        pulls: np.ndarray,
    ) -> None:
        objective = self.objective
        upper_indices = _get_upper_triangle_indices(self.objective.width)
        x = np.empty((PAIR_BATCH_SIZE, objective.width + 1))
        for offset in range(0, len(movie_rows), PAIR_BATCH_SIZE):
            chunk = slice(offset, offset + PAIR_BATCH_SIZE)
            user_vectors = users.take(user_rows[chunk], axis=0)
            observations = objective.observe(
                user_vectors, np.arange(len(user_vectors)), weights[chunk], pulls[chunk]
            )
            np.multiply(
                observations.inputs,
                observations.scales[:, None],
                out=x[: len(user_vectors), :-1],
            )
            x[: len(user_vectors), -1] = observations.targets
            for start, length in zip(*find_runs(movie_rows[chunk])):
                movie_x = x[start : start + length]
                movie_moments = moments[movie_rows[offset + start]]
                movie_moments += (movie_x.T @ movie_x).take(upper_indices)

    def _listed(
        self,
        sender: int,
        users: np.ndarray,
        movie_rows: np.ndarray,
        user_rows: np.ndarray,
        weights: np.ndarray,
        pulls: np.ndarray,
    ) -> Batches:
        reducer_ids = movie_rows % self.homes
        order = np.argsort(reducer_ids, kind="stable")
        for start, length in zip(*find_runs(reducer_ids[order])):
            indices = order[start : start + length]
            records = np.empty(length, RATING_DTYPE)
            unique_user_rows, rater_indices = np.unique(
                user_rows[indices], return_inverse=True
            )
            records["row"], records["rater"] = movie_rows[indices], rater_indices
            records["weight"], records["pull"] = weights[indices], pulls[indices]
            yield _build_message(reducer_ids[indices[0]], RATINGS, sender, records)
            yield _build_message(
                reducer_ids[indices[0]], RATERS, sender, users[unique_user_rows]
            )


def _update_movie_vectors(
    blocks: DataFrame, step: _AlsIteration, movies: np.ndarray | None
) -> np.ndarray:
    with broadcast(blocks.sparkSession, movies) as broadcast_movies:

        def emit_messages(batches: Batches) -> Batches:
            freeze_loaded_modules()
            return step.messages(_unpack_blocks(batches), broadcast_movies.value)

        def solve_group(group: pa.Table) -> pa.Table:
            freeze_loaded_modules()
            return step.solve_movies(group)

        messages = blocks.mapInArrow(emit_messages, MESSAGE_SCHEMA)
        by_reducer = messages.repartitionById(step.homes, "home").groupBy("home")
        solved = collect_and_cleanup(
            by_reducer.applyInArrow(solve_group, "rows binary, vectors binary")
        )
    order = np.argsort(from_blobs(solved["rows"], np.int64)[0])
    return from_blobs(solved["vectors"], np.float32)[0].reshape(len(order), -1)[order]


def _build_user_factors(
    blocks: DataFrame, step: _AlsIteration, movies: np.ndarray
) -> DataFrame:
    with broadcast(blocks.sparkSession, movies) as broadcast_movies:

        def solve_partition(batches: Batches) -> Batches:
            for block in _unpack_blocks(batches):
                vectors = to_list_array(step.solve_users(block, broadcast_movies.value))
                yield pa.record_batch({"user_id": block["ids"], "vector": vectors})

        return materialize(
            blocks.mapInArrow(solve_partition, "user_id bigint, vector array<float>")
        )


def _pack_block(pairs: pa.Table, movie_ids: np.ndarray) -> pa.Table:
    pairs = pairs.sort_by([(key, "ascending") for key in USER_MOVIE_KEY])
    columns = {name: pairs[name].to_numpy() for name in pairs.column_names}
    (starts, lengths), id_order = find_runs(columns["user_id"]), np.argsort(movie_ids)
    movie_rows = id_order[movie_ids[id_order].searchsorted(columns["movie_id"])]
    arrays = {
        "ids": columns["user_id"][starts],
        "lengths": lengths,
        "ratings": np.add.reduceat(columns["ratings"], starts),
        "movie_rows": movie_rows,
        "weights": columns["weight"],
        "pulls": columns["pull"],
    }
    blobs = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in BLOCK_ARRAYS.items()
    }
    return pa.table({"block": pairs["block"][:1]} | blobs)


def _unpack_blocks(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i, block_id in enumerate(batch["block"].to_pylist()):
            yield {"block": block_id} | {
                name: np.frombuffer(batch[name][i].as_buffer(), dtype)
                for name, dtype in BLOCK_ARRAYS.items()
            }


def _build_message(
    home: int, kind: int, sender: int, numbers: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[home], [kind], [sender], [numbers.tobytes()]], MESSAGE_ARROW_SCHEMA
    )


def _merge_rating_blocks(
    ratings: list[pa.Buffer], user_buffers: list[pa.Buffer], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return several blocks' ratings sorted by movie, and the user vectors they reference."""
    records = np.frombuffer(bytearray().join(ratings), RATING_DTYPE)
    user_counts = np.array([len(buffer) // (width * 4) for buffer in user_buffers], int)
    block_indices = parent_indices(
        np.array([len(buffer) // RATING_DTYPE.itemsize for buffer in ratings], int)
    )
    records["rater"] += (np.cumsum(user_counts) - user_counts)[block_indices]
    vectors = np.frombuffer(b"".join(user_buffers), np.float32).reshape(-1, width)
    return records.take(np.argsort(records["row"], kind="stable")), vectors


def _get_upper_triangle_indices(width: int) -> np.ndarray:
    """Return the flat upper-triangle indices of ``[A | b]``, which suffice as ``A`` is symmetric."""
    return np.flatnonzero(np.triu(np.ones((width, width + 1), bool)))


def _get_symmetric_index_map(width: int) -> np.ndarray:
    """Map each entry of the augmented matrix ``[A | b]`` to its packed upper-triangle index."""
    index_map = np.zeros((width, width + 1), np.int64)
    upper_indices = _get_upper_triangle_indices(width)
    index_map.flat[upper_indices] = np.arange(len(upper_indices))
    index_map[:, :-1] = np.maximum(index_map[:, :-1], index_map[:, :-1].T)
    return index_map
