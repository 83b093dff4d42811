"""Top-k movie retrieval per user without a user-by-movie cross join.

Users and movies are represented as vectors. Each task scores a block of users against a slice of
the catalogue using matrix operations and returns only each user's top k. If its row count shows the
catalogue is small enough, it is broadcast as a single slice. Otherwise it is split into slices that
are cogrouped with user blocks in a shuffle, and the per-slice results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import flatten, to_matrix
from reelrank.functions.numbers import explode_buckets, hash_bucket
from reelrank.operators.joins import broadcast_if_few_rows, join_lookup
from reelrank.operators.ordering import top_k_per_group
from reelrank.session import shuffle_partitions
from reelrank.sources.schemas import RANKED_LISTS
from reelrank.sources.tables import from_records

# Per-task memory limits: values per movie slice, users per block and scores per batch.
SLICE_NUMBERS = 8_000_000
BLOCK_USERS = 20_000
MAX_SCORES_PER_BATCH = 1_000_000
GROUPS_PER_RANK = 4

Cells = tuple[np.ndarray, np.ndarray]
Scorer = Callable[[np.ndarray], np.ndarray]


class Search(Protocol):
    """Top-k search index over one slice of the catalogue."""

    numbers_per_user: int

    def candidates(
        self, users: np.ndarray, seen: Cells, k: int
    ) -> tuple[Cells, np.ndarray]:
        """Return unseen (user, movie) indices that include each user's top ``k``, with scores."""


class BruteForceSearch:
    """Scores every movie with ``scorer``, which maps user vectors to a users-by-movies matrix."""

    def __init__(self, movies: np.ndarray, scorer: Scorer):
        self.scorer = scorer
        self.numbers_per_user = len(movies)

    def candidates(
        self, users: np.ndarray, seen: Cells, k: int
    ) -> tuple[Cells, np.ndarray]:
        scores = self.scorer(users)
        scores[seen] = -np.inf
        group_starts = np.arange(
            0, scores.shape[1], max(1, scores.shape[1] // (GROUPS_PER_RANK * k))
        )
        lower_bounds = top_k_lower_bound(
            np.maximum.reduceat(scores, group_starts, axis=1), k
        )
        is_candidate = scores >= lower_bounds[:, None]
        if np.count_nonzero(is_candidate) > GROUPS_PER_RANK * k * len(users):
            _drop_excess_ties(is_candidate, scores == lower_bounds[:, None], k)
        indices = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        return indices, scores[indices]


def _drop_excess_ties(is_candidate: np.ndarray, is_tied: np.ndarray, k: int) -> None:
    """Keep only each user's first ``k`` tied candidates, updating ``is_candidate`` in place.

    Clipping can produce thousands of tied scores, but only the first ``k`` can reach the top k.
    """
    rows_over_limit = np.flatnonzero(np.count_nonzero(is_tied, axis=1) > k)
    ties = is_tied[rows_over_limit]
    is_candidate[rows_over_limit] &= ~ties | (ties.cumsum(axis=1, dtype=np.int32) <= k)


def top_k_lower_bound(group_maxima: np.ndarray, k: int) -> np.ndarray:
    """Return a finite lower bound on each user's top ``k`` scores that few other scores reach.

    ``group_maxima`` holds each user's maximum score per group of movies. The k-th largest of these
    is such a bound, and is much cheaper to compute than the k-th largest score overall.
    """
    kth_largest = np.sort(group_maxima, axis=1)[:, -min(k, group_maxima.shape[1])]
    return np.maximum(kth_largest, np.finfo(group_maxima.dtype).min)


def rank_catalogue(
    users: DataFrame,
    movies: DataFrame,
    build_search: Callable[[np.ndarray], Search],
    k: int,
    seen: DataFrame | None,
    values_per_movie: int,
) -> DataFrame:
    """Return the top ``k`` movies per user, excluding ``seen`` pairs. Ties go to the smaller id.

    ``users`` and ``movies`` have an id and a ``vector`` column. ``build_search`` creates a search
    index from the vectors of one slice, holding about ``values_per_movie`` values per movie.
    """
    movie_count = movies.count()
    if movie_count == 0:
        return from_records(users.sparkSession, [], RANKED_LISTS)
    n_slices = math.ceil(movie_count * values_per_movie / SLICE_NUMBERS)
    if seen is not None:
        seen = join_lookup(
            seen,
            broadcast_if_few_rows(movies.select("movie_id")),
            "movie_id",
            "left_semi",
        )
    if n_slices == 1:
        return _rank_unsliced(users, movies, build_search, k, seen)
    return _rank_in_slices(users, movies, build_search, k, seen, n_slices)


def _rank_unsliced(
    users: DataFrame,
    movies: DataFrame,
    build_search: Callable,
    k: int,
    seen: DataFrame | None,
) -> DataFrame:
    spark = users.sparkSession
    catalogue = spark.sparkContext.broadcast(
        _collect_sorted_vectors(movies.select("movie_id", "vector").toArrow())
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movie_ids, vectors = catalogue.value
        search = None
        for batch in batches:
            search = search or build_search(vectors)
            yield from _iter_ranked_lists(batch, movie_ids, search, k)

    partitioned_users = users.repartition(shuffle_partitions(spark), "user_id")
    return _with_seen(partitioned_users, seen, ["user_id"]).mapInArrow(
        rank_partition, RANKED_LISTS
    )


def _rank_in_slices(
    users: DataFrame,
    movies: DataFrame,
    build_search: Callable,
    k: int,
    seen: DataFrame | None,
    n_slices: int,
) -> DataFrame:
    n_blocks = max(1, math.ceil(users.count() / BLOCK_USERS))
    n_partitions = shuffle_partitions(users.sparkSession)
    tile_keys = ["block", "slice"]

    def rank_tile(user_block: pa.Table, movie_slice: pa.Table) -> pa.Table:
        batches = []
        if user_block.num_rows and movie_slice.num_rows:
            movie_ids, vectors = _collect_sorted_vectors(movie_slice)
            batches = list(
                _iter_ranked_lists(user_block, movie_ids, build_search(vectors), k)
            )
        return pa.Table.from_batches(batches, _ranked_list_schema())

    if seen is not None:
        seen = seen.withColumn("slice", hash_bucket("movie_id", n_slices))
    user_tiles = users.withColumn("block", hash_bucket("user_id", n_blocks))
    user_tiles = user_tiles.withColumn("slice", explode_buckets(n_slices))
    user_tiles = _with_seen(user_tiles, seen, ["user_id", "slice"])
    movie_tiles = movies.repartition(n_partitions, "movie_id").withColumns(
        {"slice": hash_bucket("movie_id", n_slices), "block": explode_buckets(n_blocks)}
    )
    top_k_per_slice = (
        user_tiles.repartition(n_partitions, *tile_keys)
        .groupBy(tile_keys)
        .cogroup(movie_tiles.repartition(n_partitions, *tile_keys).groupBy(tile_keys))
        .applyInArrow(rank_tile, RANKED_LISTS)
    )
    return top_k_per_group(
        top_k_per_slice, ["user_id"], [F.desc("score"), "movie_id"], k
    )


def _with_seen(users: DataFrame, seen: DataFrame | None, keys: list[str]) -> DataFrame:
    """Add a ``seen`` array of movie ids to exclude. Each covers one slice, bounding its size."""
    if seen is None:
        return users.withColumn("seen", F.lit(None).cast("array<bigint>"))
    return users.join(
        seen.groupBy(keys).agg(F.collect_set("movie_id").alias("seen")), keys, "left"
    )


def _collect_sorted_vectors(movies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_movies = movies.sort_by("movie_id")
    return np.asarray(sorted_movies["movie_id"]), to_matrix(sorted_movies["vector"])


def _ranked_list_schema() -> pa.Schema:
    return pa.schema(
        {
            "user_id": "int64",
            "item_rank": "int32",
            "movie_id": "int64",
            "score": "float64",
        }
    )


def _iter_ranked_lists(
    users: pa.RecordBatch | pa.Table, movie_ids: np.ndarray, search: Search, k: int
) -> Iterator[pa.RecordBatch]:
    """Run the search on chunks of users and yield each user's top ``k`` movies in rank order."""
    chunk_size = max(1, MAX_SCORES_PER_BATCH // search.numbers_per_user)
    for start in range(0, users.num_rows, chunk_size):
        chunk = users.slice(start, chunk_size)
        seen_ids, seen_counts = flatten(chunk["seen"])
        seen = np.repeat(
            np.arange(chunk.num_rows), seen_counts
        ), movie_ids.searchsorted(seen_ids)
        (user_idx, movie_idx), scores = search.candidates(
            to_matrix(chunk["vector"]), seen, k
        )

        order = np.lexsort((movie_idx, -scores, user_idx))
        ranks = (
            np.arange(len(order)) - user_idx[order].searchsorted(user_idx[order]) + 1
        )
        top_k_idx = order[ranks <= k]
        output_columns = (
            np.asarray(chunk["user_id"])[user_idx[top_k_idx]],
            ranks[ranks <= k].astype(np.int32),
            movie_ids[movie_idx[top_k_idx]],
            scores[top_k_idx].astype(np.float64),
        )
        yield pa.record_batch(list(output_columns), _ranked_list_schema())
