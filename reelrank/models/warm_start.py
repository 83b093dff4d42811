"""Alternating least squares (ALS) warm-started from movie vectors, with per-iteration errors.

Ratings are packed into user blocks once; a user has at most one rating per movie in the model.
Each iteration joins every block to its movie vectors, solves for its user vectors, and shuffles
only its per-movie moments, from which the new movie vectors and all errors are computed. Moments
are summed by tree aggregation, so no single task receives all the moments of a popular movie.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    from_blobs,
    sum_by_row,
    to_blobs,
    to_matrix,
    to_list_array,
)
from reelrank.functions.numbers import hash_bucket
from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.models.factors import FactorModel
from reelrank.models.least_squares import Pairs, solve_batched
from reelrank.models.ridge import (
    get_rating_counts,
    solve_ridge,
    compute_squared_errors,
    sum_moments,
)
from reelrank.operators.joins import broadcast_if_few_rows, join_lookup, union_all
from reelrank.operators.splits import TEST
from reelrank.session import get_block_count
from reelrank.sources.scratch import cached, materialize, release
from reelrank.sources.tables import from_records

BLOCK_ROWS = 500_000
# Maximum number of partial moments that one task sums for a single movie.
FAN_IN = 64
# Approximate upper bound on the moment rows per task when solving for movie vectors.
MOMENTS_PER_PARTITION = 30_000
# Arrays stored in a block, indexed by movie, by user with training rows, or by rating of those
# users. Training ratings come first, grouped by user with run lengths given by ``lengths``.
BLOCK_ARRAYS = {
    "movie_ids": np.int64,
    "user_ids": np.int64,
    "lengths": np.int64,
    "user_rows": np.int32,
    "movie_rows": np.int32,
    "ratings": np.float64,
}
BLOCK_SCHEMA = ", ".join(["block int", *(f"{name} binary" for name in BLOCK_ARRAYS)])
MOMENT_SCHEMA = "sender int, movie_id bigint, moments binary"
USER_SCHEMA = "user_id bigint, vector array<double>"
MOVIE_SCHEMA = (
    "movie_id bigint, vector array<double>, train_rows bigint, train_error double, "
    "penalty double, test_rows bigint, test_error double"
)


def refit(
    split_df: DataFrame,
    start: DataFrame,
    n_factors: int,
    iterations: int = 10,
    reg: float = 0.08,
) -> tuple[FactorModel, DataFrame]:
    """Fit on the training rows of a ratio split; return the model and its per-iteration errors."""

    def solve_user_vectors(block: pa.Table, movies: pa.Table) -> pa.Table:
        arrays = _unpack_block(block)
        vectors = to_list_array(_solve_users(arrays, movies, reg))
        return pa.table({"user_id": arrays["user_ids"], "vector": vectors})

    def compute_block_moments(block: pa.Table, movies: pa.Table) -> pa.Table:
        arrays = _unpack_block(block)
        moments = _compute_movie_moments(arrays, _solve_users(arrays, movies, reg))
        return _build_moment_table(block["block"][0], arrays["movie_ids"], moments)

    def solve_movie_vectors(moments: pa.Table) -> pa.Table:
        return _solve_movies(moments, n_factors, reg)

    flagged = split_df.select(
        *USER_MOVIE_KEY, "rating", (F.col("split_name") == TEST).alias("is_test")
    )
    known_movies = broadcast_if_few_rows(start.select("movie_id"))
    matched_ratings = materialize(
        join_lookup(flagged, known_movies, "movie_id", "left_semi")
    )
    n_user_blocks = get_block_count(matched_ratings.count(), BLOCK_ROWS)

    def group_by_block(df: DataFrame, n_partitions: int = n_user_blocks) -> GroupedData:
        return df.repartitionById(n_partitions, "block").groupBy("block")

    bucketed = matched_ratings.withColumn(
        "block", hash_bucket("user_id", n_user_blocks)
    )
    packed = materialize(group_by_block(bucketed).applyInArrow(_packed, BLOCK_SCHEMA))
    block_movies = materialize(bucketed.select("block", "movie_id").distinct())
    n_movie_blocks = get_block_count(
        min(block_movies.count(), FAN_IN * known_movies.count()), MOMENTS_PER_PARTITION
    )
    movies, history = start, []
    with cached(packed.repartitionById(n_user_blocks, "block")) as blocks:
        for iteration in range(1, iterations + 1):
            cogrouped = blocks.groupBy("block").cogroup(
                group_by_block(join_lookup(block_movies, movies, "movie_id"))
            )
            partials = _tree_aggregate_moments(
                cogrouped.applyInArrow(compute_block_moments, MOMENT_SCHEMA),
                n_user_blocks,
            )
            by_movie = group_by_block(
                partials.withColumn("block", hash_bucket("movie_id", n_movie_blocks)),
                n_movie_blocks,
            )
            fitted = materialize(
                by_movie.applyInArrow(solve_movie_vectors, MOVIE_SCHEMA)
            )
            movies = fitted.select("movie_id", "vector")
            history.append(
                fitted.withColumn("iteration", F.lit(iteration)).filter(
                    "train_rows > 0"
                )
            )
        users = materialize(cogrouped.applyInArrow(solve_user_vectors, USER_SCHEMA))
    release(matched_ratings, packed, block_movies)
    return FactorModel(
        users, history[-1].select(movies.columns), n_factors
    ), _build_error_history(history)


def _packed(ratings: pa.Table) -> pa.Table:
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("is_test", *USER_MOVIE_KEY)]
    )
    users = np.asarray(ratings["user_id"])
    is_test = np.asarray(ratings["is_test"])
    user_ids, lengths = np.unique(users[~is_test], return_counts=True)
    movie_ids, movie_rows = np.unique(ratings["movie_id"], return_inverse=True)
    is_train_user = np.isin(users, user_ids)
    arrays = {
        "movie_ids": movie_ids,
        "user_ids": user_ids,
        "lengths": lengths,
        "user_rows": user_ids.searchsorted(users[is_train_user]),
        "movie_rows": movie_rows[is_train_user],
        "ratings": np.asarray(ratings["rating"])[is_train_user],
    }
    blobs = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in BLOCK_ARRAYS.items()
    }
    return pa.table({"block": ratings["block"][:1]} | blobs)


def _unpack_block(block: pa.Table) -> dict[str, np.ndarray]:
    dtypes = BLOCK_ARRAYS.items()
    return {
        name: np.frombuffer(block[name][0].as_buffer(), dtype) for name, dtype in dtypes
    }


def _solve_users(block: dict, movies: pa.Table, reg: float) -> np.ndarray:
    """Solve for the block's user vectors, given the vectors of all its movies."""
    vectors = to_matrix(movies.sort_by("movie_id")["vector"])
    lengths = block["lengths"]
    pairs = Pairs(
        vectors, block["movie_rows"], np.ones_like(block["ratings"]), block["ratings"]
    )
    return solve_batched(
        pairs, np.cumsum(lengths) - lengths, lengths, reg * lengths, None
    )


def _compute_movie_moments(block: dict, users: np.ndarray) -> np.ndarray:
    """Compute per-movie moments of the block's training rows, then of its scorable test rows."""
    group_ids = 2 * block["movie_rows"].astype(np.intp)
    n_movies = len(block["movie_ids"])
    group_ids[block["lengths"].sum() :] += 1
    columns = np.ones((users.shape[1] + 2, len(group_ids)))
    columns[:-2], columns[-2] = (
        users.T.take(block["user_rows"], axis=1),
        block["ratings"],
    )
    return sum_moments(group_ids, columns.T, 2 * n_movies).reshape(n_movies, -1)


def _build_moment_table(
    sender: pa.Scalar, ids: np.ndarray, moments: np.ndarray
) -> pa.Table:
    blobs = to_blobs(moments, np.ones_like(ids))
    return pa.table(
        {"sender": pa.repeat(sender, len(ids)), "movie_id": ids, "moments": blobs}
    )


def _summed(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    moments = from_blobs(partials["moments"], np.float64)[0].reshape(
        partials.num_rows, -1
    )
    return sum_by_row(np.asarray(partials["movie_id"]), moments)[:2]


def _tree_aggregate_moments(partials: DataFrame, blocks: int) -> DataFrame:
    """Sum partial moments across groups of blocks until each movie has at most ``FAN_IN`` rows."""

    def merge_moments(group: pa.Table) -> pa.Table:
        return _build_moment_table(group["sender"][0], *_summed(group))

    n_senders = blocks
    while n_senders > FAN_IN:
        n_senders = math.ceil(n_senders / FAN_IN)
        movie_bucket = hash_bucket("movie_id", blocks // n_senders)
        bucketed = partials.withColumns(
            {"sender": F.col("sender") % n_senders, "share": movie_bucket}
        )
        partials = bucketed.groupBy("sender", "share").applyInArrow(
            merge_moments, MOMENT_SCHEMA
        )
    return partials


def _solve_movies(partials: pa.Table, n_factors: int, reg: float) -> pa.Table:
    ids, sums = _summed(partials)
    train, test = sums.reshape(len(ids), 2, n_factors + 2, n_factors + 2).swapaxes(0, 1)
    vectors = solve_ridge(train, reg)
    # The trace of a movie's Gram matrix is the sum of the squared norms of its raters' vectors.
    user_squared_norms = np.einsum("gii->g", train[:, :-2, :-2])
    return pa.table(
        {
            "movie_id": ids,
            "vector": to_list_array(vectors),
            "train_rows": get_rating_counts(train),
            "train_error": compute_squared_errors(train, vectors),
            "penalty": reg
            * (
                user_squared_norms + get_rating_counts(train) * (vectors**2).sum(axis=1)
            ),
            "test_rows": get_rating_counts(test),
            "test_error": compute_squared_errors(test, vectors),
        }
    )


def _build_error_history(history: list[DataFrame]) -> DataFrame:
    """Return one row of error metrics per iteration, with nulls where no rows were scored."""
    train_error = F.sum("train_error")
    train_rows = F.sum("train_rows")
    errors = (
        union_all(history)
        .groupBy("iteration")
        .agg(
            F.sqrt(train_error / train_rows).alias("train_rmse"),
            ((train_error + F.sum("penalty")) / train_rows).alias("mean_objective"),
            F.sqrt(F.try_divide(F.sum("test_error"), F.sum("test_rows"))).alias(
                "test_rmse"
            ),
        )
    )
    records = ({"iteration": index + 1} for index in range(len(history)))
    iterations = from_records(errors.sparkSession, records, "iteration int")
    return iterations.join(errors, "iteration", "left")
