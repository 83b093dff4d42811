"""Helpers for scoring user-movie pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import to_matrix
from reelrank.operators.joins import broadcast_if_few_bytes, join_lookup

KNOWN_FLAG_COLUMNS = ("known_user", "known_movie")


def with_vectors(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``user_vector`` and ``movie_vector`` (null if unknown) and the ``KNOWN_FLAG_COLUMNS``."""
    # Broadcast if possible: a shuffle by movie would copy the user vector along with every pair.
    movies = broadcast_if_few_bytes(movies.select("movie_id", "vector"))
    for side, side_df in (("user", users), ("movie", movies)):
        vectors = side_df.select(f"{side}_id", F.col("vector").alias(f"{side}_vector"))
        pairs = join_lookup(pairs, vectors, f"{side}_id")
        pairs = pairs.withColumn(f"known_{side}", F.isnotnull(f"{side}_vector"))
    return pairs


def coalesce_to_zero_vector(vector_col: str, length: int) -> Column:
    """Return the vector column, defaulting to the zero vector for unknown users and movies."""
    return F.coalesce(vector_col, F.array_repeat(F.lit(0).cast("float"), length))


def score_in_batches(
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    user_vector: Column,
    movie_vector: Column,
) -> Column:
    """Apply ``score_fn`` to batches of two vector columns, as matrices with one row per pair."""

    @F.arrow_udf("double")
    def score_udf(users: pa.Array, movies: pa.Array) -> pa.Array:
        return pa.array(score_fn(to_matrix(users), to_matrix(movies)), pa.float64())

    return score_udf(user_vector, movie_vector)
