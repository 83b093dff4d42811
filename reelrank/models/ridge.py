"""Ridge regression for one side of a factor model while the other side is held fixed.

An *observation* is the other side's vector, followed by the rating and a constant 1. The sum of the
outer products of a user's or movie's observations, its *moments*, is a sufficient statistic for
least squares. Moments can be aggregated incrementally, so no task needs all ratings of a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import to_matrix, to_list_array
from reelrank.models.factors import FactorModel
from reelrank.operators.joins import join_lookup

EPSILON = 1e-9
# Compress an id's observations when their count in a batch exceeds their width by more than this.
COMPRESSION_THRESHOLD_ROWS = 256

Batches = Iterator[pa.RecordBatch]


def sum_moments(
    group_indices: np.ndarray, observations: np.ndarray, group_count: int
) -> np.ndarray:
    """Return the moments of every group, given each observation's zero-based group index."""
    columns = np.ascontiguousarray(observations.T)
    moments = np.empty((len(columns), len(columns), group_count))
    for i, j in zip(*np.triu_indices(len(columns))):
        moments[i, j] = moments[j, i] = np.bincount(
            group_indices, columns[i] * columns[j], group_count
        )
    return moments.T


def get_rating_counts(moments: np.ndarray) -> np.ndarray:
    return np.rint(moments[..., -1, -1]).astype(np.int64)


def solve_ridge(moments: np.ndarray, reg: float) -> np.ndarray:
    """Solve for each group's vector with an L2 penalty of ``reg`` per rating; zeros if it has none."""
    counts = np.maximum(get_rating_counts(moments), 1)
    penalties = reg * counts[:, None, None] * np.eye(moments.shape[1] - 2)
    return np.linalg.solve(moments[:, :-2, :-2] + penalties, moments[:, :-2, -2:-1])[
        ..., 0
    ]


def compute_squared_errors(moments: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors of each group's vector, computed from the group's moments."""
    augmented = np.column_stack([vectors, -np.ones(len(vectors))])
    errors = np.einsum("gi,gij,gj->g", augmented, moments[:, :-1, :-1], augmented)
    return np.maximum(errors, 0)


def fit_vectors(df: DataFrame, key: str, reg: float) -> DataFrame:
    """Return ``vector``, ``ratings_used`` and ``fit_rmse`` per key, from (vector, rating) rows."""

    def solve_groups(ids: np.ndarray, moments: np.ndarray) -> dict:
        vectors = solve_ridge(moments, reg)
        counts = get_rating_counts(moments)
        rmse = np.sqrt(compute_squared_errors(moments, vectors) / counts)
        return {
            key: ids,
            "ratings_used": counts,
            "vector": to_list_array(vectors),
            "fit_rmse": rmse,
        }

    schema = f"{key} bigint, ratings_used bigint, vector array<double>, fit_rmse double"
    return _apply_to_group_moments(df, key, solve_groups, schema)


def fold_in_users(
    model: FactorModel, ratings: DataFrame, reg: float = 0.08
) -> DataFrame:
    """Fit a vector for each user unknown to the model, holding its movie vectors fixed."""
    new_user_ratings = join_lookup(
        ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    fitted = fit_vectors(
        join_lookup(new_user_ratings, model.movies, "movie_id", "inner"), "user_id", reg
    )
    factors = F.transform(
        "vector", lambda x: F.when(F.abs(x) < EPSILON, 0.0).otherwise(x)
    )
    return fitted.select(
        "user_id", "ratings_used", factors.alias("factors"), "fit_rmse"
    )


def _apply_to_group_moments(
    df: DataFrame,
    key: str,
    finalize: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Group observations by ``key`` and map the ids and moments to columns with ``finalize``."""

    def finalize_groups(batches: Batches) -> Batches:
        for ids, observations in _rebatch_by_group(batches):
            if len(ids):
                unique_ids, group_indices = np.unique(ids, return_inverse=True)
                moments = sum_moments(group_indices, observations, len(unique_ids))
                yield pa.record_batch(finalize(unique_ids, moments))

    observation = F.concat(
        F.col("vector").cast("array<double>"), F.array("rating", F.lit(1.0))
    )
    return (
        df.select(
            F.col(key).cast("bigint").alias("id"), observation.alias("observation")
        )
        .mapInArrow(_compress_hot_keys, "id bigint, observation array<double>")
        .repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(finalize_groups, schema)
    )


def _compress_observations(observations: np.ndarray) -> np.ndarray:
    """Return the QR decomposition's R factor: the same moments in no more rows than columns."""
    return np.linalg.qr(observations, mode="r")


def _compress_hot_keys(batches: Batches) -> Batches:
    """Compress the observations of frequent ids map-side, before the shuffle."""
    buffered: dict[int, np.ndarray] = {}
    for batch in batches:
        ids, observations = _concat_with_buffered(buffered, batch)
        unique_ids, counts = np.unique(ids, return_counts=True)
        hot_ids = unique_ids[
            counts > observations.shape[1] + COMPRESSION_THRESHOLD_ROWS
        ]
        buffered = {
            group_id: _compress_observations(observations[ids == group_id])
            for group_id in hot_ids
        }
        is_regular = ~np.isin(ids, hot_ids)
        yield pa.record_batch(
            {
                "id": ids[is_regular],
                "observation": to_list_array(observations[is_regular]),
            }
        )
    for group_id, rows in buffered.items():
        yield pa.record_batch(
            {"id": np.full(len(rows), group_id), "observation": to_list_array(rows)}
        )


def _rebatch_by_group(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch input that is sorted by id so that no id spans two batches."""
    buffered: dict[int, np.ndarray] = {}
    for batch in batches:
        ids, observations = _concat_with_buffered(buffered, batch)
        last_group_start = ids.searchsorted(ids[-1])
        buffered = {ids[-1]: _compress_observations(observations[last_group_start:])}
        yield ids[:last_group_start], observations[:last_group_start]
    for group_id, rows in buffered.items():
        yield np.full(len(rows), group_id), rows


def _concat_with_buffered(
    buffered: dict[int, np.ndarray], batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.full(len(rows), group_id) for group_id, rows in buffered.items()] + [
        np.asarray(batch["id"])
    ]
    return np.concatenate(ids), np.concatenate(
        [*buffered.values(), to_matrix(batch["observation"])]
    )
