"""Biased matrix factorisation: mean + user bias + movie bias + dot product of latent factors.

Each vector stores the bias at index 0, followed by the factors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    USER_MOVIE_KEY,
    clip_to_scale,
)
from reelrank.functions.vectors import dot
from reelrank.models.base import Recommender
from reelrank.models.catalogue import BruteForceSearch, rank_catalogue
from reelrank.models.least_squares import Objective
from reelrank.models.resident_users import pack_pairs
from reelrank.settings import DEFAULT_SEED
from reelrank.sources.scratch import materialize, release


@dataclass(frozen=True)
class BiasedMfParams:
    """Hyperparameters for biased matrix factorisation.

    Each epoch solves for all movies and then all users. ``reg`` is the L2 penalty per rating.
    """

    n_factors: int = 50
    n_epochs: int = 20
    reg: float = 0.02


@dataclass(frozen=True, eq=False)
class BiasedMfModel(Recommender):
    """Fitted biased matrix factorisation model.

    Predictions are clipped to the rating scale. Unknown ids contribute no bias or factors.
    """

    mean: float
    n_factors: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        return self._predicted(pairs, predict_rating(self.mean, self.n_factors))

    def _rank(self, users: DataFrame, k: int, seen: DataFrame | None) -> DataFrame:
        mean = self.mean

        def build_search(movie_vectors):
            return BruteForceSearch(
                movie_vectors,
                lambda user_vectors: predict_rating_matrix(
                    mean, user_vectors, movie_vectors
                ),
            )

        return rank_catalogue(
            users, self.movies, build_search, k, seen, self.n_factors + 1
        )


def predict_rating(mean: float, n_factors: int) -> Column:
    """Return the predicted rating as an expression over ``user_vector`` and ``movie_vector``."""
    interaction = dot("user_vector", "movie_vector", n_factors, start=1)
    terms = (F.col("user_vector")[0], F.col("movie_vector")[0], interaction)
    return clip_to_scale(sum(map(F.zeroifnull, terms), F.lit(mean)))


def predict_rating_matrix(
    mean: float, user_vectors: np.ndarray, movie_vectors: np.ndarray
) -> np.ndarray:
    """Return the users-by-movies matrix of predicted ratings."""
    ratings = user_vectors[:, 1:] @ movie_vectors[:, 1:].T
    ratings += user_vectors[:, :1] + mean
    ratings += np.ascontiguousarray(movie_vectors[:, 0])
    return np.clip(ratings, MIN_RATING, MAX_RATING, out=ratings)


def fit_biased_mf(
    train: DataFrame,
    param_grid: Sequence[BiasedMfParams],
    seed: int = DEFAULT_SEED,
    **block_options: int,
) -> list[BiasedMfModel]:
    """Fit one model per parameter set using ALS. Duplicate ratings count as separate samples."""
    aggregates = F.count("*").cast("double").alias("ratings"), F.sum("rating").alias(
        "stars"
    )
    pairs = materialize(train.groupBy(USER_MOVIE_KEY).agg(*aggregates))
    mean = pairs.agg(F.sum("stars") / F.sum("ratings")).first()[0] or 0.0
    loss_terms = {
        "weight": F.col("ratings"),
        "pull": F.col("stars") - mean * F.col("ratings"),
    }
    blocks = pack_pairs(pairs.withColumns(loss_terms), **block_options)
    fitted = blocks.fit(
        [Objective(*astuple(params), seed, biased=True) for params in param_grid]
    )
    release(pairs, *blocks.packed.values())
    return [
        BiasedMfModel(*tables, mean, params.n_factors)
        for tables, params in zip(fitted, param_grid)
    ]
