"""Latent factor model that scores a pair by the dot product of its user and movie vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot, is_valid_vector
from reelrank.models.base import Recommender
from reelrank.models.catalogue import BruteForceSearch, rank_catalogue
from reelrank.models.clustered_search import (
    DEFAULT_BOUND_STDDEVS,
    ClusteredSearch,
    with_clusters,
)
from reelrank.settings import DEFAULT_K

EXPORTED_FACTORS = 8


def filter_valid_vectors(
    exported: DataFrame, key: str, n_factors: int = EXPORTED_FACTORS
) -> DataFrame:
    """Return the rows of an exported ``factors`` table whose vector is complete and finite."""
    return exported.filter(is_valid_vector("factors", n_factors)).select(
        key, F.col("factors").alias("vector")
    )


@dataclass(frozen=True, eq=False)
class FactorModel(Recommender):
    """Dot-product model. Scores are not clipped, and unknown users or movies get no prediction."""

    n_factors: int

    @classmethod
    def from_export(
        cls,
        user_factors: DataFrame,
        movie_factors: DataFrame,
        n_factors: int = EXPORTED_FACTORS,
    ) -> FactorModel:
        """Build a model from pretrained factors. Ids with an invalid vector count as unknown."""
        return cls(
            filter_valid_vectors(user_factors, "user_id", n_factors),
            filter_valid_vectors(movie_factors, "movie_id", n_factors),
            n_factors,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        return self._predicted(
            pairs, dot("user_vector", "movie_vector", self.n_factors)
        )

    def _rank(self, users: DataFrame, k: int, seen: DataFrame | None) -> DataFrame:
        def build_search(movies):
            return BruteForceSearch(movies, lambda block: block @ movies.T)

        return rank_catalogue(users, self.movies, build_search, k, seen, self.n_factors)

    def recommend_approximately(
        self,
        k: int = DEFAULT_K,
        seen: DataFrame | None = None,
        bound_stddevs: float = DEFAULT_BOUND_STDDEVS,
    ) -> DataFrame:
        """Return approximate top-k recommendations as full-length lists with exact scores.

        A higher ``bound_stddevs`` improves recall.
        """

        def build_search(movies):
            return ClusteredSearch(movies, bound_stddevs)

        clustered = with_clusters(self.movies)
        return rank_catalogue(
            self.users, clustered, build_search, k, seen, self.n_factors + 1
        )
