"""Explicit and implicit matrix factorisation by alternating least squares."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.models.factors import FactorModel
from reelrank.models.least_squares import Objective
from reelrank.models.resident_users import pack_pairs
from reelrank.operators.features import compute_implicit_confidence
from reelrank.settings import DEFAULT_SEED
from reelrank.sources.scratch import materialize


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. ``reg`` is the regularisation strength per rating."""

    n_factors: int = 20
    n_iterations: int = 10
    reg: float = 0.08


IMPLICIT_DEFAULTS = AlsParams(n_factors=60, n_iterations=15, reg=0.01)


class AlsTrainer:
    """ALS trainer that packs ratings into blocks once and reuses them across fits.

    ``ratings`` must have one row per user-movie pair and should be materialised, since it is read
    several times. With ``implicit``, unobserved pairs have preference 0, and rated pairs have
    preference 1 with confidence ``1 + rating`` (Hu, Koren and Volinsky, 2008). ``layout`` is
    forwarded to ``pack_pairs`` and does not affect the fitted model.
    """

    def __init__(
        self,
        ratings: DataFrame,
        implicit: bool = False,
        seed: int = DEFAULT_SEED,
        **layout: int,
    ):
        self.implicit, self.seed = implicit, seed
        rating, one = F.col("rating"), F.lit(1.0)
        weight, weighted_target = (rating, 1 + rating) if implicit else (one, rating)
        terms = (
            weight.alias("weight"),
            weighted_target.alias("pull"),
            one.alias("ratings"),
        )
        self.blocks = pack_pairs(ratings.select(*USER_MOVIE_KEY, *terms), **layout)

    @classmethod
    def on_interactions(cls, train: DataFrame, seed: int = DEFAULT_SEED) -> AlsTrainer:
        """Create an implicit-feedback trainer from the positive interactions in rating events."""
        interactions = compute_implicit_confidence(train).withColumnRenamed(
            "confidence", "rating"
        )
        return cls(materialize(interactions), implicit=True, seed=seed)

    def fit(self, params: AlsParams = AlsParams()) -> FactorModel:
        """Fit a model. Empty ratings produce an empty model rather than an error."""
        return self.fit_all([params])[0]

    def fit_all(self, param_grid: Sequence[AlsParams]) -> list[FactorModel]:
        """Fit one model per set of hyperparameters."""
        objectives = [
            Objective(*astuple(params), self.seed, implicit=self.implicit)
            for params in param_grid
        ]
        results = zip(self.blocks.fit(objectives), param_grid)
        return [FactorModel(*tables, params.n_factors) for tables, params in results]
