"""Candidate model families, with their training functions and hyperparameter search spaces."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.als import IMPLICIT_DEFAULTS, AlsParams, AlsTrainer
from reelrank.models.base import Recommender
from reelrank.models.biased_mf import BiasedMfParams, fit_biased_mf
from reelrank.models.boosting import DEFAULT_BINS, BoostingParams
from reelrank.models.hybrid import fit_hybrid
from reelrank.models.neural import NeuralParams, fit_neural
from reelrank.operators import selection
from reelrank.plans.holdout import Holdout

Params = AlsParams | BiasedMfParams | BoostingParams | NeuralParams
ParamSampler = Callable[[Random], float]


def one_of(*values: int) -> ParamSampler:
    return lambda rng: rng.choice(values)


def uniform(low: float, high: float) -> ParamSampler:
    return lambda rng: rng.uniform(low, high)


def log_uniform(low: float, high: float) -> ParamSampler:
    return lambda rng: math.exp(rng.uniform(math.log(low), math.log(high)))


@dataclass(frozen=True)
class HybridInputs:
    """Extra inputs for the hybrid model: cleaned users and movies, and base model parameters."""

    users: DataFrame
    movies: DataFrame
    base: BiasedMfParams = BiasedMfParams()
    base_run_id: int | None = None
    n_bins: int = DEFAULT_BINS

    def with_tuned_base(self, runs: DataFrame, experiment_id: int) -> HybridInputs:
        """Use the parameters of the experiment's best factor model run, if they can be read."""
        experiment_runs = runs.filter(F.col("experiment_id") == experiment_id)
        tuned = selection.get_tuned_base_params(experiment_runs).first()
        if tuned is None or tuned.is_default:
            return self
        base_params = BiasedMfParams(tuned.n_factors, tuned.n_epochs, tuned.reg_all)
        return replace(self, base=base_params, base_run_id=tuned.source_run_id)


@dataclass(frozen=True)
class ModelFamily:
    """A model type whose ``fit_all`` fits one model per parameter set, reusing shared work."""

    name: str
    defaults: Params
    space: Mapping[str, ParamSampler]
    fit_all: Callable[
        [Holdout, HybridInputs | None, Sequence[Params]], Sequence[Recommender]
    ]
    logged: Callable[[Params], dict] = asdict

    @property
    def predicts_ratings(self) -> bool:
        return self.name != selection.RANKING_ONLY_FAMILY

    def fit(self, holdout: Holdout, content: HybridInputs | None = None) -> Recommender:
        """Fit a single model with the default hyperparameters."""
        [model] = self.fit_all(holdout, content, [self.defaults])
        if model.has_diverged():
            raise ArithmeticError(f"Training {self.name} diverged; take smaller steps.")
        return model

    def draw(self, n_trials: int, seed: int) -> list[Params]:
        """Sample hyperparameters. A longer search with the same seed starts with the same trials."""
        rng = Random(f"{self.name}-{seed}")
        return [
            replace(
                self.defaults,
                **{name: sampler(rng) for name, sampler in self.space.items()},
            )
            for _ in range(n_trials)
        ]


def _get_loggable_base_params(params: BiasedMfParams) -> dict:
    """Return the parameters to log. The log requires a step size, which is 1 for an exact solve."""
    return dict(
        zip(
            selection.BASE_PARAM_SPECS,
            (params.n_factors, params.n_epochs, 1, params.reg),
        )
    )


def _fit_biased_mf(
    holdout: Holdout, _: HybridInputs | None, all_params: Sequence
) -> list:
    return fit_biased_mf(holdout.train, all_params, holdout.seed)


def _fit_implicit_als(
    holdout: Holdout, _: HybridInputs | None, all_params: Sequence
) -> list:
    return AlsTrainer.on_interactions(holdout.train, holdout.seed).fit_all(all_params)


def _fit_hybrid(holdout: Holdout, content: HybridInputs, all_params: Sequence) -> list:
    [base_model] = fit_biased_mf(holdout.train, [content.base], holdout.seed)
    tables = holdout.train, content.users, content.movies
    return fit_hybrid(base_model, *tables, all_params, content.n_bins)


def _fit_neural(holdout: Holdout, _: HybridInputs | None, all_params: Sequence) -> list:
    return fit_neural(holdout.shards, all_params)


BIASED_MF = ModelFamily(
    selection.BASE_FAMILY,
    BiasedMfParams(),
    {
        "n_factors": one_of(20, 50, 100),
        "n_epochs": one_of(10, 20, 30),
        "reg": uniform(0.01, 0.1),
    },
    _fit_biased_mf,
    logged=_get_loggable_base_params,
)
IMPLICIT_ALS = ModelFamily(
    selection.RANKING_ONLY_FAMILY,
    IMPLICIT_DEFAULTS,
    {
        "n_factors": one_of(20, 60, 100),
        "n_iterations": one_of(10, 15, 20),
        "reg": log_uniform(0.001, 0.1),
    },
    _fit_implicit_als,
)
HYBRID = ModelFamily(
    "hybrid",
    BoostingParams(),
    {
        "n_trees": one_of(100, 150, 200),
        "max_depth": one_of(3, 5, 7),
        "learning_rate": log_uniform(0.01, 0.2),
        "reg": log_uniform(0.1, 20),
    },
    _fit_hybrid,
)
NEURAL = ModelFamily(
    "ncf",
    NeuralParams(),
    {
        "n_factors": one_of(32, 64, 128),
        "dropout": uniform(0.1, 0.4),
        "learning_rate": log_uniform(0.0001, 0.01),
        "weight_decay": log_uniform(0.000001, 0.001),
    },
    _fit_neural,
)
FAMILIES = {family.name: family for family in (BIASED_MF, IMPLICIT_ALS, HYBRID, NEURAL)}
