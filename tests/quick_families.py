"""Model families with minimal hyperparameters, for fast tests of the logic around training."""

from dataclasses import replace

from reelrank.plans.families import FAMILIES, ModelFamily, one_of

FAST_PARAMS = {
    "n_factors": 4,
    "n_epochs": 2,
    "n_iterations": 2,
    "n_trees": 3,
    "max_depth": 2,
}


def _with_fast_params(family: ModelFamily) -> ModelFamily:
    overrides = {
        name: value
        for name, value in FAST_PARAMS.items()
        if hasattr(family.defaults, name)
    }
    search_space = {
        **family.space,
        **{name: one_of(value) for name, value in overrides.items()},
    }
    return replace(
        family, defaults=replace(family.defaults, **overrides), space=search_space
    )


FAST_FAMILIES = {name: _with_fast_params(family) for name, family in FAMILIES.items()}
