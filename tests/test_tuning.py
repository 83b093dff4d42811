"""Tests for hyperparameter search, model comparison, run tracking and the model registry."""

from dataclasses import replace

import pytest
from reelrank.plans.families import FAMILIES
from tests.quick_families import FAST_FAMILIES
from tests.support import collect_sorted_rows

EXPECTED_SEARCH_SPACES = {
    "svd": {"n_factors": {20, 50, 100}, "n_epochs": {10, 20, 30}, "reg": (0.01, 0.1)},
    "als": {
        "n_factors": {20, 60, 100},
        "n_iterations": {10, 15, 20},
        "reg": (0.001, 0.1),
    },
    "hybrid": {
        "n_trees": {100, 150, 200},
        "max_depth": {3, 5, 7},
        "learning_rate": (0.01, 0.2),
        "reg": (0.1, 20),
    },
    "ncf": {
        "n_factors": {32, 64, 128},
        "dropout": (0.1, 0.4),
        "learning_rate": (0.0001, 0.01),
        "weight_decay": (0.000001, 0.001),
        "n_epochs": {15},
    },
}


def make_fast_content(inputs):
    return replace(inputs.content(), base=FAST_FAMILIES["svd"].defaults)


@pytest.mark.parametrize("family", FAMILIES.values(), ids=FAMILIES)
def test_param_sampling_is_deterministic_and_longer_search_extends_shorter(family):
    sampled_params = family.draw(8, seed=42)

    assert len(set(sampled_params)) == 8
    assert family.draw(12, seed=42)[:8] == sampled_params != family.draw(8, seed=43)


@pytest.mark.parametrize("name", FAMILIES)
def test_sampled_params_cover_search_space_and_stay_within_bounds(name):
    sampled_params = FAMILIES[name].draw(2_000, seed=42)
    for param_name, allowed in EXPECTED_SEARCH_SPACES[name].items():
        values = {getattr(params, param_name) for params in sampled_params}
        if isinstance(allowed, set):
            assert values == allowed
        else:
            assert allowed[0] <= min(values) < 1.05 * allowed[0]
            assert 0.95 * allowed[1] < max(values) <= allowed[1]
