"""Test batched ridge regression against solving each system individually."""

import numpy as np
import pytest

from reelrank.models.least_squares import (
    Pairs,
    build_normal_equations,
    solve_batched,
    solve_normal_equations,
)
from tests.traffic import measure_peak_memory

VECTOR_DIM = 24


@pytest.mark.parametrize("implicit", [False, True])
def test_batched_solve_matches_individual_solves_with_bounded_memory(implicit):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 2 * VECTOR_DIM, 2_000)
    starts = np.cumsum(lengths) - lengths
    count = lengths.sum()
    penalties = 0.05 * lengths
    inputs = rng.normal(size=(50, VECTOR_DIM))
    rows = rng.integers(50, size=count)
    pairs = Pairs(
        inputs, rows, rng.choice([1.0, 1.0, 2.0], count), rng.normal(size=count)
    )
    gram = inputs.T @ inputs if implicit else None

    def solve() -> np.ndarray:
        return solve_batched(pairs, starts, lengths, penalties, gram)

    systems = (
        build_normal_equations(pairs, *segment)
        for segment in zip(starts, lengths, penalties)
    )
    assert np.allclose(
        solve(),
        [solve_normal_equations(system, gram) for system in systems],
        rtol=0,
        atol=1e-10,
    )
    assert measure_peak_memory(solve) < 3_000_000
