"""Test a single Adam optimizer step against the reference formula."""

import numpy as np

from reelrank.models import neural
from tests.traffic import measure_peak_memory


def test_adam_step_matches_formula_with_one_temporary_array():
    rng = np.random.default_rng(0)
    params = neural.NeuralParams(weight_decay=0.1)
    state = rng.random((3, 10_000))
    gradient = rng.normal(size=10_000)
    reg_gradient = gradient + 0.1 * state[0]
    first_moment = 0.9 * state[1] + 0.1 * reg_gradient
    second_moment = 0.999 * state[2] + 0.001 * reg_gradient**2
    step_size = 0.001 * (1 - 0.999**3) ** 0.5 / (1 - 0.9**3)
    weights = state[0] - step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    assert (
        measure_peak_memory(lambda: neural._adam_step(state, gradient, 3, params))
        < 1.5 * gradient.nbytes
    )
    assert np.allclose(
        state, [weights, first_moment, second_moment], rtol=0, atol=1e-12
    )
