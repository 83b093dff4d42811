"""Test accumulation of per-movie moments (normal equation terms) with skewed rating counts."""

import numpy as np

from reelrank.models import resident_users
from reelrank.models.least_squares import Objective, build_normal_equations
from tests.traffic import measure_peak_memory


def test_hot_movie_moments_are_accumulated_without_copying_all_user_vectors():
    rng = np.random.default_rng(0)
    objective = Objective(20, 1, 0.1, 42, biased=True)
    lengths = np.array([20_000, 1, 700, 30])
    users = rng.normal(size=(20_000, objective.width)).astype(np.float32)
    movie_rows = np.repeat(np.arange(4), lengths)
    count = lengths.sum()
    terms = (
        np.arange(count) % len(users),
        rng.choice([1.0, 2.0], count),
        rng.normal(size=count),
    )
    iteration = resident_users._AlsIteration(objective, lengths, popular=4, homes=1)
    index_map = resident_users._get_symmetric_index_map(objective.width)
    moments = np.zeros((4, index_map.max() + 1))

    assert (
        measure_peak_memory(
            lambda: iteration._add_moments(moments, users, movie_rows, *terms)
        )
        < users.nbytes
    )
    for packed, start, length in zip(moments, np.cumsum(lengths) - lengths, lengths):
        assert np.allclose(
            packed[index_map],
            build_normal_equations(objective.observe(users, *terms), start, length, 0),
        )
