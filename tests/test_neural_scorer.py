"""Tests that neural catalogue scoring matches a per-pair forward pass with bounded memory."""

import numpy as np

from reelrank.models import neural
from tests.traffic import measure_peak_memory


def test_scores_all_movies_without_materializing_all_hidden_activations():
    rng = np.random.default_rng(0)
    layers = neural._unpack_layers(
        rng.normal(0, 0.2, neural._count_network_params(4)).astype(np.float32), 4
    )
    users = rng.normal(size=(2, 5))
    movies = rng.normal(size=(10_001, 5))
    scorer = neural._make_catalogue_scorer(3.5, layers, movies)

    pairs = users.repeat(len(movies), axis=0), np.tile(movies, (len(users), 1))
    assert np.allclose(
        scorer(users).ravel(), 3.5 + neural._forward(layers, *pairs)[0], atol=1e-4
    )
    assert (
        measure_peak_memory(lambda: scorer(users))
        < len(movies) * neural.HIDDEN_UNITS[0] * 4
    )
