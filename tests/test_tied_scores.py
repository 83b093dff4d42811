"""Tests for ranking a catalogue in which most scores are clipped to the same value."""

import numpy as np

from reelrank.models.catalogue import BruteForceSearch


def test_candidate_set_stays_small_and_contains_top_k_with_many_ties():
    scores = np.random.default_rng(0).normal([[6], [5], [1]], 1, (3, 2_000)).clip(1, 5)
    seen = np.array([0, 0, 1]), np.array([0, 1, 2])
    search = BruteForceSearch(scores.T, lambda users: scores)

    (rows, columns), _ = search.candidates(np.zeros((3, 1)), seen, 10)
    assert len(rows) < 60
    for row, user_scores in enumerate(scores):
        assert set(np.argsort(-user_scores, kind="stable")[:10]) <= set(
            columns[rows == row]
        )
