"""Test the overhead of training steps that run hundreds of times in a hyperparameter search."""

import gc

import numpy as np
import pyarrow as pa

from reelrank.models import boosting, resident_users
from reelrank.models.least_squares import Objective

SPLIT_THRESHOLDS = [[0.0, 1.0, 3.0, 5.0], [0.0, 1.0]]


def make_training_examples(spark):
    return spark.range(300).selectExpr(
        "array(id % 7D, id % 3D) AS features", "sin(id) AS label"
    )


def test_histogram_scan_excludes_imported_modules_from_worker_gc(spark, monkeypatch):
    original_histograms = boosting._histograms

    def histograms_with_gc_check(*args):
        if any(obj is vars(np) for obj in gc.get_objects()):
            raise RuntimeError("Every garbage collection goes through NumPy.")
        return original_histograms(*args)

    monkeypatch.setattr(boosting, "_histograms", histograms_with_gc_check)
    params = boosting.BoostingParams(2, max_depth=1)
    [trees] = boosting.fit_boosted_trees(
        make_training_examples(spark), SPLIT_THRESHOLDS, [params], tasks=1
    )
    assert len(trees) == 2


def test_user_vector_is_sent_once_for_many_long_tail_movies():
    rng = np.random.default_rng(0)
    objective = Objective(50, 1, 0.1, 42)
    user_ids = np.arange(5)
    weighted_targets = rng.normal(size=(5, 200))
    blocks = [
        {
            "block": block_id,
            "ids": block_users,
            "lengths": np.full(len(block_users), 200),
            "movie_rows": np.tile(np.arange(200), len(block_users)),
            "weights": np.ones(200 * len(block_users)),
            "pulls": weighted_targets[block_users].ravel(),
        }
        for block_id, block_users in ((1, user_ids[:2]), (0, user_ids[2:]))
    ]
    iteration = resident_users._AlsIteration(
        objective, np.full(200, 5), popular=0, homes=1
    )

    messages = pa.Table.from_batches(iteration.messages(blocks, None))
    assert messages.nbytes < 30 * weighted_targets.size

    user_vectors = objective.starting_vectors(user_ids)
    normal_matrix = user_vectors.T @ user_vectors + 0.5 * np.eye(50)
    expected = [
        np.linalg.solve(normal_matrix, user_vectors.T @ targets)
        for targets in weighted_targets.T
    ]
    actual = np.frombuffer(
        iteration.solve_movies(messages)["vectors"][0].as_py(), np.float32
    )
    assert np.allclose(actual.reshape(200, 50), expected, atol=1e-6)
