"""Test fold-in, warm starts and factor models against reference least-squares implementations."""

import numpy as np
import pandas as pd
import pytest

from reelrank.models import ridge, warm_start
from reelrank.models.als import AlsParams, AlsTrainer
from reelrank.models.biased_mf import BiasedMfParams, fit_biased_mf
from reelrank.models.least_squares import Objective
from reelrank.queries import recommenders
from reelrank.session import map_concurrently
from tests.support import assert_rows_equal, configured, make_df

REG = 0.08


def collect_vectors(df) -> dict:
    return {row[0]: np.array(row.vector) for row in df.collect()}


def reference_solve(
    fixed_factors: np.ndarray, ratings: np.ndarray
) -> tuple[int, list[float], float]:
    """Return the rating count, the ridge regression solution and its RMSE."""
    penalty = REG * len(ratings) * np.eye(fixed_factors.shape[1])
    vector = np.linalg.solve(
        fixed_factors.T @ fixed_factors + penalty, fixed_factors.T @ ratings
    )
    return (
        len(ratings),
        vector.tolist(),
        float(np.sqrt(np.mean((fixed_factors @ vector - ratings) ** 2))),
    )


def reference_solve_per_key(
    ratings: pd.DataFrame, key: str, fixed_key: str, fixed_factors: dict
) -> dict:
    return {
        int(entity_id): reference_solve(
            np.stack([fixed_factors[i] for i in rows[fixed_key]]),
            rows.rating.to_numpy(),
        )
        for entity_id, rows in ratings.groupby(key)
    }


def reference_als_trace(inputs, iterations: int) -> list[tuple]:
    movies, split = (
        collect_vectors(inputs.saved_model().movies),
        inputs.ratio_split().toPandas(),
    )
    train = split[(split.split_name == "train") & split.movie_id.isin(movies)]
    has_factors = split.user_id.isin(train.user_id) & split.movie_id.isin(
        train.movie_id
    )
    test = split[(split.split_name == "test") & has_factors]
    trace = []
    for iteration in range(1, iterations + 1):
        users = {
            i: fit[1]
            for i, fit in reference_solve_per_key(
                train, "user_id", "movie_id", movies
            ).items()
        }
        movies = {
            i: fit[1]
            for i, fit in reference_solve_per_key(
                train, "movie_id", "user_id", users
            ).items()
        }
        (train_mse, l2_term), (test_mse, _) = (
            compute_loss_terms(rows, users, movies) for rows in (train, test)
        )
        trace.append(
            (iteration, train_mse**0.5, train_mse + REG * l2_term, test_mse**0.5)
        )
    return trace


def compute_loss_terms(
    ratings: pd.DataFrame, users: dict, movies: dict
) -> tuple[float, float]:
    """Return the MSE and the per-rating mean of the summed squared user and movie vector norms."""
    u = np.array([users[i] for i in ratings.user_id])
    m = np.array([movies[i] for i in ratings.movie_id])
    errors = (u * m).sum(axis=1) - ratings.rating
    return float(np.mean(errors**2)), float((u**2 + m**2).sum(axis=1).mean())


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_fold_in_new_users_matches_reference_least_squares(spark, request, tables):
    inputs = request.getfixturevalue(tables)
    model = inputs.saved_model()
    ratings = inputs.ratings().toPandas()
    users = collect_vectors(model.users)
    movies = collect_vectors(model.movies)
    eligible = ratings[ratings.movie_id.isin(movies) & ~ratings.user_id.isin(users)]

    assert_rows_equal(
        recommenders.fold_in_new_users(spark, inputs.folder),
        [
            (user, *fit)
            for user, fit in reference_solve_per_key(
                eligible, "user_id", "movie_id", movies
            ).items()
        ],
    )


def test_fit_vectors_uses_all_ratings_for_id_spanning_batches_and_partitions(spark):
    rng = np.random.default_rng(0)
    ids = np.where(rng.random(9_000) < 0.5, 5, rng.integers(0, 40, 9_000))
    fixed_factors = rng.normal(size=(9_000, 3))
    ratings = rng.uniform(1, 5, 9_000)
    df = make_df(
        spark,
        "id bigint, vector array<double>, rating double",
        zip(ids, fixed_factors, ratings),
    )

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}):
        assert_rows_equal(
            ridge.fit_vectors(df.repartition(3), "id", REG),
            [
                (key, *reference_solve(fixed_factors[ids == key], ratings[ids == key]))
                for key in range(40)
            ],
        )


def test_warm_start_matches_reference_als(spark, small):
    assert_rows_equal(
        recommenders.warm_start_als(spark, small.folder), reference_als_trace(small, 10)
    )


@pytest.mark.parametrize("fan_in", [3, warm_start.FAN_IN])
def test_multi_block_warm_start_matches_reference_als(odd, monkeypatch, fan_in):
    monkeypatch.setattr(warm_start, "FAN_IN", fan_in)
    monkeypatch.setattr(warm_start, "BLOCK_ROWS", 20)
    _, trace = warm_start.refit(
        odd.ratio_split(), odd.saved_model().movies, 8, iterations=2
    )

    assert_rows_equal(trace, reference_als_trace(odd, 2))


def test_warm_start_without_ratings_returns_null_metrics(empty):
    _, trace = warm_start.refit(
        empty.ratio_split(), empty.saved_model().movies, 8, iterations=2
    )

    assert_rows_equal(trace, [(1, None, None, None), (2, None, None, None)])


def make_skewed_rating_matrix() -> np.ndarray:
    """Return a user-by-movie matrix (0 = unrated). User 0 and movie 0 each have a third of the ratings."""
    rng = np.random.default_rng(0)
    is_rated = rng.random((90, 90)) < 1 / 90
    is_rated[0] = is_rated[:, 0] = True
    return rng.integers(1, 6, is_rated.shape) * is_rated


def reference_als_vectors(
    rating_matrix: np.ndarray, objective: Objective
) -> tuple[np.ndarray, np.ndarray]:
    """Run ALS on the dense rating matrix, solving for movies and then users in each iteration."""
    mean = rating_matrix[rating_matrix > 0].mean()

    def solve_row(row: np.ndarray, factors: np.ndarray) -> np.ndarray:
        weights, targets = (1 + row, row > 0) if objective.implicit else (row > 0, row)
        if objective.biased:
            targets = row - mean - factors[:, 0]
            factors = np.column_stack([np.ones(len(row)), factors[:, 1:]])
        penalty = objective.reg * (row > 0).sum() * np.eye(objective.width)
        weighted = factors.T * weights
        return np.linalg.solve(weighted @ factors + penalty, weighted @ targets)

    users = objective.starting_vectors(np.arange(len(rating_matrix)) << 40)
    for _ in range(objective.iterations):
        movies = np.array([solve_row(row, users) for row in rating_matrix.T])
        users = np.array([solve_row(row, movies) for row in rating_matrix])
    return users, movies


@pytest.mark.parametrize("kind", ["explicit", "implicit", "biased"])
def test_skewed_fit_matches_reference_als_for_any_block_count(spark, kind):
    rating_matrix = make_skewed_rating_matrix()
    rows = [
        (user << 40, movie, rating_matrix[user, movie])
        for user, movie in np.argwhere(rating_matrix)
    ]
    ratings = make_df(spark, "user_id bigint, movie_id bigint, rating double", rows)
    objective = Objective(
        4, 2, REG, seed=42, biased=kind == "biased", implicit=kind == "implicit"
    )

    def fit(layout: dict):
        if objective.biased:
            return fit_biased_mf(ratings, [BiasedMfParams(4, 2, REG)], **layout)[0]
        return AlsTrainer(ratings, objective.implicit, **layout).fit(
            AlsParams(4, 2, REG)
        )

    layouts = [
        {"blocks": 1},
        {"blocks": 4, "hot_pairs": 30},
        {"blocks": 32, "hot_pairs": 3},
    ]
    for model in map_concurrently(spark, fit, layouts):
        for table, expected in zip(
            (model.users, model.movies), reference_als_vectors(rating_matrix, objective)
        ):
            actual = np.array([row.vector for row in sorted(table.collect())])
            assert actual == pytest.approx(expected, abs=1e-4)
