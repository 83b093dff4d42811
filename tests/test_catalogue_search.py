"""Test approximate search, and that large-catalogue code paths match the small-catalogue results."""

from collections import defaultdict

import numpy as np
import pytest

from reelrank.functions.arrays import to_matrix
from reelrank.models import catalogue, neighbours
from reelrank.models.clustered_search import (
    DEFAULT_BOUND_STDDEVS,
    ClusteredSearch,
    with_clusters,
)
from reelrank.queries import recommenders, recommenders_sql
from tests.support import (
    assert_ranked_lists,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)


def test_sliced_catalogue_recommendations_match_reference_sql(odd, monkeypatch):
    monkeypatch.setattr(catalogue, "SLICE_NUMBERS", 40)
    monkeypatch.setattr(catalogue, "BLOCK_USERS", 5)

    assert_tables_equal(
        odd.saved_model().recommend(seen=odd.temporal_train()),
        run_sql(odd.folder, recommenders_sql.SAVED_MODEL_UNSEEN_TOP_K),
    )


def test_tiled_similar_movies_match_reference_sql(small):
    assert_tables_equal(
        neighbours.compute_similar_movies(small.ratio_train(), tile_movies=200),
        run_sql(small.folder, recommenders_sql.SIMILAR_MOVIES),
    )


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_approximate_top_k_returns_full_lists_with_high_recall(spark, request, tables):
    inputs = request.getfixturevalue(tables)
    recommendations = recommenders.approx_unseen_top_k(spark, inputs.folder)
    exact_rows = collect_sorted_rows(
        run_sql(inputs.folder, recommenders_sql.SAVED_MODEL_UNSEEN_TOP_K)
    )
    exact_scores = defaultdict(list)
    for user, _, _, score in exact_rows:
        exact_scores[user].append(score)

    approx_rows = assert_ranked_lists(recommendations, unseen=inputs.temporal_train())
    assert sorted(row[:2] for row in approx_rows) == sorted(
        row[:2] for row in exact_rows
    )
    assert (
        inputs.saved_model()
        .predict(recommendations)
        .filter("NOT score <=> prediction")
        .isEmpty()
    )
    assert sum(
        score >= min(exact_scores[user]) for user, _, _, score in approx_rows
    ) >= 0.95 * len(approx_rows)


def test_approximate_search_prunes_most_of_the_catalogue(medium):
    model = medium.saved_model()
    tables = model.users, with_clusters(model.movies)
    users, movies = (to_matrix(table.toArrow()["vector"]) for table in tables)
    search = ClusteredSearch(movies, DEFAULT_BOUND_STDDEVS)
    empty_seen = (np.array([], int),) * 2

    probe_mask, _ = search.plan_visits(users, empty_seen, 10)
    assert (probe_mask @ search.sizes).sum() < 0.2 * len(users) * len(movies)
