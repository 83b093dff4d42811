"""Test the model-fitting queries on edge-case tables with a reduced number of training steps."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelrank.operators import splits
from reelrank.queries import inputs_sql, recommenders
from reelrank.session import map_concurrently
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import (
    assert_ranked_lists,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)

FAMILY_BY_CONSTANT = {
    "BIASED_MF": "svd",
    "IMPLICIT_ALS": "als",
    "HYBRID": "hybrid",
    "NEURAL": "ncf",
}

VALIDATION_ROWS = f"""
WITH events AS ({inputs_sql.TEMPORAL_SPLIT})
SELECT user_id, seq_no, movie_id, rating,
    movie_id IN (SELECT movie_id FROM events WHERE split_name = 'train') AS known_movie
FROM events WHERE split_name = 'validation'
"""


def list_lengths_sql(user_filter: str, movie_filter: str) -> str:
    """Build SQL that counts unseen movies per user, capped at ten, for the filtered users and movies."""
    return f"""
    WITH events AS ({inputs_sql.TEMPORAL_SPLIT}), pairs AS (
        SELECT * FROM (SELECT DISTINCT user_id FROM events WHERE {user_filter}),
            (SELECT DISTINCT movie_id FROM events WHERE {movie_filter})
    )
    SELECT user_id, least(10, count(*)) AS count
    FROM pairs ANTI JOIN ({inputs_sql.TEMPORAL_TRAIN}) USING (user_id, movie_id) GROUP BY user_id
    """


EVALUATED_LIST_LENGTHS = list_lengths_sql(
    "split_name = 'validation' AND rating >= 4", "split_name = 'train'"
)
IMPLICIT_LIST_LENGTHS = list_lengths_sql(*["split_name = 'train' AND rating >= 3"] * 2)


@pytest.mark.parametrize(
    "query",
    [
        recommenders.biased_mf_predictions,
        recommenders.hybrid_predictions,
        recommenders.out_of_fold_hybrid,
        recommenders.neural_cf_predictions,
    ],
)
def test_all_validation_rows_are_predicted_without_label_leakage(
    spark, odd, tmp_path, query
):
    masked_rating = F.when(
        F.col("split_name") == splits.TRAIN, F.col("rating")
    ).otherwise(5.0)
    masked = odd.temporal_split().select(
        "user_id", "movie_id", masked_rating, "rated_at"
    )
    folders = [
        odd.folder,
        write_tables(
            tmp_path,
            make_edge_case_rows() | {"raw_ratings": collect_sorted_rows(masked)},
        ),
    ]
    predictions, masked_predictions = map_concurrently(
        spark, lambda folder: query(spark, folder), folders
    )

    expected = run_sql(odd.folder, VALIDATION_ROWS)
    valid_predictions = predictions.filter("prediction BETWEEN 1 AND 5")
    assert_tables_equal(valid_predictions.select(expected.column_names), expected)
    assert_tables_equal(masked_predictions.drop("rating"), predictions.drop("rating"))


@pytest.mark.parametrize(
    ("query", "lengths"),
    [
        (recommenders.biased_mf_top_k, EVALUATED_LIST_LENGTHS),
        (recommenders.hybrid_top_k, EVALUATED_LIST_LENGTHS),
        (recommenders.neural_cf_top_k, EVALUATED_LIST_LENGTHS),
        (recommenders.implicit_als_top_k, IMPLICIT_LIST_LENGTHS),
    ],
    ids=["svd", "hybrid", "ncf", "als"],
)
def test_list_length_equals_unseen_movie_count_capped_at_k(spark, odd, query, lengths):
    recommendations = query(spark, odd.folder)

    assert_ranked_lists(recommendations, unseen=odd.temporal_train())
    assert_tables_equal(
        recommendations.groupBy("user_id").count(), run_sql(odd.folder, lengths)
    )
