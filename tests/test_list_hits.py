"""Test that evaluating recommendation lists does not shuffle their individual entries."""

import re

from reelrank.operators import evaluation
from tests.support import assert_rows_equal, configured, physical_plan
from tests.traffic import NO_AUTO_BROADCAST_CONF


def test_precision_at_k_does_not_shuffle_by_movie_id(spark):
    recommendations = spark.range(500).selectExpr(
        "id div 10 AS user_id",
        "int(id % 10 + 1) AS item_rank",
        "nullif(id % 10, 9) AS movie_id",
    )
    liked = spark.range(120).selectExpr("id div 2 AS user_id", "8 + id % 2 AS movie_id")
    with configured(spark, NO_AUTO_BROADCAST_CONF):
        precision = evaluation.precision_at_k(recommendations, liked)

        assert not re.search(
            r"hashpartitioning\([^)]*movie_id", physical_plan(precision)
        )
        assert_rows_equal(precision, [(50, 50, 0.1)])
