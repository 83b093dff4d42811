"""Test that a hot movie does not skew neighbour score aggregation onto a single task."""

from pyspark.sql import functions as F

from reelrank.models import neighbours
from tests.support import configured, make_df, physical_plan
from tests.traffic import NO_AUTO_BROADCAST_CONF


def test_neighbour_scores_are_partitioned_by_user_into_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "RATINGS_PER_TASK", 500)
    ratings = spark.range(6_000).selectExpr(
        "id AS user_id", "id % 2 AS movie_id", "5D AS rating"
    )
    schema = "movie_id bigint, neighbour_id bigint, similarity double"
    similarities = make_df(spark, schema, [(0, 1, 0.5), (1, 0, 0.5)])

    with configured(spark, NO_AUTO_BROADCAST_CONF):
        recommendations = neighbours.recommend_from_neighbours(ratings, similarities)
        partition_sizes = [
            size
            for _, size in recommendations.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]

        assert "hashpartitioning(movie_id" not in physical_plan(recommendations)
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 700
