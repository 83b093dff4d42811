"""Test that operators handle a hot key with a third of the rows and read only the data they need."""

from pyspark.sql import functions as F

from reelrank.models.baseline import fit_bias_baseline
from reelrank.models.neighbours import recommend_from_neighbours, compute_similar_movies
from reelrank.operators import monitoring, ordering, serving
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import (
    top_k_per_group,
    with_group_row_number,
    with_global_row_number,
)
from reelrank.queries.recommenders_sql import ITEM_ITEM_TOP_K
from reelrank.sources import schemas
from reelrank.sources.tables import from_records
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    configured,
    physical_plan,
    run_sql,
)

NUM_ROWS = 60_000
# Lower Spark's size thresholds so that small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    return spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key)


def max_rows_per_task(df) -> int:
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.hash(*df.columns))
    )
    return max(count for _, count, _ in partition_stats.collect())


def test_lookup_join_splits_hot_key_against_unmaterialized_aggregate(spark):
    with configured(spark, LARGE_SCALE_CONF):
        facts = make_skewed_df(spark)
        joined = join_lookup(facts, facts.groupBy("key").count(), "key")

        assert max_rows_per_task(joined) < NUM_ROWS / 6
        assert joined.filter(F.col("count") == NUM_ROWS / 3).count() == NUM_ROWS / 3


def test_group_row_number_splits_hot_group_across_tasks(spark):
    with configured(spark, LARGE_SCALE_CONF):
        numbered = with_group_row_number(
            make_skewed_df(spark), "key", ["id"], "place", "size", 1_000
        )

        assert max_rows_per_task(numbered) < NUM_ROWS / 6
        assert_rows_equal(
            numbered.filter("key = -1").select("id", "place", "size"),
            [(3 * i, i + 1, NUM_ROWS // 3) for i in range(NUM_ROWS // 3)],
        )


def test_hot_group_stays_distributed_below_aqe_skew_threshold(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered = with_group_row_number(
            make_skewed_df(spark), "key", ["id"], "place", "size", 1_000
        )

        assert max_rows_per_task(numbered.filter("size > 1000")) < NUM_ROWS / 6


def test_many_hot_groups_all_bypass_window_function(spark, monkeypatch):
    numbered_by_window = ordering._numbered_by_window
    window_row_counts = []

    def window_spy(df, *args):
        window_row_counts.append(df.count())
        return numbered_by_window(df, *args)

    monkeypatch.setattr(ordering, "_numbered_by_window", window_spy)
    df = spark.range(6_002).withColumn("key", F.floor(F.col("id") / 4))
    numbered = with_group_row_number(df, "key", ["id"], "place", "size", hot_rows=3)

    assert window_row_counts == [2]
    assert numbered.filter("place = id % 4 + 1").count() == 6_002


def test_hot_user_requests_are_split_across_tasks(spark):
    requests = (
        make_skewed_df(spark)
        .toDF("request_id", "user_id")
        .withColumn("effective_k", F.lit(10))
    )
    record = {"user_id": -1, "item_rank": 1, "movie_id": 1}
    stored_lists = from_records(spark, [record], schemas.RECOMMENDATIONS)
    popularity = from_records(spark, [], schemas.POPULARITY)

    with configured(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": False}
    ):
        selected_lists = serving.choose_lists(
            requests, stored_lists.limit(0), stored_lists, popularity, max_k=50
        )

        assert max_rows_per_task(selected_lists) < NUM_ROWS / 6
        assert selected_lists.filter("NOT fallback").count() == NUM_ROWS / 3


def test_biases_are_unchanged_when_hot_users_are_split(odd):
    expected = fit_bias_baseline(odd.temporal_train(), iterations=3)
    actual = fit_bias_baseline(odd.temporal_train(), iterations=3, hot_rows=8)

    assert_tables_equal(actual.users, expected.users)
    assert_tables_equal(actual.movies, expected.movies)


def test_neighbour_recommendations_are_unchanged_when_hot_users_are_split(odd):
    train = odd.ratio_train()

    assert_tables_equal(
        recommend_from_neighbours(train, compute_similar_movies(train), hot_rows=8),
        run_sql(odd.folder, ITEM_ITEM_TOP_K),
    )


def test_global_row_number_has_no_gaps_with_many_duplicate_rows(spark):
    with configured(spark, LARGE_SCALE_CONF):
        keys = make_skewed_df(spark).select("key")
        numbered = with_global_row_number(keys, ["key"], "place")

        sorted_keys = sorted(row.key for row in keys.collect())
        assert_rows_equal(numbered.select("place", "key"), enumerate(sorted_keys, 1))


def test_top_k_limit_is_applied_before_shuffle(spark):
    plan = physical_plan(top_k_per_group(make_skewed_df(spark), ["key"], ["id"], 10))

    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_rating_deduplication_uses_one_shuffle_with_partial_aggregation(small):
    _, before_shuffle = physical_plan(small.ratings()).split("Exchange")

    assert "partial_max" in before_shuffle


def test_latency_query_prunes_served_column_and_pushes_down_filter(small):
    scan = physical_plan(monitoring.latency_p95(small.requests())).split("FileScan")[-1]

    assert "served" not in scan
    assert "PushedFilters: [IsNotNull(latency_s)" in scan
