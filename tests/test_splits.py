"""Tests for sampling and train/validation/test splits."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from reelrank.operators import splits
from reelrank.queries import ingestion
from reelrank.sources import schemas
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_sorted_rows,
)


def assert_five_percent_sample(sample_count: int, total_count: int) -> None:
    assert abs(sample_count - 0.05 * total_count) <= 5 + 5 * sqrt(0.05 * total_count)


def test_holdout_sizes_round_half_to_even_and_leave_at_least_one_train_row(spark):
    expected_sizes = {
        1: (1, 0, 0),
        2: (1, 1, 0),
        3: (1, 1, 1),
        10: (6, 2, 2),
        30: (22, 4, 4),
        50: (34, 8, 8),
    }
    events = make_df(
        spark,
        schemas.RATINGS,
        [(n, i, 3.0, i) for n in expected_sizes for i in range(n)],
    )
    split_names = (splits.TRAIN, splits.VALIDATION, splits.TEST)

    by_user = splits.temporal_split(events).groupBy("user_id")
    counts_df = by_user.agg(
        *(F.count_if(F.col("split_name") == name) for name in split_names)
    )
    assert_rows_equal(counts_df, [(n, *sizes) for n, sizes in expected_sizes.items()])


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_temporal_split_is_unchanged_when_skewed_users_are_sorted_across_tasks(
    odd, hot_rows
):
    assert_tables_equal(
        splits.temporal_split(odd.events(), hot_rows=hot_rows), odd.temporal_split()
    )


def test_sample_is_a_subset_with_the_expected_fraction_of_ratings(spark, medium):
    sample_df = ingestion.sample_ratings(spark, medium.folder)
    full_df = medium.ratings()

    assert set(collect_sorted_rows(sample_df)) <= set(collect_sorted_rows(full_df))
    assert_five_percent_sample(sample_df.count(), full_df.count())
    test_dfs = (
        splits.filter_splits(splits.ratio_split(df), splits.TEST)
        for df in (sample_df, full_df)
    )
    assert_five_percent_sample(*(df.count() for df in test_dfs))


def test_sampling_is_deterministic_and_independent_across_draws(medium):
    sample_df = splits.sample_ratings(medium.ratings(), 0.05)

    assert_tables_equal(
        splits.sample_ratings(medium.ratings().repartition(7), 0.05), sample_df
    )
    assert_five_percent_sample(
        splits.sample_ratings(sample_df, 0.05, draw="again").count(), sample_df.count()
    )


@pytest.mark.parametrize("fraction", [-1, 0, 1, 2])
def test_fraction_outside_open_unit_interval_keeps_all_rows(odd, fraction):
    assert (
        splits.sample_ratings(odd.ratings(), fraction).count() == odd.ratings().count()
    )
