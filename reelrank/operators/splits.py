"""Deterministic sampling and train/test splits, reproducible on any cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import ratio_or_zero
from reelrank.functions.ratings import USER_MOVIE_KEY, is_liked, is_valid_rating
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import (
    HOT_GROUP_ROWS,
    with_group_row_number,
    with_global_row_number,
)
from reelrank.settings import DEFAULT_SEED

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

SAMPLE_BUCKETS = 2**40
SPLIT_BUCKETS = 1_000
SHARE_PRECISION = 10_000


def is_sampling(fraction: float) -> bool:
    """Return whether ``fraction`` enables sampling. Values outside (0, 1) keep all rows."""
    return 0 < fraction < 1


def sample_ratings(
    ratings: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    draw: str = "preprocess",
) -> DataFrame:
    """Sample user-movie pairs with probability ``fraction``.

    Selection is based on a hash of the pair's ids, salted with ``draw``. Different ``draw`` values
    give independent samples, so a sample can itself be subsampled.
    """
    if not is_sampling(fraction):
        return ratings
    bucket = F.pmod(
        F.xxhash64(F.lit(draw), F.lit(seed), *USER_MOVIE_KEY), F.lit(SAMPLE_BUCKETS)
    )
    return ratings.filter(bucket < int(fraction * SAMPLE_BUCKETS))


def ratio_split(
    ratings: DataFrame, train_share: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each user-movie pair to train or test by the MD5 digest of ``user:movie:seed``."""
    digest = F.md5(F.concat_ws(":", *USER_MOVIE_KEY, F.lit(seed)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS
    split_name = F.when(bucket < round(train_share * SPLIT_BUCKETS), TRAIN).otherwise(
        TEST
    )
    return ratings.select(*USER_MOVIE_KEY, "rating", split_name.alias("split_name"))


def temporal_split(
    events: DataFrame,
    validation_share: float = 0.15,
    test_share: float = 0.15,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Split each user's history chronologically into train, validation and test sets.

    Incomplete events and out-of-range ratings are dropped, but duplicates and re-ratings are kept.
    ``seq_no`` numbers each user's events in time order. Every user gets at least one train row, and
    validation is filled before test.
    """
    valid_events = events.select(*USER_MOVIE_KEY, "rating", "rated_at").filter(
        is_valid_rating()
        & F.isnotnull("user_id")
        & F.isnotnull("movie_id")
        & F.isnotnull("rated_at")
    )
    numbered = with_group_row_number(
        valid_events,
        "user_id",
        ["rated_at", "movie_id", "rating"],
        "seq_no",
        "history",
        hot_rows,
    )
    validation_rows = _holdout_row_count(validation_share)
    test_rows = _holdout_row_count(test_share)
    train_rows = F.greatest(F.lit(1), F.col("history") - validation_rows - test_rows)
    split_name = (
        F.when(F.col("seq_no") <= train_rows, TRAIN)
        .when(F.col("seq_no") <= train_rows + validation_rows, VALIDATION)
        .otherwise(TEST)
    )
    return numbered.select(
        "user_id",
        "seq_no",
        "movie_id",
        "rating",
        "rated_at",
        split_name.alias("split_name"),
    )


def _holdout_row_count(share: float) -> Column:
    """Return ``share`` of the user's event count, rounded half to even and at least 1.

    The share is scaled to an integer first so that .5 ties are exact.
    """
    unrounded = F.col("history") * round(share * SHARE_PRECISION) / SHARE_PRECISION
    return F.greatest(F.lit(1), F.rint(unrounded).cast("bigint"))


def filter_splits(split: DataFrame, *names: str) -> DataFrame:
    """Return the rows that belong to the named splits."""
    return split.filter(F.col("split_name").isin(*names))


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return distinct user-movie pairs liked at least once, used as ground truth for ranking."""
    return ratings.filter(is_liked()).select(USER_MOVIE_KEY).distinct()


def collect_movie_sets(
    ratings: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Collect each group's distinct movie ids into a sorted array for export.

    Ids are deduplicated before the shuffle, so array size is bounded by the number of movies.
    """
    movie_sets = ratings.groupBy(keys).agg(
        F.sort_array(F.collect_set("movie_id")).alias("movie_ids")
    )
    return movie_sets.select(
        *keys, F.size("movie_ids").cast("bigint").alias(count_col), "movie_ids"
    )


def build_dense_index(split: DataFrame) -> DataFrame:
    """Index users by id and train movies by first appearance; movies not in train get index 0."""
    in_train = F.col("split_name") == TRAIN
    users = with_global_row_number(
        split.select("user_id").distinct(), ["user_id"], "dense_index"
    )
    first_seen = F.min(F.when(in_train, F.struct("user_id", "seq_no"))).alias(
        "first_seen"
    )
    movies = with_global_row_number(
        split.groupBy("movie_id").agg(first_seen),
        [F.asc_nulls_last("first_seen"), "movie_id"],
        "position",
    )
    movie_index = F.when(F.isnotnull("first_seen"), F.col("position")).otherwise(0)
    return users.select(
        F.lit("user").alias("entity"),
        F.col("user_id").alias("entity_id"),
        "dense_index",
    ).union(movies.select(F.lit("movie"), "movie_id", movie_index))


def count_cold_start_ratings(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return one row counting held-out ratings by whether their user and movie appear in train."""
    flagged = held_out.select(USER_MOVIE_KEY)
    for key in USER_MOVIE_KEY:
        train_ids = train.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        flagged = join_lookup(flagged, train_ids, key)
    user_known = F.isnotnull("known_user_id")
    movie_known = F.isnotnull("known_movie_id")
    return flagged.agg(
        F.count("*").alias("held_out_rows"),
        F.count_if(user_known & movie_known).alias("both_known"),
        F.count_if(~user_known & movie_known).alias("only_user_unknown"),
        F.count_if(user_known & ~movie_known).alias("only_movie_unknown"),
        F.count_if(~user_known & ~movie_known).alias("both_unknown"),
        ratio_or_zero(F.count_if(~(user_known & movie_known)), F.count("*")).alias(
            "cold_share"
        ),
    )
