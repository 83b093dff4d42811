"""Queries for features, data splits and other model training inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_liked
from reelrank.operators import cleaning, features, splits
from reelrank.operators.joins import union_all
from reelrank.operators.splits import TEST, TRAIN, VALIDATION, filter_splits
from reelrank.queries.inputs import Inputs, create_workspace
from reelrank.session import map_concurrently
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import overwrite_table


def user_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of each user's cleaned ratings."""
    return features.compute_user_statistics(Inputs(spark, sf_dir).ratings())


def movie_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of each movie's cleaned ratings."""
    return features.compute_movie_statistics(Inputs(spark, sf_dir).ratings())


def interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wide fact table: cleaned ratings joined to users, movies and their statistics."""
    inputs = Inputs(spark, sf_dir)
    ratings = materialize(inputs.ratings())
    fact_df = features.build_interactions(
        cleaning.with_calendar_columns(ratings),
        inputs.users(),
        inputs.movies(),
        features.compute_user_statistics(ratings),
        features.compute_movie_statistics(ratings),
    )
    return overwrite_table(
        fact_df, create_workspace(spark, "facts").paths.processed_table("interactions")
    )


def genre_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the catalogue's movies by genre."""
    return features.count_genres(Inputs(spark, sf_dir).movies())


def rating_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cleaned ratings by rating value."""
    return features.compute_rating_distribution(Inputs(spark, sf_dir).ratings())


def movie_genre_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multi-hot encode and count each movie's genres for content-aware models."""
    return features.encode_genres(Inputs(spark, sf_dir).movies())


def user_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each user's demographics as numeric features for content-aware models."""
    return features.encode_demographics(Inputs(spark, sf_dir).users())


def train_only_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute user and movie statistics on the training set only, to avoid data leakage."""
    return features.compute_entity_statistics(Inputs(spark, sf_dir).temporal_train())


def hybrid_feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the 28 leakage-free content features for every train and validation rating."""
    inputs = Inputs(spark, sf_dir)
    holdout = inputs.holdout()
    features_df = features.with_content_features(
        holdout.split,
        features.build_user_content_features(holdout.train, inputs.users()),
        features.build_movie_content_features(holdout.train, inputs.movies()),
    )
    return features_df.select(
        *holdout.split.columns, *features.expand_content_columns()
    )


def implicit_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert train ratings to confidence-weighted positive interactions for the implicit model."""
    return features.compute_implicit_confidence(Inputs(spark, sf_dir).temporal_train())


def ratio_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split cleaned ratings 80/20 by a hash of their ids."""
    return Inputs(spark, sf_dir).ratio_split()


def temporal_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each user's raw ratings by time into 70% train, 15% validation and 15% test."""
    return Inputs(spark, sf_dir).temporal_split()


def seen_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect the movies each user rated in the training set, to exclude from recommendations."""
    return splits.collect_movie_sets(
        Inputs(spark, sf_dir).temporal_train(), ["user_id"], "seen_count"
    )


def relevant_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect the held-out movies each user liked, as ground truth for ranking metrics."""
    liked_df = filter_splits(
        Inputs(spark, sf_dir).temporal_split(), VALIDATION, TEST
    ).filter(is_liked())
    return splits.collect_movie_sets(
        liked_df, ["user_id", "split_name"], "relevant_count"
    )


def dense_id_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map sparse 64-bit ids to contiguous model indexes, with 0 for ids unseen in training."""
    split_df = Inputs(spark, sf_dir).temporal_split()
    return splits.build_dense_index(materialize(split_df.drop("rating", "rated_at")))


def cold_start_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count held-out ratings that cannot be scored as their user or movie is unseen in training."""
    inputs = Inputs(spark, sf_dir)
    ratio_df, temporal_df = map_concurrently(
        spark,
        lambda split_fn: materialize(split_fn().select(*USER_MOVIE_KEY, "split_name")),
        (inputs.ratio_split, inputs.temporal_split),
    )
    holdouts = {
        "ratio_test": (ratio_df, TEST),
        "temporal_validation": (temporal_df, VALIDATION),
        "temporal_test": (temporal_df, TEST),
    }
    return union_all(
        splits.count_cold_start_ratings(
            filter_splits(df, TRAIN), filter_splits(df, split_name)
        ).select(F.lit(holdout_name).alias("holdout"), "*")
        for holdout_name, (df, split_name) in holdouts.items()
    )
