"""Damped user and movie biases: the simple personalised baseline every model must outperform."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import hash_bucket
from reelrank.functions.ratings import USER_MOVIE_KEY, clip_to_scale
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import HOT_GROUP_ROWS, find_hot_groups
from reelrank.session import shuffle_partitions
from reelrank.sources.scratch import cached, materialize, release

DAMPING = {"movie": 10, "user": 15}
UNSALTED = -1


@dataclass(frozen=True)
class BiasBaseline:
    """Fitted bias model. ``users`` and ``movies`` have an id, a ``rating_count`` and a ``bias``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a clipped ``prediction`` column. Unknown users and movies have zero bias."""
        with_biases = _join_bias(
            _join_bias(pairs, self.users, "user"), self.movies, "movie"
        )
        rating = self.mean + F.zeroifnull("user_bias") + F.zeroifnull("movie_bias")
        return with_biases.select(
            *pairs.columns, clip_to_scale(rating).alias("prediction")
        )


def fit_bias_baseline(
    train: DataFrame, iterations: int = 10, hot_rows: int = HOT_GROUP_ROWS
) -> BiasBaseline:
    """Fit the baseline by alternately updating movie and user biases, starting from 0.

    Duplicate pairs are aggregated and the result is partitioned by user once. User biases are then
    computed within each partition, so an iteration shuffles only partial sums: per movie, and per
    hot user. Hot users have more than ``hot_rows`` pairs and are salted across all partitions.
    """
    n_partitions = shuffle_partitions(train.sparkSession)
    pair_totals = materialize(
        train.groupBy(USER_MOVIE_KEY).agg(
            F.count("*").alias("rows"), F.sum("rating").alias("stars")
        )
    )
    mean = pair_totals.agg(F.sum("stars") / F.sum("rows")).first()[0] or 0.0
    hot_users = find_hot_groups(pair_totals, "user_id", hot_rows)
    salted = pair_totals.withColumn("salt", F.lit(UNSALTED))
    if hot_users is not None:
        salt = F.nvl2("count", hash_bucket("movie_id", n_partitions), F.lit(UNSALTED))
        salted = (
            join_lookup(pair_totals, hot_users, "user_id")
            .withColumn("salt", salt)
            .drop("count")
        )
    centred = salted.withColumn("excess", F.col("stars") - F.col("rows") * mean)

    partition_keys = ["user_id", "salt"]
    with cached(
        centred.repartition(n_partitions, *partition_keys).sortWithinPartitions(
            partition_keys
        )
    ) as pairs:
        movies = materialize(_compute_biases(pairs, "movie", F.lit(0.0)))
        for _ in range(iterations - 1):
            with_biases = _with_user_bias(
                _join_bias(pairs, movies, "movie"), hot_users is not None
            )
            previous, movies = movies, materialize(
                _compute_biases(with_biases, "movie", F.col("user_bias"))
            )
            release(previous)
        users = _compute_biases(
            _join_bias(pairs, movies, "movie"), "user", F.col("movie_bias")
        )
        return BiasBaseline(mean, materialize(users), movies)


def _residual_sum(other_bias: Column) -> Column:
    return F.sum(F.col("excess") - F.col("rows") * other_bias)


def _compute_biases(pairs: DataFrame, side: str, other_bias: Column) -> DataFrame:
    bias = _residual_sum(other_bias) / (DAMPING[side] + F.sum("rows"))
    return pairs.groupBy(f"{side}_id").agg(
        F.sum("rows").alias("rating_count"), bias.alias("bias")
    )


def _with_user_bias(pairs: DataFrame, has_hot_users: bool) -> DataFrame:
    window = Window.partitionBy("user_id", "salt")
    movie_bias = F.col("movie_bias")
    local_bias = _residual_sum(movie_bias).over(window) / (
        DAMPING["user"] + F.sum("rows").over(window)
    )
    if not has_hot_users:
        return pairs.withColumn("user_bias", local_bias)
    hot_user_biases = _compute_biases(
        pairs.filter(F.col("salt") != UNSALTED), "user", movie_bias
    )
    joined = _join_bias(
        pairs.withColumn("in_place", local_bias), hot_user_biases, "user"
    )
    return joined.withColumn("user_bias", F.coalesce("user_bias", "in_place"))


def _join_bias(df: DataFrame, biases: DataFrame, side: str) -> DataFrame:
    key = f"{side}_id"
    return join_lookup(df, biases.select(key, F.col("bias").alias(f"{side}_bias")), key)
