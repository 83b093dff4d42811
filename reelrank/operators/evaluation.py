"""Evaluation metrics: rating errors, ranking quality, coverage and online hit rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import ratio_or_zero
from reelrank.functions.ratings import USER_MOVIE_KEY, is_liked
from reelrank.functions.times import HOUR_SECONDS
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.requests import get_predictions
from reelrank.settings import DEFAULT_K


def rmse(prediction: Column | str = "prediction") -> Column:
    """Aggregate the root mean squared error against ``rating``, skipping null predictions."""
    return F.sqrt(F.avg(F.pow(F.try_subtract(prediction, "rating"), 2)))


def mae(prediction: Column | str = "prediction") -> Column:
    """Aggregate the mean absolute error against ``rating``, skipping null predictions."""
    return F.avg(F.abs(F.try_subtract(prediction, "rating")))


def rating_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE and MAE of ``prediction`` and the scored and skipped counts."""
    return predictions.agg(
        F.count("prediction").alias("scored_rows"),
        F.count_if(F.isnull("prediction")).alias("skipped_rows"),
        rmse().alias("rmse"),
        mae().alias("mae"),
    )


def truncate_lists(
    recommendations: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each user's top ``k`` recommendations, even if the ranks have gaps."""
    return top_k_per_group(
        recommendations, [*by, "user_id"], ["item_rank"], k, "_entry"
    ).drop("_entry")


def precision_at_k(
    recommendations: DataFrame,
    liked: DataFrame,
    k: int = DEFAULT_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute mean precision@k over users with both recommendations and a liked movie.

    Precision is the number of hits ranked up to ``k``, divided by ``k``. This is the lenient
    metric: users without recommendations are excluded rather than counted as misses.
    """
    per_user = _count_hits_per_user(
        recommendations.filter(F.col("item_rank") <= k), liked, by
    )
    totals = _sum_user_metrics(
        per_user, recommendations, by, evaluated_users=F.count("*"), hits=F.sum("hits")
    )
    precision = ratio_or_zero("hits", F.col("evaluated_users") * k)
    return totals.withColumn(f"precision_at_{k}", precision)


def compute_ranking_metrics(
    recommendations: DataFrame,
    liked: DataFrame,
    k: int = DEFAULT_K,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute mean precision, recall and F1 at ``k`` over all users with a liked movie.

    These are the strict metrics used for model selection: users without recommendations score 0,
    and the precision denominator is the length of the truncated list.
    """
    hits = F.col("hits")
    list_length = F.col("listed")
    relevant_count = F.col("relevant")
    totals = _sum_user_metrics(
        _count_hits_per_user(truncate_lists(recommendations, k, by), liked, by),
        recommendations,
        by,
        users_with_list=F.count("*"),
        precision=F.sum(hits / list_length),
        recall=F.sum(hits / relevant_count),
        f1=F.sum(2 * hits / (list_length + relevant_count)),
    )
    evaluated_users = liked.agg(F.count_distinct("user_id")).scalar()
    means = [
        ratio_or_zero(name, "evaluated_users").alias(f"{name}_at_{k}")
        for name in ("precision", "recall", "f1")
    ]
    return totals.withColumn("evaluated_users", evaluated_users).select(
        *by, "evaluated_users", "users_with_list", *means
    )


def _count_hits_per_user(
    recommendations: DataFrame, liked: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count recommendations, distinct hits and liked movies per list, for users with any likes.

    Lists are already truncated, so each is small enough to shuffle as one row. ``liked`` must
    contain distinct user-movie pairs.
    """
    per_list = recommendations.groupBy(*by, "user_id").agg(
        F.count("*").alias("listed"), F.collect_set("movie_id").alias("movie_ids")
    )
    is_hit = F.array_contains("movie_ids", F.col("movie_id"))
    return (
        join_lookup(liked.select(USER_MOVIE_KEY), per_list, "user_id", "inner")
        .groupBy(*by, "user_id", "listed")
        .agg(F.count_if(is_hit).alias("hits"), F.count("*").alias("relevant"))
    )


def _sum_user_metrics(
    per_user: DataFrame,
    recommendations: DataFrame,
    by: Sequence[str],
    **agg_exprs: Column,
) -> DataFrame:
    """Sum per-user metrics, with zeros for ``recommendations`` groups with no evaluated users."""
    totals = per_user.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    if by:
        totals = recommendations.select(*by).distinct().join(totals, list(by), "left")
    return totals.fillna(0, list(agg_exprs))


def compute_coverage(
    recommendations: DataFrame, movies: DataFrame, users: DataFrame, by: str
) -> DataFrame:
    """Compute each model's share of catalogue movies recommended and registered users served."""
    recommended_movies = join_lookup(
        recommendations.select(by, "movie_id").distinct(),
        movies.select("movie_id", F.lit(True).alias("known")),
        "movie_id",
    )
    movie_counts = recommended_movies.groupBy(by).agg(
        F.count("known").alias("recommended_movies"),
        F.count_if(F.isnull("known")).alias("unknown_movies"),
    )
    served_users = join_lookup(
        recommendations.select(by, "user_id").distinct(), users, "user_id", "left_semi"
    )
    user_counts = served_users.groupBy(by).agg(F.count("*").alias("served_users"))
    counts = movie_counts.join(user_counts, by, "left").withColumns(
        {
            "catalogue_movies": movies.agg(F.count("*")).scalar(),
            "registered_users": users.agg(F.count("*")).scalar(),
            "served_users": F.zeroifnull("served_users"),
        }
    )
    return counts.select(
        by,
        "catalogue_movies",
        "recommended_movies",
        "unknown_movies",
        ratio_or_zero("recommended_movies", "catalogue_movies").alias("movie_coverage"),
        "registered_users",
        "served_users",
        ratio_or_zero("served_users", "registered_users").alias("user_coverage"),
    )


def compute_served_hit_rate(request_log: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the hourly share of responses where the user liked a served movie within an hour.

    The one-hour attribution window spans two clock hours. It contains a like if and only if the
    first hour's last like follows the request or the second hour's first like is within the
    window. Likes are pre-aggregated to those two timestamps, so each served movie joins to at most
    one row, however active the user is.
    """
    request_time = F.unix_seconds("requested_at")
    predictions = get_predictions(
        request_log.dropna(subset=["user_id"]),
        "user_id",
        F.col("served.movie_id").alias("movie_ids"),
    )
    served_movies = predictions.select(
        "request_id",
        "fallback",
        "user_id",
        request_time.alias("second"),
        F.floor(request_time / HOUR_SECONDS).alias("hour"),
        F.explode_outer("movie_ids").alias("movie_id"),
    )
    min_time, max_time = request_log.agg(
        F.zeroifnull(F.min(request_time)), F.zeroifnull(F.max(request_time))
    ).first()
    likes = events.filter(
        is_liked() & F.col("rated_at").between(min_time, max_time + HOUR_SECONDS)
    )

    is_hit = (F.col("last_like") > F.col("second")) | (
        F.col("next_hour_like") <= F.col("second") + HOUR_SECONDS
    )
    return (
        join_lookup(
            served_movies, _bucket_likes_by_hour(likes), [*USER_MOVIE_KEY, "hour"]
        )
        .groupBy("request_id", "hour", "fallback")
        .agg(F.bool_or(is_hit).alias("hit"))
        .groupBy(
            F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start"),
            "fallback",
        )
        .agg(F.count("*").alias("predictions"), F.count_if("hit").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("predictions"))
    )


def _bucket_likes_by_hour(likes: DataFrame) -> DataFrame:
    """Return, per user, movie and hour, the last like in that hour and the first in the next."""
    like_time = F.col("rated_at")
    like_hour = F.floor(like_time / HOUR_SECONDS)
    return (
        likes.dropna(subset=USER_MOVIE_KEY)
        .withColumn("hour", F.explode(F.array(like_hour, like_hour - 1)))
        .groupBy(*USER_MOVIE_KEY, "hour")
        .agg(
            F.max(F.when(like_hour == F.col("hour"), like_time)).alias("last_like"),
            F.min(F.when(like_hour > F.col("hour"), like_time)).alias("next_hour_like"),
        )
    )
