"""Service audits: the impact of model promotions and the causes of fallback responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import score_sort_key
from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid_event
from reelrank.operators.evaluation import compute_ranking_metrics
from reelrank.operators.joins import join_lookup, union_all
from reelrank.operators.requests import hour_start, get_predictions


def audit_promotions(
    promotions: DataFrame, recommendations: DataFrame, liked: DataFrame
) -> DataFrame:
    """Compare the recommendations before and after each reassignment of the champion alias.

    ``recommendations`` is a stored table with ten movies per ``run_id`` and user, generated once
    per run regardless of how often it was promoted. Only the promotion history (one row per
    promotion) is sorted in a single partition.
    """
    promotion_window = Window.orderBy("moved_at", "move_id")
    run_metrics = compute_ranking_metrics(recommendations, liked, by=["run_id"]).select(
        "run_id", "f1_at_10"
    )
    with_metrics = promotions.join(run_metrics, "run_id", "left").fillna(0, "f1_at_10")
    f1 = score_sort_key("f1_at_10")
    regressed = F.coalesce(f1 < F.lag(f1).over(promotion_window), F.lit(False))

    stacked_runs = F.expr("stack(2, true, run_id, false, previous_run)").alias(
        "is_now", "run_id"
    )
    with_previous_run = promotions.withColumn(
        "previous_run", F.lag("run_id").over(promotion_window)
    )
    per_user = recommendations.groupBy("run_id", "user_id").agg(
        F.collect_list("movie_id").alias("movies")
    )
    current = F.col("now")
    previous = F.col("before")
    is_current = F.col("is_now")
    overlap_count = F.array_size(F.array_intersect(current, previous))
    changes = (
        join_lookup(
            per_user,
            with_previous_run.select("move_id", stacked_runs),
            "run_id",
            "inner",
        )
        .groupBy("move_id", "user_id")
        .agg(
            F.max(F.when(is_current, F.col("movies"))).alias("now"),
            F.max(F.when(~is_current, F.col("movies"))).alias("before"),
        )
        .groupBy("move_id")
        .agg(
            F.count(current).alias("served_users"),
            F.count_if(previous.isNull()).alias("gained_users"),
            F.count_if(current.isNull()).alias("lost_users"),
            F.avg(overlap_count / F.size(previous)).alias("kept_share"),
        )
    )
    count_cols = ["served_users", "gained_users", "lost_users"]
    audited = with_metrics.withColumn("regressed", regressed).join(
        changes, "move_id", "left"
    )
    return audited.fillna(0, count_cols).select(
        "move_id",
        "version_no",
        "run_id",
        *count_cols,
        "kept_share",
        "f1_at_10",
        "regressed",
    )


def count_fallback_causes(
    request_log: DataFrame,
    covered_users: DataFrame,
    events: DataFrame,
    registered_users: DataFrame,
) -> DataFrame:
    """Count fallback responses per hour by the first cause that applies to the user.

    In priority order, the user is covered by a recommendation list or model, rated a movie before
    the request, is only registered, or is unknown. User attributes are aggregated first so that
    the requests, which may be skewed by user, need only one join.
    """
    ratings = events.dropna(subset=USER_MOVIE_KEY).filter(is_valid_event())
    user_sources = [
        covered_users.select("user_id", F.lit(True).alias("is_covered")),
        ratings.select("user_id", "rated_at"),
        registered_users.select("user_id", F.lit(True).alias("is_registered")),
    ]
    min_exprs = (
        F.min(name).alias(name) for name in ("is_covered", "rated_at", "is_registered")
    )
    users = (
        union_all(user_sources, fill_missing=True).groupBy("user_id").agg(*min_exprs)
    )

    rating_micros = F.col("rated_at").cast("decimal(20,0)") * 1_000_000
    cause = (
        F.when(F.col("is_covered"), "list_not_served")
        .when(rating_micros < F.unix_micros("requested_at"), "not_in_model")
        .when(F.col("is_registered"), "no_ratings")
        .otherwise("unknown_user")
    )
    cause_counts = (
        join_lookup(get_predictions(request_log, "user_id"), users, "user_id")
        .groupBy(hour_start(), F.when(F.col("fallback"), cause).alias("cause"))
        .agg(
            F.count("*").alias("fallbacks"),
            F.count_distinct("user_id").alias("affected_users"),
        )
    )
    hourly_total = F.sum("fallbacks").over(Window.partitionBy("hour_start"))
    with_pct = cause_counts.withColumn(
        "fallback_pct", 100 * F.col("fallbacks") / hourly_total
    )
    return with_pct.filter(F.isnotnull("cause"))
