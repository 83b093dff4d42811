"""Train the item-item model and register it as a candidate alongside the production model."""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.als import AlsParams, AlsTrainer
from reelrank.models.neighbours import (
    DEFAULT_NUM_NEIGHBOURS,
    NeighbourModel,
    compute_similar_movies,
)
from reelrank.models.popularity import SERVING_TIES, popularity_chart
from reelrank.operators import evaluation, splits
from reelrank.operators.quality import row_counts
from reelrank.plans.preprocess import read_processed
from reelrank.plans.serve import publish_lists
from reelrank.plans.tracking import Run, Tracker, new_label
from reelrank.session import map_concurrently
from reelrank.settings import DEFAULT_K, Settings
from reelrank.sources import filesystem
from reelrank.sources.scratch import materialize

FAMILY, STAGE = "item_item", "experiment"


def run_item_item_experiment(
    spark: SparkSession, settings: Settings, label: str | None = None
) -> dict:
    """Fit, evaluate, save, log and register the model. Serving and the champion are unaffected."""
    paths = settings.paths
    training = settings.training
    ratings, movies = (
        read_processed(spark, paths, name) for name in ("ratings", "movies")
    )
    split = materialize(
        splits.ratio_split(ratings, training.train_share, settings.seed)
    )
    train = splits.filter_splits(split, splits.TRAIN).drop("split_name")
    liked_pairs = materialize(
        splits.get_liked_pairs(splits.filter_splits(split, splits.TEST))
    )
    params = {
        "neighbours": DEFAULT_NUM_NEIGHBOURS,
        "train_share": training.train_share,
        "seed": settings.seed,
    }
    run = Run(label or new_label(), FAMILY, STAGE, params=params)

    start_time = time.perf_counter()
    model = NeighbourModel(train, materialize(compute_similar_movies(train)))
    metrics = {"train_seconds": time.perf_counter() - start_time}
    recs = materialize(model.recommend())
    metrics |= _measure_coverage(model, recs) | _compare_precision_to_baselines(
        recs, train, liked_pairs, settings
    )

    tracker = Tracker(spark, settings)
    model.save(paths.run_model(tracker.run_id(run)))
    publish_lists(recs.withColumn("model_name", F.lit(FAMILY)), movies, paths)
    filesystem.update_json(spark, paths.metrics, {FAMILY: metrics})
    tracker.log([replace(run, metrics=metrics)])
    tracker.register(run)
    return metrics


def _measure_coverage(model: NeighbourModel, recs: DataFrame) -> dict:
    metrics = row_counts(
        {
            "neighbour_rows": model.movies,
            "recommendation_rows": recs,
            "served_users": recs.select("user_id").distinct(),
            "train_users": model.users.select("user_id").distinct(),
            "listed_movies": recs.select("movie_id").distinct(),
            "train_movies": model.users.select("movie_id").distinct(),
        }
    )
    metrics["fallback_users"] = metrics.pop("train_users") - metrics["served_users"]
    metrics["movie_coverage"] = metrics.pop("listed_movies") / max(
        metrics.pop("train_movies"), 1
    )
    return metrics


def _compare_precision_to_baselines(
    recs: DataFrame, train: DataFrame, liked_pairs: DataFrame, settings: Settings
) -> dict:
    """Compute precision@10 for the model and for the popularity and ALS baselines.

    The baselines generate recommendations only for the users being evaluated.
    """
    training = settings.training
    eval_users = (
        train.select("user_id").distinct().join(liked_pairs, "user_id", "left_semi")
    )
    top_movies = popularity_chart(train, SERVING_TIES).filter(
        F.col("pop_rank") <= DEFAULT_K
    )
    entries = top_movies.agg(
        F.collect_list(F.struct(F.col("pop_rank").alias("item_rank"), "movie_id"))
    )
    params = AlsParams(training.n_factors, training.n_iterations, training.reg)
    recs_by_model = {
        FAMILY: recs,
        "popularity": eval_users.withColumn("entries", entries.scalar()).select(
            "user_id", F.inline("entries")
        ),
        "als": AlsTrainer(train, seed=settings.seed)
        .fit(params)
        .recommend(users=liked_pairs),
    }

    def evaluate_model(name: str) -> dict:
        return (
            evaluation.precision_at_k(recs_by_model[name], liked_pairs).first().asDict()
        )

    results = dict(
        zip(
            recs_by_model,
            map_concurrently(train.sparkSession, evaluate_model, recs_by_model),
        )
    )
    precisions = {
        f"{name}_precision_at_10": results[name]["precision_at_10"]
        for name in recs_by_model
    }
    return precisions | {"evaluated_users": results[FAMILY]["evaluated_users"]}
