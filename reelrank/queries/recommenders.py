"""Queries for rating predictions and top-k recommendations from each model family."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.models import neighbours, ridge, warm_start
from reelrank.models.als import AlsTrainer
from reelrank.models.base import Recommender
from reelrank.models.baseline import fit_bias_baseline
from reelrank.models.biased_mf import BiasedMfModel, fit_biased_mf
from reelrank.models.factors import EXPORTED_FACTORS, filter_valid_vectors
from reelrank.models.hybrid import fit_out_of_fold_hybrid
from reelrank.models.popularity import popularity_chart, recommend_unseen
from reelrank.operators.features import with_metadata
from reelrank.operators.joins import union_all
from reelrank.operators.splits import TEST, TRAIN, filter_splits
from reelrank.plans import train
from reelrank.plans.families import BIASED_MF, HYBRID, IMPLICIT_ALS, NEURAL, ModelFamily
from reelrank.plans.holdout import Holdout
from reelrank.plans.tracking import Run, Tracker, new_label
from reelrank.queries.inputs import Inputs, create_sink, create_workspace
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import from_records
from reelrank.streaming.ratings import keep_popularity


def popularity_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank training-set movies by mean rating and rating count, and save them with metadata."""
    inputs = Inputs(spark, sf_dir)
    paths = create_workspace(spark, "popularity").paths
    return train.publish_popularity(inputs.ratio_train(), inputs.movies(), paths)


def stream_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the popularity ranking from a stream of rating inserts, updates and deletes."""
    events_df = Inputs(spark, sf_dir).stream("raw_ratings")
    return keep_popularity(
        events_df, create_sink(spark, "live-popularity")
    ).when_caught_up()


def popularity_unseen_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the 10 most popular movies that each user has not rated in the training set."""
    train_df = materialize(
        Inputs(spark, sf_dir).temporal_train().select(*USER_MOVIE_KEY, "rating")
    )
    return recommend_unseen(popularity_chart(train_df), train_df)


def saved_model_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every cleaned rating with the saved factor model, keeping rows with unknown IDs."""
    inputs = Inputs(spark, sf_dir)
    return inputs.saved_model().predict(inputs.ratings().drop("rated_at"))


def saved_model_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the saved model's top 10 movies for each of its users, with metadata."""
    inputs = Inputs(spark, sf_dir)
    paths = create_workspace(spark, "saved-lists").paths
    return train.publish_recommendations(
        inputs.saved_model().recommend(), inputs.movies(), paths
    )


def saved_model_unseen_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved model's top 10 movies per user, excluding those rated in the training set."""
    inputs = Inputs(spark, sf_dir)
    return inputs.saved_model().recommend(seen=inputs.temporal_train())


def approx_unseen_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the exact top-k search by scoring only a fraction of the catalogue per user."""
    inputs = Inputs(spark, sf_dir)
    return inputs.saved_model().recommend_approximately(seen=inputs.temporal_train())


def similar_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbours, based on users who liked both movies."""
    return neighbours.compute_similar_movies(
        materialize(Inputs(spark, sf_dir).ratio_train())
    )


def item_item_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 10 movies per user from the nearest neighbours of the movies they liked."""
    train_df = materialize(Inputs(spark, sf_dir).ratio_train())
    return neighbours.recommend_from_neighbours(
        train_df, neighbours.compute_similar_movies(train_df)
    )


def als_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict test ratings with explicit ALS, dropping cold-start users and movies."""
    split_df = materialize(Inputs(spark, sf_dir).ratio_split())
    predictions_df = (
        AlsTrainer(filter_splits(split_df, TRAIN))
        .fit()
        .predict(filter_splits(split_df, TEST))
    )
    return predictions_df.filter("known_user AND known_movie").select(
        *USER_MOVIE_KEY, "rating", "prediction"
    )


def als_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the explicit ALS top 10 movies for each training-set user, with metadata."""
    inputs = Inputs(spark, sf_dir)
    model = AlsTrainer(materialize(inputs.ratio_train())).fit()
    return with_metadata(model.recommend(), inputs.movies())


def implicit_als_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the implicit ALS top 10 unseen movies for each user with a positive interaction."""
    holdout, model = _fit_on_holdout(IMPLICIT_ALS, spark, sf_dir)
    return model.recommend(seen=holdout.train)


def biased_mf_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict validation ratings with biased matrix factorisation."""
    return _predict_validation_ratings(BIASED_MF, spark, sf_dir)


def biased_mf_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the biased matrix factorisation top 10 unseen movies for each evaluated user."""
    return _recommend_for_validation(BIASED_MF, spark, sf_dir)


def hybrid_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict validation ratings with a factor model corrected by boosted trees on content features."""
    return _predict_validation_ratings(HYBRID, spark, sf_dir)


def hybrid_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the residual hybrid model's top 10 unseen movies for each evaluated user."""
    return _recommend_for_validation(HYBRID, spark, sf_dir)


def out_of_fold_hybrid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict validation ratings with trees fit on the base model's out-of-fold residuals."""
    inputs = Inputs(spark, sf_dir)
    holdout = inputs.holdout()
    hybrid_inputs = inputs.content()

    def fit_base_model(ratings_df: DataFrame) -> BiasedMfModel:
        return fit_biased_mf(ratings_df, [hybrid_inputs.base], holdout.seed)[0]

    model = fit_out_of_fold_hybrid(
        fit_base_model, holdout.train, hybrid_inputs.users, hybrid_inputs.movies
    )
    return model.predict(holdout.validation).drop("known_user")


def neural_cf_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict validation ratings with neural collaborative filtering."""
    return _predict_validation_ratings(NEURAL, spark, sf_dir)


def neural_cf_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the neural model's top 10 unseen movies for each evaluated user."""
    return _recommend_for_validation(NEURAL, spark, sf_dir)


def neural_cf_loss_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log the neural model's per-epoch training loss and return it with a mean predictor's loss."""
    holdout, model = _fit_on_holdout(NEURAL, spark, sf_dir)
    params = asdict(NEURAL.defaults)
    losses = model.epoch_losses()
    run = Run(new_label(), NEURAL.name, "training", params=params, epoch_losses=losses)
    Tracker(spark, create_workspace(spark, "loss-curve")).log([run])
    return from_records(
        spark,
        (epoch | {"constant_loss": holdout.shards.variance} for epoch in model.epochs),
        "epoch_no int, train_rows bigint, constant_loss double, train_loss double",
    )


def _fit_on_holdout(
    family: ModelFamily, spark: SparkSession, sf_dir: str
) -> tuple[Holdout, Recommender]:
    inputs = Inputs(spark, sf_dir)
    holdout = inputs.holdout()
    hybrid_inputs = inputs.content() if family is HYBRID else None
    return holdout, family.fit(holdout, hybrid_inputs)


def _predict_validation_ratings(
    family: ModelFamily, spark: SparkSession, sf_dir: str
) -> DataFrame:
    holdout, model = _fit_on_holdout(family, spark, sf_dir)
    return model.predict(holdout.validation).drop("known_user")


def _recommend_for_validation(
    family: ModelFamily, spark: SparkSession, sf_dir: str
) -> DataFrame:
    holdout, model = _fit_on_holdout(family, spark, sf_dir)
    return holdout.lists(model)


def bias_baseline_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training-set user's and movie's baseline rating: global mean plus damped bias."""
    baseline = fit_bias_baseline(Inputs(spark, sf_dir).temporal_train())
    return union_all(
        biases_df.select(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            "rating_count",
            (baseline.mean + F.col("bias")).alias("baseline_rating"),
        )
        for entity, biases_df in (("user", baseline.users), ("movie", baseline.movies))
    )


def fold_in_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute factor vectors for users missing from the saved model, using only their ratings."""
    inputs = Inputs(spark, sf_dir)
    return ridge.fold_in_users(inputs.saved_model(), inputs.ratings())


def warm_start_als(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warm-start ALS from the saved movie factors, save the model and return its convergence history."""
    inputs = Inputs(spark, sf_dir)
    initial_factors_df = filter_valid_vectors(inputs.table("movie_factors"), "movie_id")
    model, convergence_df = warm_start.refit(
        inputs.ratio_split(), initial_factors_df, EXPORTED_FACTORS
    )
    model.save(create_workspace(spark, "warm-start").paths.factor_model)
    return convergence_df.withColumnRenamed("iteration", "round_no")
