"""Tests of holdout accuracy and recommendation invariants for each model family's defaults."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.models.baseline import fit_bias_baseline
from reelrank.models.loading import load_model
from reelrank.operators.evaluation import rmse
from reelrank.operators.ordering import top_k_per_group
from reelrank.plans.families import FAMILIES
from reelrank.queries import recommenders
from reelrank.session import map_concurrently
from tests.support import (
    assert_ranked_lists,
    assert_tables_equal,
    make_df,
    collect_sorted_rows,
)

UNKNOWN_MOVIE_IDS = (-101, -102)


@pytest.fixture(scope="module")
def holdout(medium):
    return medium.holdout()


@pytest.fixture(scope="module")
def models(spark, medium, holdout):
    def fit(name: str):
        return FAMILIES[name].fit(holdout, medium.content())

    return dict(zip(FAMILIES, map_concurrently(spark, fit, FAMILIES)))


def compute_mean_rating(ratings) -> float:
    return ratings.agg(F.avg("rating")).first()[0]


def error_ratio_to_baseline(predictions, train_df) -> float:
    """Return the RMSE of the predictions divided by the RMSE of predicting the training mean."""
    return predictions.agg(rmse() / rmse(F.lit(compute_mean_rating(train_df)))).first()[
        0
    ]


def compute_rating_lift(recommendations, train_df) -> float:
    """Return the mean rating of the recommended movies minus the global training mean."""
    movie_means = train_df.groupBy("movie_id").agg(F.avg("rating").alias("rating"))
    return compute_mean_rating(
        recommendations.join(movie_means, "movie_id")
    ) - compute_mean_rating(train_df)


@pytest.mark.parametrize("family", ["svd", "hybrid", "ncf"])
def test_predictions_beat_mean_baseline_by_ten_percent(holdout, models, family):
    predictions = models[family].predict(holdout.validation)

    assert (
        predictions.where("prediction BETWEEN 1 AND 5").count()
        == holdout.validation.count()
    )
    assert error_ratio_to_baseline(predictions, holdout.train) <= 0.9


@pytest.mark.parametrize("family", ["svd", "hybrid", "ncf"])
def test_every_evaluated_user_gets_ten_highly_rated_unseen_movies(
    holdout, models, family
):
    recommendations = holdout.lists(models[family])
    num_evaluated_users = holdout.liked.select("user_id").distinct().count()

    assert (
        len(assert_ranked_lists(recommendations, unseen=holdout.train))
        == 10 * num_evaluated_users
    )
    assert compute_rating_lift(recommendations, holdout.train) >= 0.3


def test_svd_and_hybrid_beat_bias_baseline(holdout, models):
    predictors = fit_bias_baseline(holdout.train), models["svd"], models["hybrid"]
    baseline_rmse, *model_rmses = (
        holdout.rating_errors(model)["rmse"] for model in predictors
    )

    assert max(model_rmses) < baseline_rmse


def test_boosting_on_out_of_fold_residuals_improves_base_model(spark, medium):
    predictions = recommenders.out_of_fold_hybrid(spark, medium.folder)
    hybrid_rmse, base_rmse = predictions.agg(
        rmse(), rmse(F.col("base_prediction"))
    ).first()

    assert hybrid_rmse < base_rmse


def test_implicit_als_recommends_relevant_holdout_movies(holdout, models):
    recommendations = models["als"].recommend(seen=holdout.train)
    num_interacting_users = (
        holdout.train.where("rating >= 3").select("user_id").distinct().count()
    )

    assert (
        len(assert_ranked_lists(recommendations, unseen=holdout.train))
        == 10 * num_interacting_users
    )
    assert holdout.list_quality(recommendations)["f1_at_10"] >= 0.02


@pytest.mark.parametrize("family", FAMILIES)
def test_recommendation_scores_match_brute_force_top_k(holdout, models, family):
    model = models[family]
    users = holdout.liked.select("user_id").distinct().sort("user_id").limit(5)
    pairs = users.crossJoin(holdout.train.select("movie_id").distinct())
    top_k_df = top_k_per_group(
        model.predict(pairs), ["user_id"], [F.desc("prediction")], 10
    )
    joined_pdf = (
        model.recommend(users=users).join(top_k_df, ["user_id", "item_rank"]).toPandas()
    )

    assert len(joined_pdf) == 50
    assert np.minimum(joined_pdf.score, 5).to_numpy() == pytest.approx(
        joined_pdf.prediction, abs=1e-5
    )


@pytest.mark.parametrize("family", ["svd", "hybrid", "ncf"])
def test_unknown_movies_are_flagged_and_get_the_same_prediction(
    spark, holdout, models, family
):
    user_id = holdout.train.first().user_id
    pairs = make_df(
        spark,
        "user_id bigint, movie_id bigint",
        [(user_id, movie_id) for movie_id in UNKNOWN_MOVIE_IDS],
    )

    first, second = models[family].predict(pairs).drop("movie_id").collect()
    assert first == second
    assert first.known_user and not first.known_movie and 1 <= first.prediction <= 5


@pytest.mark.parametrize("family", FAMILIES)
def test_save_load_round_trip_preserves_predictions(
    spark, holdout, models, family, tmp_path
):
    models[family].save(str(tmp_path))

    assert_tables_equal(
        load_model(spark, str(tmp_path)).predict(holdout.validation),
        models[family].predict(holdout.validation),
    )


def test_hybrid_prediction_is_svd_prediction_plus_correction(holdout, models):
    hybrid_df, base_df = (
        models[name].predict(holdout.validation) for name in ("hybrid", "svd")
    )
    hybrid_pdf = hybrid_df.toPandas()

    assert collect_sorted_rows(
        hybrid_df.select("user_id", "seq_no", "base_prediction")
    ) == collect_sorted_rows(base_df.select("user_id", "seq_no", "prediction"))
    assert (
        hybrid_pdf.prediction
        == (hybrid_pdf.base_prediction + hybrid_pdf.correction).clip(1, 5)
    ).all()


def test_neural_loss_decreases_below_mean_baseline(holdout, models):
    losses = models["ncf"].epoch_losses()

    assert len(losses) == 15
    assert losses[-1] < min(losses[0], 0.9 * holdout.shards.variance)


def test_explicit_als_predicts_all_scorable_rows_and_beats_mean_baseline(spark, medium):
    predictions = recommenders.als_predictions(spark, medium.folder)
    train_df = medium.ratio_train()
    test_df = medium.ratio_split().where("split_name = 'test'")
    scorable_df = test_df.join(train_df, "user_id", "left_semi").join(
        train_df, "movie_id", "left_semi"
    )

    assert_tables_equal(
        predictions.drop("prediction"), scorable_df.select(train_df.columns)
    )
    assert error_ratio_to_baseline(predictions, train_df) <= 0.9


def test_explicit_als_gives_every_train_user_ten_highly_rated_movies(spark, medium):
    recommendations = recommenders.als_top_k(spark, medium.folder)
    train_df = medium.ratio_train()

    assert (
        len(assert_ranked_lists(recommendations))
        == 10 * train_df.select("user_id").distinct().count()
    )
    assert compute_rating_lift(recommendations, train_df) >= 0.3
