"""Shared data splits for training and evaluating model families."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from reelrank.models.base import Recommender
from reelrank.models.descent import ShardedRatings
from reelrank.operators import evaluation, splits
from reelrank.settings import DEFAULT_K, DEFAULT_SEED
from reelrank.sources.scratch import materialize


class Holdout:
    """The train and validation sets of a temporal split, materialized once for all models.

    The test set is excluded. It is reserved for evaluating the champion after deployment.
    """

    def __init__(self, events: DataFrame, seed: int = DEFAULT_SEED):
        self.spark, self.seed = events.sparkSession, seed
        split_df = splits.temporal_split(events).drop("rated_at")
        self.split = materialize(
            splits.filter_splits(split_df, splits.TRAIN, splits.VALIDATION)
        )
        self.train = splits.filter_splits(self.split, splits.TRAIN).drop("split_name")
        self.validation = splits.filter_splits(self.split, splits.VALIDATION).drop(
            "split_name"
        )
        self._prepared: dict[str, object] = {}
        self._preparing = Lock()

    @property
    def shards(self) -> ShardedRatings:
        """The training set, sharded for gradient descent."""
        return self._once("shards", lambda: ShardedRatings(self.train, self.seed))

    @property
    def liked(self) -> DataFrame:
        """Liked user-movie pairs in the validation set, the ground truth for ranking metrics."""
        return self._once(
            "liked", lambda: materialize(splits.get_liked_pairs(self.validation))
        )

    def rating_errors(self, model: Recommender) -> dict:
        """Compute the model's RMSE and MAE on the full validation set."""
        errors = evaluation.rating_errors(model.predict(self.validation)).first()
        return {
            "validation_rows": errors.scored_rows,
            "rmse": errors.rmse,
            "mae": errors.mae,
        }

    def lists(self, model: Recommender) -> DataFrame:
        """Recommend the top-k unseen movies to each user who liked a movie in validation."""
        return model.recommend(DEFAULT_K, users=self.liked, seen=self.train)

    def list_quality(self, recommendations: DataFrame) -> dict:
        """Compute precision, recall and F1 against the liked pairs in the validation set."""
        return (
            evaluation.compute_ranking_metrics(recommendations, self.liked)
            .first()
            .asDict()
        )

    def _once(self, key: str, factory: Callable[[], object]):
        """Compute and cache a value on first use, under a lock as searches run concurrently."""
        with self._preparing:
            if key not in self._prepared:
                self._prepared[key] = factory()
        return self._prepared[key]


def evaluate_on_test(model: Recommender, events: DataFrame) -> dict:
    """Compute a deployed model's error and ranking metrics on the test set, unused in tuning."""
    split_df = materialize(splits.temporal_split(events).drop("seq_no", "rated_at"))
    train, test = (
        splits.filter_splits(split_df, name) for name in (splits.TRAIN, splits.TEST)
    )
    liked_pairs = splits.get_liked_pairs(test)
    recs = model.recommend(DEFAULT_K, users=liked_pairs, seen=train)
    errors = evaluation.rating_errors(model.predict(test)).first()
    return (
        errors.asDict()
        | evaluation.compute_ranking_metrics(recs, liked_pairs).first().asDict()
    )
