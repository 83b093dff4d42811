"""Rating scale constants and validation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0
LIKED_RATING = 4.0

USER_MOVIE_KEY = ["user_id", "movie_id"]


def is_valid_rating() -> Column:
    """Check that ``rating`` is between one and five stars. Never returns null."""
    return F.col("rating").isNotNull() & F.col("rating").between(MIN_RATING, MAX_RATING)


def has_valid_timestamp() -> Column:
    """Check that ``rated_at`` is a positive Unix timestamp. Never returns null."""
    return F.col("rated_at").isNotNull() & (F.col("rated_at") > 0)


def is_valid_event() -> Column:
    """Check that an event is eligible to be the current rating for its user-movie pair."""
    return is_valid_rating() & has_valid_timestamp()


def is_liked() -> Column:
    """Check that ``rating`` is in range and at least ``LIKED_RATING``."""
    return F.col("rating").between(LIKED_RATING, MAX_RATING)


def clip_to_scale(prediction: Column) -> Column:
    """Clip a non-null prediction to the rating scale."""
    return F.least(F.greatest(prediction, F.lit(MIN_RATING)), F.lit(MAX_RATING))
