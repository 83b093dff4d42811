"""Incremental updates to the current ratings and their statistics from an incoming batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid_event
from reelrank.operators.cleaning import event_ordering_key

# Sums are stored as fixed-point integers with this scale factor. Unlike floating-point sums they
# can be reversed exactly, so replacing ratings accumulates no rounding error across batches.
UNITS_PER_STAR = 10**12
EXACT_INTEGER_TYPE = "decimal(38,0)"
MOMENT_SCHEMA = f"rating_count bigint, unit_sum {EXACT_INTEGER_TYPE}, unit_square_sum {EXACT_INTEGER_TYPE}"


def winning_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming events that are new or supersede a stored event, with the replaced rating.

    Both inputs have one row per user-movie pair. ``replaced_rating`` is null if the pair had no
    valid rating. The stored table is first filtered to the incoming keys, which avoids shuffling
    it when the batch is small.
    """
    existing = stored.join(incoming, USER_MOVIE_KEY, "left_semi").select(
        *USER_MOVIE_KEY,
        event_ordering_key().alias("rival"),
        F.when(is_valid_event(), F.col("rating")).alias("replaced_rating"),
    )
    joined = incoming.join(existing, USER_MOVIE_KEY, "left")
    return joined.filter(
        F.isnull("rival") | (event_ordering_key() > F.col("rival"))
    ).drop("rival")


def classify_change() -> Column:
    """Return a superseding event's change type, or null if neither old nor new rating is valid."""
    had_rating = F.isnotnull("replaced_rating")
    return (
        F.when(is_valid_event() & had_rating, "updated")
        .when(is_valid_event(), "inserted")
        .when(had_rating, "deleted")
    )


def compute_moment_deltas(superseding_events: DataFrame, key: str) -> DataFrame:
    """Compute the change in rating count, sum and sum of squares for each user or movie."""
    new_rating = F.when(is_valid_event(), F.col("rating"))
    stacked = F.stack(
        F.lit(2), F.lit(1), new_rating, F.lit(-1), F.col("replaced_rating")
    )
    signed_ratings = superseding_events.select(
        key, stacked.alias("sign", "stars")
    ).dropna(subset=["stars"])
    units = F.rint(F.col("stars") * UNITS_PER_STAR).cast("bigint")
    signed_units = (F.col("sign") * units).cast("decimal(14,0)")
    return signed_ratings.groupBy(key).agg(
        F.sum("sign").alias("rating_count"),
        F.sum(signed_units).cast(EXACT_INTEGER_TYPE).alias("unit_sum"),
        F.sum(signed_units * units).cast(EXACT_INTEGER_TYPE).alias("unit_square_sum"),
    )


def sum_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def apply_deltas(stored: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Return the updated totals for the keys present in ``deltas``."""
    previous_totals = stored.join(deltas, keys, "left_semi").select(deltas.columns)
    return sum_by(previous_totals.union(deltas), keys)


def with_mean_and_stddev(moments: DataFrame) -> DataFrame:
    """Add the mean and sample standard deviation, derived from the ``MOMENT_SCHEMA`` columns.

    The sum of squares is centred on the integer part of the mean in exact arithmetic, so identical
    ratings have a standard deviation of exactly 0.
    """
    count = F.when(F.col("rating_count") > 0, F.col("rating_count"))
    integer_mean = F.call_function("div", F.col("unit_sum"), count)
    remainder = F.col("unit_sum") % count
    centred_square_sum = F.col("unit_square_sum") - integer_mean * (
        F.col("unit_sum") + remainder
    )
    squared_deviations = centred_square_sum.cast("double") - F.pow(remainder, 2) / count
    return moments.withColumns(
        {
            "mean_rating": (integer_mean + remainder.cast("double") / count)
            / UNITS_PER_STAR,
            "rating_stddev": F.sqrt(F.try_divide(squared_deviations, count - 1))
            / UNITS_PER_STAR,
        }
    )
