"""Clean and deduplicate raw ratings, movies and users to one row per key.

Duplicates are resolved by a total ordering, so results are deterministic regardless of how the
input is stored or partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid_event
from reelrank.functions.times import MAX_EPOCH_SECONDS, utc_date
from reelrank.operators.ordering import first_per_group

# Catalogue format: titles end in "(year)", and genres are pipe-delimited.
YEAR_SUFFIX_PATTERN = r"\(([0-9]{4})\)\z"
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
NO_GENRES = "(no genres listed)"

# Valid user profile values, and the placeholder for invalid strings.
GENDERS = ("M", "F")
AGE_RANGE = (1, 120)
ZIP_CODE_PREFIX_PATTERN = r"\A[0-9]{5}"
UNKNOWN = "unknown"


def event_ordering_key() -> Column:
    """Return the event sort key: timestamp, then rating, with nulls lowest and NaN highest."""
    return F.struct("rated_at", "rating")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per user-movie pair, valid or not. Supports batch and streaming."""
    return (
        events.dropna(subset=USER_MOVIE_KEY)
        .groupBy(USER_MOVIE_KEY)
        .agg(F.max(event_ordering_key()).alias("latest"))
        .select(*USER_MOVIE_KEY, "latest.rating", "latest.rated_at")
    )


def get_current_ratings(events: DataFrame) -> DataFrame:
    """Return the latest event per user-movie pair, if it is valid.

    Validation deliberately follows deduplication: an invalid latest event deletes the rating
    rather than restoring an older one.
    """
    return get_latest_events(events).filter(is_valid_event())


def with_calendar_columns(ratings: DataFrame) -> DataFrame:
    """Add the UTC timestamp, year and month of each rating; all are null after the year 9999."""
    seconds = F.when(F.col("rated_at") <= MAX_EPOCH_SECONDS, F.col("rated_at"))
    return ratings.withColumns(
        {
            "rating_datetime": F.timestamp_seconds(seconds),
            "rating_year": F.year(utc_date(seconds)),
            "rating_month": F.month(utc_date(seconds)),
        }
    )


def clean_ratings(events: DataFrame) -> DataFrame:
    """Build the processed ratings table: current ratings with calendar columns."""
    return with_calendar_columns(get_current_ratings(events))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Drop untitled movies, deduplicate, and parse the release year, clean title and genres."""
    with_title = movies.dropna(subset=["movie_id", "title"])
    deduplicated = first_per_group(
        with_title, ["movie_id"], ["title", F.asc_nulls_last("genres")]
    )

    year = F.regexp_extract("title", YEAR_SUFFIX_PATTERN, 1).try_cast("int")
    title_without_year = F.rtrim(
        F.regexp_replace("title", YEAR_SUFFIX_PATTERN, ""), F.lit(ASCII_WHITE_SPACE)
    )
    clean_title = F.when(year.isNotNull(), title_without_year).otherwise(F.col("title"))
    genre_array = F.when(F.col("genres") == NO_GENRES, F.array()).otherwise(
        F.split("genres", r"\|")
    )
    return deduplicated.select(
        "movie_id",
        "title",
        "genres",
        year.alias("release_year"),
        year.isNull().alias("release_year_missing"),
        F.trim(clean_title).alias("clean_title"),
        genre_array.alias("genre_array"),
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Deduplicate user profiles and replace missing or invalid demographics with defaults."""
    sort_order = [
        F.asc_nulls_last(name) for name in ("gender", "age", "occupation", "zip_code")
    ]
    deduplicated = first_per_group(
        users.dropna(subset=["user_id"]), ["user_id"], sort_order
    )

    gender, age = F.col("gender"), F.col("age")
    zip_code = F.regexp_substr("zip_code", F.lit(ZIP_CODE_PREFIX_PATTERN))
    return deduplicated.select(
        "user_id",
        F.when(gender.isin(*GENDERS), gender).otherwise(UNKNOWN).alias("gender"),
        F.when(age.between(*AGE_RANGE), age).otherwise(0).alias("age"),
        F.zeroifnull("occupation").alias("occupation"),
        F.coalesce(zip_code, F.lit(UNKNOWN)).alias("zip_code"),
    )
