"""Rating statistics, content features and the wide fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_liked
from reelrank.operators.joins import broadcast_if_few_bytes, join_lookup

# Genres that are encoded as indicator columns.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
GENRE_FLAGS = {
    "genre_" + genre.lower().translate(str.maketrans("-", "_", "'")): genre
    for genre in GENRES
}

STATISTICS = ("rating_count", "mean_rating", "rating_stddev")
USER_FEATURES = (
    "gender_is_male",
    "age",
    "occupation",
    *(f"user_{name}" for name in STATISTICS),
)
MOVIE_FEATURES = (*(f"movie_{name}" for name in STATISTICS), "num_genres", *GENRE_FLAGS)
MOVIE_METADATA = ("clean_title", "title", "genres", "release_year")

# Ratings at or above the minimum count as interactions; confidence is the rating minus the offset.
MIN_INTERACTION_RATING = 3.0
CONFIDENCE_OFFSET = 2.0


def _statistics(prefix: str = "") -> list[Column]:
    """Return count, mean and sample stddev aggregates. Equal ratings have a stddev of exactly 0."""
    all_equal = (F.count("*") > 1) & (F.min("rating") == F.max("rating"))
    stddev = F.when(all_equal, 0.0).otherwise(F.stddev_samp("rating"))
    agg_exprs = (F.count("*"), F.avg("rating"), stddev)
    return [expr.alias(prefix + name) for name, expr in zip(STATISTICS, agg_exprs)]


def compute_user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of each user's ratings."""
    return ratings.groupBy("user_id").agg(*_statistics("user_"))


def compute_movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of each movie's ratings."""
    return ratings.groupBy("movie_id").agg(*_statistics("movie_"))


def compute_entity_statistics(ratings: DataFrame) -> DataFrame:
    """Compute user and movie statistics in long format, in a single pass over the ratings."""
    entities = F.expr("stack(2, 'user', user_id, 'movie', movie_id)").alias(
        "entity", "entity_id"
    )
    return (
        ratings.select(entities, "rating")
        .groupBy("entity", "entity_id")
        .agg(*_statistics())
    )


def build_interactions(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    user_stats: DataFrame,
    movie_stats: DataFrame,
) -> DataFrame:
    """Enrich each rating with user and movie attributes, their statistics and a liked flag.

    Attributes and statistics are combined per entity first, so the ratings are joined only twice.
    The wide movie columns are joined last to keep them out of the shuffle by user. A small
    catalogue is broadcast, which avoids the shuffle by movie.
    """
    with_user = join_lookup(
        ratings, user_stats.join(users, "user_id", "left"), "user_id"
    )
    catalogue = broadcast_if_few_bytes(movie_stats.join(movies, "movie_id", "left"))
    enriched = join_lookup(with_user, catalogue, "movie_id")
    dimension_cols = [
        name
        for table in (users, movies, user_stats, movie_stats)
        for name in table.columns
        if name not in USER_MOVIE_KEY
    ]
    return enriched.select(
        *ratings.columns, *dimension_cols, is_liked().cast("int").alias("is_positive")
    )


def with_metadata(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's titles, genres and year, or nulls if it is not in the catalogue."""
    return join_lookup(
        df,
        broadcast_if_few_bytes(movies.select("movie_id", *MOVIE_METADATA)),
        "movie_id",
    )


def count_genres(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre in the catalogue."""
    genres = movies.select(F.explode("genre_array").alias("genre"))
    return genres.groupBy("genre").agg(F.count("*").alias("movie_count"))


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Count the ratings for each star value."""
    return ratings.groupBy("rating").agg(F.count("*").alias("rating_count"))


def encode_genres(movies: DataFrame) -> DataFrame:
    """Return each movie's genre count and a multi-hot encoding of the known genres."""
    genres = F.coalesce("genre_array", F.array())
    flags = [
        F.array_contains(genres, genre).cast("int").alias(flag)
        for flag, genre in GENRE_FLAGS.items()
    ]
    return movies.select("movie_id", F.size(genres).alias("num_genres"), *flags)


def encode_demographics(users: DataFrame) -> DataFrame:
    """Encode cleaned user profiles as numeric features."""
    is_male = (F.col("gender") == "M").cast("int")
    return users.select("user_id", is_male.alias("gender_is_male"), "age", "occupation")


def build_user_content_features(train: DataFrame, users: DataFrame) -> DataFrame:
    """Build a ``USER_FEATURES`` array for each user with a profile or a training rating.

    Statistics come from ``train`` alone, so held-out ratings cannot leak into a model.
    """
    features = compute_user_statistics(train).join(
        encode_demographics(users), "user_id", "full"
    )
    return features.select("user_id", _as_array(USER_FEATURES).alias("user_content"))


def build_movie_content_features(train: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a ``MOVIE_FEATURES`` array for each movie in the catalogue or in ``train``."""
    features = compute_movie_statistics(train).join(
        encode_genres(movies), "movie_id", "full"
    )
    return features.select("movie_id", _as_array(MOVIE_FEATURES).alias("movie_content"))


def content_or_zeros(content_col: str, feature_names: tuple[str, ...]) -> Column:
    """Return the content feature array, defaulting to zeros for an unknown user or movie."""
    return F.coalesce(content_col, F.array_repeat(F.lit(0.0), len(feature_names)))


def with_content_features(
    pairs: DataFrame, user_features: DataFrame, movie_features: DataFrame
) -> DataFrame:
    """Add a ``content`` array of each row's user features followed by its movie features."""
    joined = join_lookup(
        join_lookup(pairs, user_features, "user_id"), movie_features, "movie_id"
    )
    content = F.concat(
        content_or_zeros("user_content", USER_FEATURES),
        content_or_zeros("movie_content", MOVIE_FEATURES),
    )
    return joined.select(*pairs.columns, content.alias("content"))


def expand_content_columns() -> list[Column]:
    """Expand the array from ``with_content_features`` into one named column per feature."""
    feature_names = USER_FEATURES + MOVIE_FEATURES
    return [
        F.expr(f"content[{index}] AS {name}")
        for index, name in enumerate(feature_names)
    ]


def _as_array(feature_names: tuple[str, ...]) -> Column:
    return F.expr(
        f"array({', '.join(f'double(coalesce({name}, 0))' for name in feature_names)})"
    )


def compute_implicit_confidence(train: DataFrame) -> DataFrame:
    """Compute rating-weighted confidence for positive interactions, excluding low ratings."""
    return (
        train.filter(F.col("rating") >= MIN_INTERACTION_RATING)
        .groupBy(USER_MOVIE_KEY)
        .agg(
            F.count("*").alias("interaction_count"),
            F.sum(F.col("rating") - CONFIDENCE_OFFSET).alias("confidence"),
        )
    )
