"""Serve requests from the champion model's lists, the stored lists or the popularity ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import hash_bucket, number_or_zero
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import top_k_per_group
from reelrank.session import shuffle_partitions

LIVE_MODEL = "live"

SOURCE_CHAMPION = "champion"
SOURCE_STORED = "stored"
SOURCE_POPULARITY = "popularity"
SOURCE_NONE = "none"

DISPLAY_COLUMN_NAMES = ("title", "genres", "release_year")
RANK_SCORE_STEPS = 10_000


def display_columns() -> list[Column]:
    """Return the client-facing movie columns, with null text replaced by empty strings."""
    title = F.coalesce(F.nullif("clean_title", F.lit("")), "title", F.lit(""))
    genres = F.coalesce("genres", F.lit(""))
    return [title.alias("title"), genres.alias("genres"), F.col("release_year")]


def collect_display_metadata(popularity: DataFrame, lists: DataFrame) -> DataFrame:
    """Return display metadata for each movie in the serving tables, preferring ``popularity``."""

    def select_candidates(table: DataFrame, priority: int, source: str) -> DataFrame:
        metadata = F.struct(
            F.lit(priority).alias("preference"),
            F.lit(source).alias("found_in"),
            *display_columns(),
        )
        return table.select("movie_id", metadata.alias("offer"))

    candidates = select_candidates(popularity, 1, SOURCE_POPULARITY).union(
        select_candidates(lists, 2, SOURCE_STORED).distinct()
    )
    preferred = candidates.groupBy("movie_id").agg(F.min("offer").alias("offer"))
    return preferred.select("movie_id", "offer.*").drop("preference")


def fill_missing_metadata(df: DataFrame) -> DataFrame:
    """Fill in defaults for rows left unmatched by a join with ``collect_display_metadata``."""
    return df.fillna({"found_in": SOURCE_NONE, "title": "", "genres": ""})


def choose_lists(
    requests: DataFrame,
    champion_lists: DataFrame,
    stored_lists: DataFrame,
    popularity: DataFrame,
    max_k: int,
) -> DataFrame:
    """Add ``list_source``, ``fallback`` and the ``entries`` array to accepted requests.

    Each request is served from the first source that has a movie for its user; sources are never
    mixed. Each list is built once per user and has at most ``max_k`` entries. Spark's skew
    detection cannot see that small requests expand into large responses, so the join key is salted:
    a hot user's requests are spread over all tasks, and the list is replicated for each salt.
    """
    salt = hash_bucket("request_id", shuffle_partitions(requests.sparkSession))
    salted = requests.withColumn("salt", salt)
    users = salted.groupBy("user_id").agg(
        F.max("effective_k").alias("wanted"), F.collect_set("salt").alias("salts")
    )
    personalised = _build_personalised_lists(
        users.drop("salts"), champion_lists, stored_lists, max_k
    )
    replicated = personalised.join(users, "user_id").withColumn(
        "salt", F.explode("salts")
    )
    entries = F.coalesce("entries", _popular_entries(popularity, max_k))
    return join_lookup(salted, replicated, ["user_id", "salt"]).select(
        *requests.columns,
        F.coalesce("list_source", F.lit(SOURCE_POPULARITY)).alias("list_source"),
        F.isnull("list_source").alias("fallback"),
        F.slice(entries, 1, "effective_k").alias("entries"),
    )


def build_responses(selected_lists: DataFrame) -> DataFrame:
    """Convert ``choose_lists`` output into responses with a ``recommendations`` array."""

    def to_recommendation(entry: Column) -> Column:
        score = _display_score(entry["item_rank"], entry["score"], F.size("entries"))
        fields = ("movie_id", "title", "genres", "score", "item_rank", "release_year")
        return F.struct(
            [(score if name == "score" else entry[name]).alias(name) for name in fields]
        )

    responses = selected_lists.withColumn(
        "recommendations", F.transform("entries", to_recommendation)
    )
    return responses.drop("entries")


def explode_recommendations(selected_lists: DataFrame) -> DataFrame:
    """Explode ``choose_lists`` output into one row per request and rank."""
    score = _display_score(F.col("item_rank"), F.col("score"), F.col("length")).alias(
        "score"
    )
    return selected_lists.select(
        "*", F.size("entries").alias("length"), F.inline("entries")
    ).select(
        "request_id",
        "item_rank",
        "user_id",
        "movie_id",
        score,
        "list_source",
        "fallback",
        *DISPLAY_COLUMN_NAMES,
    )


def _entry_struct() -> Column:
    """Build a list entry struct, with ``item_rank`` first so that entries sort by rank."""
    return F.struct("item_rank", "movie_id", "score", *DISPLAY_COLUMN_NAMES)


def _build_personalised_lists(
    users: DataFrame, champion_lists: DataFrame, stored_lists: DataFrame, max_k: int
) -> DataFrame:
    """Return the list source and sorted entries for each given user with a personalised list."""
    requested_lists = join_lookup(stored_lists, users, "user_id", "inner")
    stored = (
        top_k_per_group(requested_lists, ["user_id"], ["item_rank"], max_k, "position")
        .filter(F.col("position") <= F.col("wanted"))
        .withColumn("score", number_or_zero("score"))
        .select("user_id", "item_rank", "movie_id", "score", *display_columns())
        .select("user_id", _entry_struct().alias(SOURCE_STORED))
    )
    champion = (
        champion_lists.join(users, "user_id")
        .filter(F.col("item_rank") <= F.col("wanted"))
        .select("user_id", _entry_struct().alias(SOURCE_CHAMPION))
    )
    combined = champion.unionByName(stored, allowMissingColumns=True)
    lists = combined.groupBy("user_id").agg(
        *(
            F.collect_list(source).alias(source)
            for source in (SOURCE_CHAMPION, SOURCE_STORED)
        )
    )
    has_champion = F.size(SOURCE_CHAMPION) > 0
    entries = F.when(has_champion, F.col(SOURCE_CHAMPION)).otherwise(
        F.col(SOURCE_STORED)
    )
    return lists.select(
        "user_id",
        F.when(has_champion, SOURCE_CHAMPION)
        .otherwise(SOURCE_STORED)
        .alias("list_source"),
        F.sort_array(entries).alias("entries"),
    )


def _popular_entries(popularity: DataFrame, max_k: int) -> Column:
    """Return the top ``max_k`` popular movies as one array; unscored ones use their mean rating."""
    score = F.coalesce(
        F.nullifzero(number_or_zero("score")), number_or_zero("mean_rating")
    )
    top_movies = popularity.filter(F.col("pop_rank") <= max_k).select(
        F.col("pop_rank").alias("item_rank"),
        "movie_id",
        score.alias("score"),
        *display_columns(),
    )
    return top_movies.agg(F.sort_array(F.collect_list(_entry_struct()))).scalar()


def _display_score(rank: Column, score: Column, length: Column) -> Column:
    """Return the client-facing score of a list entry.

    Model families score on different scales, so champion scores are replaced by evenly spaced
    rank-based values descending from 1, rounded half to even. This keeps scores stable for clients
    when a different family is promoted.
    """
    rank_score = (
        F.rint((length - rank + 1) * RANK_SCORE_STEPS / length) / RANK_SCORE_STEPS
    )
    return F.when(F.col("list_source") == SOURCE_CHAMPION, rank_score).otherwise(score)
