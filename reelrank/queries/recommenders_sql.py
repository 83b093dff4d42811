"""Brute-force DuckDB reference queries for the recommenders that produce exact results."""

from reelrank.queries.inputs_sql import (
    CLEAN_MOVIES,
    CURRENT_RATINGS,
    MOVIE_VECTORS,
    RATIO_TRAIN,
    TEMPORAL_TRAIN,
    USER_VECTORS,
)


def _popularity_ranking_sql(
    ratings_sql: str, tie_breaker: str = "rating_count DESC"
) -> str:
    return f"""
    SELECT movie_id,
        row_number() OVER (
            ORDER BY round(score, 9) DESC, {tie_breaker}, movie_id
        )::INT AS pop_rank,
        rating_count, mean_rating, score
    FROM (
        SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating,
            mean_rating * ln(1 + rating_count) AS score
        FROM ({ratings_sql}) GROUP BY movie_id
    )
    """


def _join_metadata_sql(source_sql: str) -> str:
    return f"""
    SELECT listed.*, clean_title, title, genres, release_year
    FROM ({source_sql}) listed LEFT JOIN ({CLEAN_MOVIES}) USING (movie_id)
    """


def top_k_per_user_sql(
    scores_sql: str, order_by: str = "score DESC, movie_id", k: int = 10
) -> str:
    """Build a query that returns the top ``k`` rows per user, with their ranks."""
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {order_by})::INT AS item_rank,
        movie_id, score
    FROM ({scores_sql}) QUALIFY item_rank <= {k}
    """


def _exclude_seen_sql(scores_sql: str) -> str:
    return f"SELECT * FROM ({scores_sql}) ANTI JOIN ({TEMPORAL_TRAIN}) USING (user_id, movie_id)"


POPULARITY_RANKING = _join_metadata_sql(
    _popularity_ranking_sql(RATIO_TRAIN, "rating_count DESC, mean_rating DESC")
)
CURRENT_POPULARITY = f"SELECT * EXCLUDE pop_rank, pop_rank FROM ({_popularity_ranking_sql(CURRENT_RATINGS)})"

_USER_POPULARITY_CANDIDATES = f"""
SELECT * FROM (SELECT user_id, count(*) AS seen FROM ({TEMPORAL_TRAIN}) GROUP BY ALL)
JOIN ({_popularity_ranking_sql(TEMPORAL_TRAIN)}) ON pop_rank <= seen + 10
"""
POPULARITY_UNSEEN_TOP_K = top_k_per_user_sql(
    _exclude_seen_sql(_USER_POPULARITY_CANDIDATES), "pop_rank"
)

SAVED_MODEL_PREDICTIONS = f"""
SELECT user_id, movie_id, rating, u IS NOT NULL AS known_user, m IS NOT NULL AS known_movie,
    list_dot_product(u, m) AS prediction
FROM ({CURRENT_RATINGS})
LEFT JOIN ({USER_VECTORS}) USING (user_id) LEFT JOIN ({MOVIE_VECTORS}) USING (movie_id)
"""

SAVED_MODEL_SCORES = f"""
SELECT user_id, movie_id, list_dot_product(u, m) AS score FROM ({USER_VECTORS}), ({MOVIE_VECTORS})
"""
SAVED_MODEL_TOP_K = _join_metadata_sql(top_k_per_user_sql(SAVED_MODEL_SCORES))
SAVED_MODEL_UNSEEN_TOP_K = top_k_per_user_sql(_exclude_seen_sql(SAVED_MODEL_SCORES))

SIMILAR_MOVIES = f"""
WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM ({RATIO_TRAIN}) WHERE rating >= 4
), pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS shared_fans,
        count(*) / sqrt(a.fans * b.fans) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.fans, b.fans
)
SELECT movie_id,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
    )::INT AS neighbour_rank,
    neighbour_id, shared_fans, similarity
FROM pairs QUALIFY neighbour_rank <= 20
"""

_ITEM_ITEM_SCORES = f"""
SELECT * FROM (
    SELECT user_id, neighbour_id AS movie_id, sum(similarity) AS score
    FROM ({RATIO_TRAIN}) JOIN ({SIMILAR_MOVIES}) USING (movie_id)
    WHERE rating >= 4 GROUP BY user_id, neighbour_id
) ANTI JOIN ({RATIO_TRAIN}) USING (user_id, movie_id)
"""
ITEM_ITEM_TOP_K = top_k_per_user_sql(
    _ITEM_ITEM_SCORES, "round(score, 9) DESC, movie_id"
)

_BIAS_ITERATION_CTES = ", ".join(f"""
    movies_{iteration} AS MATERIALIZED (
        SELECT movie_id, count(*) AS n, sum(rating - mean - bias) / (10 + count(*)) AS bias
        FROM train JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id
    ), users_{iteration} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (15 + count(*)) AS bias
        FROM train JOIN movies_{iteration} USING (movie_id) GROUP BY user_id
    )
    """ for iteration in range(1, 11))
BASELINE_RATINGS = f"""
WITH train AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM ({TEMPORAL_TRAIN})),
    users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train), {_BIAS_ITERATION_CTES}
SELECT entity, entity_id, n AS rating_count,
    (SELECT avg(rating) FROM train) + bias AS baseline_rating
FROM (
    SELECT 'user' AS entity, user_id AS entity_id, n, bias FROM users_10
    UNION ALL SELECT 'movie', * FROM movies_10
)
"""
