"""Reference DuckDB SQL for the expected results of the feature queries."""

from reelrank.operators.features import GENRE_FLAGS, MOVIE_FEATURES, USER_FEATURES
from reelrank.queries.ingestion_sql import (
    CLEAN_RATINGS,
    DELIVERED_MOVIES,
    DELIVERED_RATINGS,
    DELIVERED_USERS,
    build_entity_statistics_sql,
)
from reelrank.queries.inputs_sql import (
    CLEAN_MOVIES,
    CLEAN_USERS,
    CURRENT_RATINGS,
    RATIO_SPLIT,
    TEMPORAL_SPLIT,
    TEMPORAL_TRAIN,
)


def _statistics(entity: str, ratings_sql: str) -> str:
    return f"""
    SELECT {entity}_id, count(*) AS {entity}_rating_count, avg(rating) AS {entity}_mean_rating,
        stddev_samp(rating) AS {entity}_rating_stddev
    FROM ({ratings_sql}) GROUP BY ALL
    """


USER_STATISTICS = _statistics("user", CURRENT_RATINGS)
MOVIE_STATISTICS = _statistics("movie", CURRENT_RATINGS)
TRAIN_STATISTICS = build_entity_statistics_sql(TEMPORAL_TRAIN)

INTERACTIONS = f"""
SELECT *, (rating >= 4)::INT AS is_positive
FROM ({CLEAN_RATINGS})
LEFT JOIN ({CLEAN_USERS}) USING (user_id)
LEFT JOIN ({CLEAN_MOVIES}) USING (movie_id)
LEFT JOIN ({USER_STATISTICS}) USING (user_id)
LEFT JOIN ({MOVIE_STATISTICS}) USING (movie_id)
"""

INTERACTIONS_AFTER_DELIVERY = f"""
WITH later_ratings AS (FROM raw_ratings UNION ALL {DELIVERED_RATINGS}), later_movies AS (
    FROM raw_movies ANTI JOIN ({DELIVERED_MOVIES}) USING (movie_id) UNION ALL {DELIVERED_MOVIES}
), later_users AS (
    FROM raw_users ANTI JOIN ({DELIVERED_USERS}) USING (user_id) UNION ALL {DELIVERED_USERS}
)
{INTERACTIONS.replace("raw_", "later_")}
"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS movie_count
FROM (SELECT unnest(genre_array) AS genre FROM ({CLEAN_MOVIES})) GROUP BY ALL
"""

RATING_DISTRIBUTION = f"""
SELECT rating, count(*) AS rating_count FROM ({CURRENT_RATINGS}) GROUP BY ALL
"""

_GENRE_FLAG_COLUMNS = ", ".join(
    f"coalesce(list_contains(genre_array, $${genre}$$), false)::INT AS {flag}"
    for flag, genre in GENRE_FLAGS.items()
)
MOVIE_GENRE_FLAGS = f"""
SELECT movie_id, coalesce(len(genre_array), 0)::INT AS num_genres, {_GENRE_FLAG_COLUMNS} FROM ({CLEAN_MOVIES})
"""

USER_DEMOGRAPHICS = f"""
SELECT user_id, (gender = 'M')::INT AS gender_is_male, age, occupation FROM ({CLEAN_USERS})
"""

_ZERO_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in USER_FEATURES + MOVIE_FEATURES
)
CONTENT_FEATURE_ROWS = f"""
SELECT user_id, seq_no, movie_id, rating, split_name, {_ZERO_FILLED_FEATURES}
FROM ({TEMPORAL_SPLIT})
LEFT JOIN ({USER_DEMOGRAPHICS}) USING (user_id)
LEFT JOIN ({_statistics("user", TEMPORAL_TRAIN)}) USING (user_id)
LEFT JOIN ({_statistics("movie", TEMPORAL_TRAIN)}) USING (movie_id)
LEFT JOIN ({MOVIE_GENRE_FLAGS}) USING (movie_id)
WHERE split_name <> 'test'
"""

IMPLICIT_CONFIDENCE = f"""
SELECT user_id, movie_id, count(*) AS interaction_count, sum(rating - 2) AS confidence
FROM ({TEMPORAL_TRAIN}) WHERE rating >= 3 GROUP BY ALL
"""

SEEN_MOVIES = f"""
SELECT user_id, count(DISTINCT movie_id) AS seen_count,
    list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM ({TEMPORAL_TRAIN}) GROUP BY ALL
"""

RELEVANT_MOVIES = f"""
SELECT user_id, split_name, count(DISTINCT movie_id) AS relevant_count,
    list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM ({TEMPORAL_SPLIT}) WHERE split_name <> 'train' AND rating >= 4 GROUP BY ALL
"""

DENSE_INDEX = f"""
WITH events AS ({TEMPORAL_SPLIT}), appearances AS (
    SELECT movie_id, row_number() OVER (ORDER BY user_id, seq_no) AS place
    FROM events WHERE split_name = 'train'
), trained AS (
    SELECT movie_id, row_number() OVER (ORDER BY min(place)) AS place
    FROM appearances GROUP BY movie_id
)
SELECT DISTINCT 'user' AS entity, user_id AS entity_id,
    dense_rank() OVER (ORDER BY user_id) AS dense_index
FROM events
UNION SELECT 'movie', movie_id, coalesce(place, 0) FROM events LEFT JOIN trained USING (movie_id)
"""


def _build_cold_start_sql(holdout_name: str, split_sql: str, split_name: str) -> str:
    return f"""
    SELECT '{holdout_name}' AS holdout, count(*) AS held_out_rows,
        count(*) FILTER (u AND m) AS both_known,
        count(*) FILTER (NOT u AND m) AS only_user_unknown,
        count(*) FILTER (u AND NOT m) AS only_movie_unknown,
        count(*) FILTER (NOT u AND NOT m) AS both_unknown,
        (held_out_rows - both_known) / greatest(held_out_rows, 1) AS cold_share
    FROM (
        WITH events AS ({split_sql}), train AS (SELECT * FROM events WHERE split_name = 'train')
        SELECT user_id IN (SELECT user_id FROM train) AS u,
            movie_id IN (SELECT movie_id FROM train) AS m
        FROM events WHERE split_name = '{split_name}'
    )
    """


COLD_START_REPORT = f"""
{_build_cold_start_sql("ratio_test", RATIO_SPLIT, "test")}
UNION ALL {_build_cold_start_sql("temporal_validation", TEMPORAL_SPLIT, "validation")}
UNION ALL {_build_cold_start_sql("temporal_test", TEMPORAL_SPLIT, "test")}
"""
