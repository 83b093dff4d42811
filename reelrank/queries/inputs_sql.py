"""DuckDB reference SQL for the derived views shared by queries."""

CURRENT_RATINGS = """
SELECT * FROM (
    SELECT user_id, movie_id, rating, rated_at FROM raw_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST)
) WHERE rating BETWEEN 1 AND 5 AND rated_at > 0
"""

CLEAN_MOVIES = r"""
SELECT movie_id, title, genres,
    try_cast(regexp_extract(title, '\(([0-9]{4})\)\z', 1) AS INT) AS release_year,
    release_year IS NULL AS release_year_missing,
    trim(regexp_replace(title, '[ \t\n\v\f\r]*\([0-9]{4}\)\z', ''), ' ') AS clean_title,
    CASE WHEN genres = '(no genres listed)' THEN [] ELSE string_split(genres, '|') END
        AS genre_array
FROM (
    SELECT * FROM raw_movies WHERE movie_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST)
) WHERE title IS NOT NULL
"""

CLEAN_USERS = """
SELECT user_id,
    CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'unknown' END AS gender,
    CASE WHEN age BETWEEN 1 AND 120 THEN age ELSE 0 END AS age,
    coalesce(occupation, 0) AS occupation,
    CASE WHEN regexp_matches(zip_code, '^[0-9]{5}') THEN zip_code[:5] ELSE 'unknown' END AS zip_code
FROM (
    SELECT * FROM raw_users WHERE user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY gender NULLS LAST, age NULLS LAST, occupation NULLS LAST, zip_code NULLS LAST)
)
"""

RATIO_SPLIT = f"""
SELECT user_id, movie_id, rating,
    CASE WHEN ('0x' || md5(user_id || ':' || movie_id || ':42')[:8])::BIGINT % 1000 < 800
        THEN 'train' ELSE 'test' END AS split_name
FROM ({CURRENT_RATINGS})
"""

RATIO_TRAIN = f"SELECT * FROM ({RATIO_SPLIT}) WHERE split_name = 'train'"

TEMPORAL_SPLIT = """
SELECT user_id, seq_no, movie_id, rating, rated_at,
    CASE WHEN seq_no <= greatest(1, n - 2 * h) THEN 'train'
        WHEN seq_no <= greatest(1, n - 2 * h) + h THEN 'validation'
        ELSE 'test' END AS split_name
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS seq_no,
        count(*) OVER (PARTITION BY user_id) AS n,
        greatest(1, (15 * n + 49 + (15 * n // 100) % 2) // 100) AS h
    FROM raw_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND rating BETWEEN 1 AND 5
)
"""

TEMPORAL_TRAIN = f"SELECT * FROM ({TEMPORAL_SPLIT}) WHERE split_name = 'train'"

IS_VALID_VECTOR = "len(factors) = 8 AND len([x FOR x IN factors IF isfinite(x)]) = 8"
USER_VECTORS = (
    f"SELECT user_id, factors::DOUBLE[] AS u FROM user_factors WHERE {IS_VALID_VECTOR}"
)
MOVIE_VECTORS = f"SELECT movie_id, factors::DOUBLE[] AS m FROM movie_factors WHERE {IS_VALID_VECTOR}"

REQUESTS = (
    "SELECT * FROM api_requests QUALIFY 1 = row_number() OVER (PARTITION BY request_id)"
)

IS_PREDICTION = (
    "coalesce(endpoint = '/recommendations/{user_id}' AND outcome = 'ok', false)"
)

PREDICTIONS = f"""
SELECT * REPLACE (coalesce(fallback, false) AS fallback) FROM ({REQUESTS}) WHERE {IS_PREDICTION}
"""


def build_period_start_sql(seconds: int) -> str:
    """Build SQL that truncates ``requested_at`` to the start of its ``seconds``-long UTC window."""
    return f"time_bucket(INTERVAL {seconds} SECOND, make_timestamp(epoch_us(requested_at)))"
