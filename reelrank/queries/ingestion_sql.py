"""DuckDB reference SQL for the expected results of the ingestion queries."""

from reelrank.queries.inputs_sql import CLEAN_MOVIES, CLEAN_USERS, CURRENT_RATINGS


def _build_parsed_lines_sql(table: str, **column_types: str) -> str:
    """Build SQL that parses non-blank lines into typed fields, with a reason for malformed ones."""
    numeric_patterns = {
        "BIGINT": "[+-]?[0-9]+",
        "INT": "[+-]?[0-9]+",
        "DOUBLE": r"[+-]?[0-9]+(\.[0-9]+)?",
    }
    fields = [
        (f"p[{index}]", name, sql_type)
        for index, (name, sql_type) in enumerate(column_types.items(), 1)
    ]
    cast_exprs = (
        f"try_cast(nullif({raw_expr}, '') AS {sql_type}) AS {name}"
        for raw_expr, name, sql_type in fields
    )
    bad_number_conditions = (
        f"({raw_expr} <> '' AND (NOT regexp_full_match({raw_expr}, '{numeric_patterns[sql_type]}') OR {name} IS NULL))"
        for raw_expr, name, sql_type in fields
        if sql_type in numeric_patterns
    )
    return rf"""
    SELECT {", ".join(cast_exprs)}, line,
        CASE WHEN regexp_matches(line, '[\r\n]|[^\x00-\xff]') THEN 'bad_character'
            WHEN len(p) < {len(column_types)} THEN 'too_few_fields'
            WHEN len(p) > {len(column_types)} THEN 'too_many_fields'
            WHEN {" OR ".join(bad_number_conditions)} THEN 'bad_number' END AS reason
    FROM (SELECT line, string_split(line, '::') AS p FROM {table} WHERE trim(line, ' ') <> '')
    """


_RATING_LINES = _build_parsed_lines_sql(
    "rating_lines",
    user_id="BIGINT",
    movie_id="BIGINT",
    rating="DOUBLE",
    rated_at="BIGINT",
)
_MOVIE_LINES = _build_parsed_lines_sql(
    "movie_lines", movie_id="BIGINT", title="TEXT", genres="TEXT"
)
_USER_LINES = _build_parsed_lines_sql(
    "user_lines",
    user_id="BIGINT",
    gender="TEXT",
    age="INT",
    occupation="INT",
    zip_code="TEXT",
)

DELIVERED_RATINGS = (
    f"SELECT * EXCLUDE (line, reason) FROM ({_RATING_LINES}) WHERE reason IS NULL"
)
DELIVERED_MOVIES = (
    f"SELECT * EXCLUDE (line, reason) FROM ({_MOVIE_LINES}) WHERE reason IS NULL"
)
DELIVERED_USERS = (
    f"SELECT * EXCLUDE (line, reason) FROM ({_USER_LINES}) WHERE reason IS NULL"
)

MALFORMED_LINES = f"""
SELECT file_name, line, reason, count(*) AS occurrences FROM (
    SELECT 'ratings' AS file_name, line, reason FROM ({_RATING_LINES})
    UNION ALL SELECT 'movies', line, reason FROM ({_MOVIE_LINES})
    UNION ALL SELECT 'users', line, reason FROM ({_USER_LINES})
) WHERE reason IS NOT NULL GROUP BY ALL
"""

CLEAN_RATINGS = f"""
SELECT *,
    make_timestamp(CASE WHEN rated_at <= 253402300799 THEN rated_at END * 1000000)
        AS rating_datetime,
    year(rating_datetime)::INT AS rating_year,
    month(rating_datetime)::INT AS rating_month
FROM ({CURRENT_RATINGS})
"""

QUALITY_REPORT = f"""
SELECT *, raw_rows - cleaned_rows AS dropped_rows,
    dropped_rows / greatest(raw_rows, 1) AS dropped_ratio
FROM (
    SELECT 'ratings' AS table_name, (SELECT count(*) FROM raw_ratings) AS raw_rows,
        count(*) AS cleaned_rows
    FROM ({CURRENT_RATINGS})
    UNION ALL SELECT 'movies', (SELECT count(*) FROM raw_movies), count(*) FROM ({CLEAN_MOVIES})
    UNION ALL SELECT 'users', (SELECT count(*) FROM raw_users), count(*) FROM ({CLEAN_USERS})
)
"""

DROP_REASONS = """
WITH judged AS (
    SELECT CASE
        WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
        WHEN 1 < row_number() OVER (
            PARTITION BY user_id, movie_id, rated_at ORDER BY rating DESC NULLS LAST)
            THEN 'same_event'
        WHEN 1 < rank() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST)
            THEN 'superseded'
        WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
        WHEN rated_at IS NULL OR rated_at <= 0 THEN 'bad_time'
        ELSE 'kept' END AS verdict
    FROM raw_ratings
)
SELECT reason, count(verdict) AS row_count,
    count(verdict) / greatest((SELECT count(*) FROM raw_ratings), 1) AS row_share
FROM unnest(['null_id', 'same_event', 'superseded', 'bad_rating', 'bad_time', 'kept']) r(reason)
LEFT JOIN judged ON verdict = reason GROUP BY reason
"""

PREPROCESSING_SUMMARY = f"""
WITH raw_ratings AS ({DELIVERED_RATINGS}), raw_movies AS ({DELIVERED_MOVIES}),
    raw_users AS ({DELIVERED_USERS}), ratings AS ({CURRENT_RATINGS}), bad AS ({MALFORMED_LINES})
SELECT table_name AS output_name, cleaned_rows AS written_rows,
    (SELECT coalesce(sum(occurrences), 0)::BIGINT FROM bad WHERE file_name = table_name)
        AS malformed_lines,
    raw_rows, dropped_rows, dropped_ratio
FROM ({QUALITY_REPORT})
UNION ALL BY NAME (
    SELECT 'interactions' AS output_name, count(*) AS written_rows FROM ratings
    UNION ALL SELECT 'user_features', count(DISTINCT user_id) FROM ratings
    UNION ALL SELECT 'movie_features', count(DISTINCT movie_id) FROM ratings
    UNION ALL SELECT 'rating_distribution', count(DISTINCT rating) FROM ratings
    UNION ALL SELECT 'genre_counts', count(DISTINCT genre)
        FROM (SELECT unnest(genre_array) AS genre FROM ({CLEAN_MOVIES}))
)
"""

_CHECK_AGGREGATES = """
    count(*) AS has_rows,
    count(*) - count(user_id) AS null_user_id,
    count(*) - count(movie_id) AS null_movie_id,
    count(*) FILTER (rating IS NULL OR isnan(rating)) AS null_rating,
    count(*) - count(*) FILTER (rating BETWEEN 1 AND 5) AS rating_range
"""

VALIDATION_CHECKS = f"""
WITH wide AS (
    SELECT 'cleaned' AS dataset, {_CHECK_AGGREGATES}, 1 AS has_report FROM ({CURRENT_RATINGS})
    UNION ALL SELECT 'uncleaned', {_CHECK_AGGREGATES}, 0 FROM raw_ratings
), checks AS (
    SELECT dataset, check_name, observed::DOUBLE AS observed,
        (observed > 0) = (check_name LIKE 'has%') AS passed
    FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE dataset) INTO NAME check_name VALUE observed)
    UNION ALL
    SELECT 'cleaned', 'dropped_' || table_name, dropped_ratio, dropped_ratio <= 0.2
    FROM ({QUALITY_REPORT})
)
SELECT *, bool_and(passed) OVER (PARTITION BY dataset) AS gate_passed FROM checks
"""

_RATINGS_AFTER_DELIVERY = f"""
WITH everything AS (SELECT * FROM raw_ratings UNION ALL {DELIVERED_RATINGS})
{CURRENT_RATINGS.replace("raw_ratings", "everything")}
"""

DELIVERY_CHANGES = f"""
SELECT user_id, movie_id, later.rating, later.rated_at,
    CASE WHEN earlier.rating IS NULL THEN 'inserted'
        WHEN later.rating IS NULL THEN 'deleted'
        WHEN later.rating = earlier.rating AND later.rated_at = earlier.rated_at THEN 'unchanged'
        ELSE 'updated' END AS change_kind
FROM ({CURRENT_RATINGS}) earlier
FULL JOIN ({_RATINGS_AFTER_DELIVERY}) later USING (user_id, movie_id)
"""


def build_entity_statistics_sql(ratings_sql: str) -> str:
    """Build SQL for the rating count, mean and standard deviation per user and per movie."""
    return f"""
    SELECT entity, entity_id, count(*) AS rating_count, avg(rating) AS mean_rating,
        stddev_samp(rating) AS rating_stddev
    FROM (
        SELECT unnest(['user', 'movie']) AS entity, unnest([user_id, movie_id]) AS entity_id, rating
        FROM ({ratings_sql})
    ) GROUP BY ALL
    """


REFRESHED_STATISTICS = f"""
SELECT later.*, coalesce(earlier.rating_count, 0) AS previous_count
FROM ({build_entity_statistics_sql(_RATINGS_AFTER_DELIVERY)}) later
LEFT JOIN ({build_entity_statistics_sql(CURRENT_RATINGS)}) earlier USING (entity, entity_id)
"""
