"""DuckDB reference SQL for the serving queries."""

from reelrank.queries.inputs_sql import (
    CLEAN_MOVIES,
    MOVIE_VECTORS,
    REQUESTS,
    USER_VECTORS,
)
from reelrank.queries.recommenders_sql import (
    POPULARITY_RANKING,
    SAVED_MODEL_SCORES,
    top_k_per_user_sql,
)

_LIVE_RECOMMENDATIONS = "SELECT * FROM stored_lists WHERE model_name = 'live'"
_SCORE_COLUMN = "CASE WHEN NOT isnan(score) THEN score ELSE 0 END AS score"
_DISPLAY_COLUMNS = """
    coalesce(nullif(clean_title, ''), title, '') AS title, coalesce(genres, '') AS genres,
    release_year
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, user_id, effective_k, reject_reason IS NULL AS accepted, reject_reason
FROM (
    SELECT *, coalesce(k, 10) AS effective_k,
        CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN effective_k < 1 THEN 'k_too_small'
            WHEN effective_k > 50 THEN 'k_too_large' END AS reject_reason
    FROM ({REQUESTS}) WHERE endpoint = '/recommendations/{{user_id}}'
)
"""

_ACCEPTED_REQUESTS = f"SELECT * FROM ({VALIDATED_REQUESTS}) WHERE accepted"

STORED_WITH_FALLBACK_RESPONSES = f"""
SELECT answers.*, list_source = 'popularity' AS fallback, {_DISPLAY_COLUMNS}
FROM (
    SELECT request_id, item_rank, user_id, movie_id, {_SCORE_COLUMN}, 'stored' AS list_source
    FROM ({_ACCEPTED_REQUESTS}) JOIN ({_LIVE_RECOMMENDATIONS}) USING (user_id)
    QUALIFY effective_k >= row_number() OVER (PARTITION BY request_id ORDER BY item_rank)
    UNION ALL
    SELECT request_id, pop_rank, user_id, movie_id, score, 'popularity'
    FROM ({_ACCEPTED_REQUESTS}) ANTI JOIN ({_LIVE_RECOMMENDATIONS}) USING (user_id)
    JOIN ({POPULARITY_RANKING}) ON pop_rank <= effective_k
) answers LEFT JOIN ({CLEAN_MOVIES}) USING (movie_id)
"""

SERVABLE_METADATA = f"""
SELECT found.*, {_DISPLAY_COLUMNS}
FROM (
    SELECT movie_id, arg_min(source, preference) AS found_in FROM (
        SELECT movie_id, 'popularity' AS source, 1 AS preference FROM ({POPULARITY_RANKING})
        UNION ALL SELECT movie_id, 'stored', 2 FROM ({_LIVE_RECOMMENDATIONS})
        UNION ALL SELECT movie_id, 'none', 3 FROM movie_factors
    ) GROUP BY movie_id
) found LEFT JOIN ({CLEAN_MOVIES}) movies ON movies.movie_id = found.movie_id AND found_in <> 'none'
"""

CHAMPION_CHAIN_RESPONSES = f"""
WITH champion AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n
    FROM ({_ACCEPTED_REQUESTS}) JOIN ({top_k_per_user_sql(SAVED_MODEL_SCORES, k=50)}) USING (user_id)
    WHERE item_rank <= effective_k
)
SELECT request_id, item_rank, user_id, movie_id,
    round_even((n - item_rank + 1) * 10000 / n, 0) / 10000 AS score,
    'champion' AS list_source, false AS fallback, title, genres, release_year
FROM champion JOIN ({SERVABLE_METADATA}) USING (movie_id)
UNION ALL SELECT * FROM ({STORED_WITH_FALLBACK_RESPONSES}) ANTI JOIN champion USING (request_id)
"""

NESTED_RESPONSES = f"""
SELECT request_id, user_id, effective_k, coalesce(fallback, true) AS fallback,
    coalesce(entries, []) AS recommendations
FROM ({_ACCEPTED_REQUESTS}) LEFT JOIN (
    SELECT request_id, fallback,
        list(struct_pack(movie_id, title, genres, score, item_rank, release_year)
            ORDER BY item_rank) AS entries
    FROM ({CHAMPION_CHAIN_RESPONSES}) GROUP BY ALL
) USING (request_id)
"""

PUBLISHED_RECOMMENDATIONS = f"""
SELECT model_name, user_id, item_rank, movie_id, {_SCORE_COLUMN}, {_DISPLAY_COLUMNS},
    model_name = 'live' AS is_serving
FROM stored_lists LEFT JOIN ({CLEAN_MOVIES}) USING (movie_id)
"""

READINESS = f"""
SELECT *, champion_loaded OR popularity_rows > 0 AS is_ready,
    CASE WHEN is_ready THEN 'ok' ELSE 'model_artifacts_missing' END AS health_status
FROM (
    SELECT deployment,
        has_popularity::INT * (SELECT count(*) FROM ({POPULARITY_RANKING})) AS popularity_rows,
        (SELECT count(*) FROM ({_LIVE_RECOMMENDATIONS})) AS list_rows,
        has_champion AND EXISTS ({USER_VECTORS}) AND EXISTS ({MOVIE_VECTORS}) AS champion_loaded
    FROM (
        VALUES ('complete', true, true), ('no_champion', true, false),
            ('no_popularity', false, true), ('lists_only', false, false)
    ) deployments(deployment, has_popularity, has_champion)
)
"""
