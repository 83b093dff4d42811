"""Reference DuckDB SQL for the expected results of the evaluation queries."""

from reelrank.queries.features_sql import RELEVANT_MOVIES
from reelrank.queries.inputs_sql import (
    CLEAN_MOVIES,
    CLEAN_USERS,
    IS_VALID_VECTOR,
    MOVIE_VECTORS,
    PREDICTIONS,
    RATIO_SPLIT,
    TEMPORAL_SPLIT,
    TEMPORAL_TRAIN,
    USER_VECTORS,
    build_period_start_sql,
)
from reelrank.queries.recommenders_sql import (
    BASELINE_RATINGS,
    ITEM_ITEM_TOP_K,
    POPULARITY_UNSEEN_TOP_K,
    SAVED_MODEL_UNSEEN_TOP_K,
)

_SCORED_SPLIT = f"""
SELECT *, list_dot_product(u, m) AS saved_model FROM ({TEMPORAL_SPLIT})
LEFT JOIN ({USER_VECTORS}) USING (user_id) LEFT JOIN ({MOVIE_VECTORS}) USING (movie_id)
"""

RATING_ERRORS = f"""
WITH baseline AS MATERIALIZED ({BASELINE_RATINGS}), predicted AS (
    SELECT rating, saved_model, train_mean,
        least(5, greatest(1, coalesce(of_user.baseline_rating, train_mean)
            + coalesce(of_movie.baseline_rating, train_mean) - train_mean)) AS bias_baseline
    FROM (
        SELECT *, (SELECT avg(rating) FROM ({TEMPORAL_TRAIN})) AS train_mean FROM ({_SCORED_SPLIT})
    )
    LEFT JOIN baseline of_user ON of_user.entity = 'user' AND of_user.entity_id = user_id
    LEFT JOIN baseline of_movie ON of_movie.entity = 'movie' AND of_movie.entity_id = movie_id
    WHERE split_name = 'validation'
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predictor, count({name}) AS scored_rows,
        count(*) - count({name}) AS skipped_rows,
        sqrt(avg(({name} - rating) ** 2)) AS rmse, avg(abs({name} - rating)) AS mae
    FROM predicted
    """ for name in ("train_mean", "bias_baseline", "saved_model")
)

LENIENT_PRECISION = f"""
WITH liked AS (
    SELECT user_id, list(movie_id) AS positives FROM ({RATIO_SPLIT})
    WHERE split_name = 'test' AND rating >= 4 GROUP BY ALL
), listed AS (
    SELECT model_name, user_id, list(movie_id) AS movies FROM stored_lists
    WHERE item_rank <= 10 GROUP BY ALL
)
SELECT model_name, count(user_id) AS evaluated_users,
    coalesce(sum(len(list_intersect(movies, positives))), 0)::BIGINT AS hits,
    hits / greatest(10 * evaluated_users, 1) AS precision_at_10
FROM (SELECT DISTINCT model_name FROM stored_lists)
LEFT JOIN (listed JOIN liked USING (user_id)) USING (model_name) GROUP BY model_name
"""

NEIGHBOUR_PRECISION = f"""
WITH liked AS (SELECT * FROM ({RATIO_SPLIT}) WHERE split_name = 'test' AND rating >= 4)
SELECT count(DISTINCT user_id) AS evaluated_users, count(rating) AS hits,
    hits / greatest(10 * evaluated_users, 1) AS precision_at_10
FROM ({ITEM_ITEM_TOP_K}) LEFT JOIN liked USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM liked)
"""

_TOP_TEN_ENTRIES = """
SELECT * FROM stored_lists
QUALIFY 10 >= row_number() OVER (PARTITION BY model_name, user_id ORDER BY item_rank)
"""

_PER_USER_METRICS = """
    coalesce(len(list_intersect(movies, movie_ids)) / len(movies), 0) AS p,
    coalesce(len(list_intersect(movies, movie_ids)) / relevant_count, 0) AS r
"""

_MEAN_METRICS = """
    coalesce(avg(p), 0) AS precision_at_10, coalesce(avg(r), 0) AS recall_at_10,
    coalesce(avg(CASE WHEN p > 0 THEN 2 * p * r / (p + r) ELSE 0 END), 0) AS f1_at_10
"""

LIST_QUALITY = f"""
SELECT model_name, count(user_id) AS evaluated_users, count(movies) AS users_with_list, {_MEAN_METRICS}
FROM (
    SELECT *, {_PER_USER_METRICS}
    FROM (SELECT DISTINCT model_name, 'validation' AS split_name FROM stored_lists)
    LEFT JOIN ({RELEVANT_MOVIES}) USING (split_name)
    LEFT JOIN (
        SELECT model_name, user_id, list(movie_id) AS movies FROM ({_TOP_TEN_ENTRIES}) GROUP BY ALL
    ) USING (model_name, user_id)
) GROUP BY model_name
"""

POPULARITY_LIST_QUALITY = f"""
SELECT split_name, count(user_id) AS evaluated_users, {_MEAN_METRICS}
FROM (
    SELECT *, {_PER_USER_METRICS}
    FROM unnest(['validation', 'test']) sides(split_name)
    LEFT JOIN ({RELEVANT_MOVIES}) USING (split_name)
    LEFT JOIN (SELECT user_id, list(movie_id) AS movies FROM ({POPULARITY_UNSEEN_TOP_K}) GROUP BY ALL)
        USING (user_id)
) GROUP BY split_name
"""

SAVED_MODEL_TEST_METRICS = f"""
SELECT * FROM (
    SELECT count(saved_model) AS scored_rows, count(*) - scored_rows AS skipped_rows,
        sqrt(avg((saved_model - rating) ** 2)) AS rmse, avg(abs(saved_model - rating)) AS mae
    FROM ({_SCORED_SPLIT}) WHERE split_name = 'test'
) POSITIONAL JOIN (
    SELECT count(*) AS evaluated_users, count(movies) AS users_with_list, {_MEAN_METRICS}
    FROM (
        SELECT *, {_PER_USER_METRICS} FROM ({RELEVANT_MOVIES})
        LEFT JOIN (
            SELECT user_id, list(movie_id) AS movies FROM ({SAVED_MODEL_UNSEEN_TOP_K}) GROUP BY ALL
        ) USING (user_id)
        WHERE split_name = 'test'
    )
)
"""

COVERAGE = f"""
WITH movies AS (SELECT movie_id FROM ({CLEAN_MOVIES})),
    users AS (SELECT user_id FROM ({CLEAN_USERS}))
SELECT model_name,
    (SELECT count(*) FROM movies) AS catalogue_movies,
    count(DISTINCT movie_id) FILTER (movie_id IN (FROM movies)) AS recommended_movies,
    count(DISTINCT movie_id) FILTER (movie_id NOT IN (FROM movies)) AS unknown_movies,
    count(DISTINCT movie_id) FILTER (movie_id IN (FROM movies))
        / greatest((SELECT count(*) FROM movies), 1) AS movie_coverage,
    (SELECT count(*) FROM users) AS registered_users,
    count(DISTINCT user_id) FILTER (user_id IN (FROM users)) AS served_users,
    count(DISTINCT user_id) FILTER (user_id IN (FROM users))
        / greatest((SELECT count(*) FROM users), 1) AS user_coverage
FROM ({_TOP_TEN_ENTRIES}) GROUP BY model_name
"""

DAILY_TEST_ERRORS = f"""
SELECT make_timestamp(rated_at * 1000000)::DATE AS rating_date, count(*) AS test_rows,
    count(saved_model) AS scored_rows,
    sqrt(avg((saved_model - rating) ** 2)) AS rmse, avg(abs(saved_model - rating)) AS mae
FROM ({_SCORED_SPLIT})
WHERE split_name = 'test' AND rated_at BETWEEN 1 AND 253402300799 GROUP BY ALL
"""

HIT_RATE = f"""
SELECT hour_start, fallback, count(*) AS predictions, count(*) FILTER (hit) AS hits,
    hits / predictions AS hit_rate
FROM (
    SELECT {build_period_start_sql(3600)} AS hour_start, fallback, EXISTS (
        SELECT 1 FROM raw_ratings r
        WHERE r.user_id = p.user_id AND list_contains(movie_ids, r.movie_id)
            AND rating BETWEEN 4 AND 5
            AND rated_at::HUGEINT * 1000000 - epoch_us(requested_at) BETWEEN 1 AND 3600000000
    ) AS hit
    FROM (SELECT *, [entry.movie_id FOR entry IN served] AS movie_ids FROM ({PREDICTIONS})) p
    WHERE user_id IS NOT NULL
) GROUP BY hour_start, fallback
"""

PROMOTION_AUDIT = f"""
WITH lists AS MATERIALIZED (
    SELECT run_id, user_id, min_by(movie_id, (-score, movie_id), 10) AS movies
    FROM (
        SELECT run_id, user_id, movie_id,
            list_dot_product(u.factors::DOUBLE[], m.factors::DOUBLE[]) AS score
        FROM (FROM run_user_factors WHERE {IS_VALID_VECTOR}) u
        JOIN (FROM run_movie_factors WHERE {IS_VALID_VECTOR}) m USING (run_id)
    ) ANTI JOIN ({TEMPORAL_TRAIN}) USING (user_id, movie_id) GROUP BY ALL
), quality AS (
    SELECT move_id, {_MEAN_METRICS} FROM (
        SELECT *, {_PER_USER_METRICS} FROM (SELECT *, 'validation' AS split_name FROM champion_moves)
        LEFT JOIN ({RELEVANT_MOVIES}) USING (split_name) LEFT JOIN lists USING (run_id, user_id)
    ) GROUP BY move_id
), moves AS (
    SELECT *, lag(run_id) OVER past AS earlier_run, lag(f1_at_10) OVER past AS earlier_f1
    FROM champion_moves JOIN quality USING (move_id) WINDOW past AS (ORDER BY moved_at, move_id)
), kept AS (
    SELECT move_id, count(*) AS users,
        avg(len(list_intersect(later.movies, earlier.movies)) / len(earlier.movies)) AS kept_share
    FROM moves JOIN lists later USING (run_id)
    JOIN lists earlier ON earlier.run_id = earlier_run AND earlier.user_id = later.user_id
    GROUP BY move_id
)
SELECT move_id, version_no, run_id, served_users,
    served_users - coalesce(users, 0) AS gained_users,
    earlier_users - coalesce(users, 0) AS lost_users,
    kept_share, f1_at_10, coalesce(round(f1_at_10, 9) < round(earlier_f1, 9), false) AS regressed
FROM (
    SELECT *, (SELECT count(*) FROM lists WHERE lists.run_id = moves.run_id) AS served_users,
        (SELECT count(*) FROM lists WHERE lists.run_id = earlier_run) AS earlier_users
    FROM moves
) LEFT JOIN kept USING (move_id)
"""
