"""Explicit schemas, so reads never depend on schema inference or on a table being non-empty."""

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES = "movie_id bigint, title string, genres string"
USERS = "user_id bigint, gender string, age int, occupation int, zip_code string"
LINES = "line_id bigint, line string"

USER_FACTORS = "user_id bigint, factors array<float>"
MOVIE_FACTORS = "movie_id bigint, factors array<float>"
STORED_LISTS = (
    "user_id bigint, model_name string, item_rank int, movie_id bigint, score double"
)

REQUESTS = (
    "request_id bigint, requested_at timestamp, endpoint string, user_id bigint, k int, "
    "outcome string, fallback boolean, latency_s double, "
    "served array<struct<movie_id: bigint, score: double>>"
)
RUNS = (
    "run_id bigint, experiment_id bigint, parent_run_id bigint, model_family string, "
    "stage string, start_time timestamp, "
    "params array<struct<param_name: string, param_value: string>>, "
    "rmse double, mae double, f1_at_10 double"
)
VERSIONS = (
    "experiment_id bigint, model_name string, version_no bigint, run_id bigint, "
    "created_at timestamp, is_champion boolean"
)
CHAMPION_MOVES = "move_id bigint, moved_at timestamp, version_no int, run_id bigint"

RANKED_LISTS = "user_id bigint, item_rank int, movie_id bigint, score double"
_METADATA_COLUMNS = "clean_title string, title string, genres string, release_year int"
RECOMMENDATIONS = f"{RANKED_LISTS}, {_METADATA_COLUMNS}"
POPULARITY = (
    "movie_id bigint, pop_rank int, rating_count bigint, mean_rating double, score double, "
    + _METADATA_COLUMNS
)

SOURCE_TABLES = {
    "raw_ratings": RATINGS,
    "raw_movies": MOVIES,
    "raw_users": USERS,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "user_lines": LINES,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
    "stored_lists": STORED_LISTS,
    "api_requests": REQUESTS,
    "model_runs": RUNS,
    "model_versions": VERSIONS,
    "champion_moves": CHAMPION_MOVES,
    "run_user_factors": f"run_id bigint, {USER_FACTORS}",
    "run_movie_factors": f"run_id bigint, {MOVIE_FACTORS}",
}
