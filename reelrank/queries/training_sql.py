"""DuckDB reference SQL for the run log and model registry queries."""

BEST_RUNS = """
SELECT experiment_id, model_family, run_id, f1_at_10,
    make_timestamp(epoch_us(start_time)) AS start_time,
    count(*) OVER family AS scored_runs,
    make_timestamp(epoch_us(max(start_time) OVER family)) AS newest_start
FROM model_runs
WHERE stage = 'best_model' AND model_family <> '' AND NOT isnan(f1_at_10)
WINDOW family AS (PARTITION BY experiment_id, model_family)
QUALIFY 1 = row_number() OVER (family ORDER BY f1_at_10 DESC, start_time DESC, run_id DESC)
"""


def _parse_param_sql(name: str, pattern: str, sql_type: str) -> str:
    value_expr = f"[p FOR p IN params IF p.param_name = '{name}'][1].param_value"
    return f"CASE WHEN regexp_full_match({value_expr}, '{pattern}') THEN {value_expr} END::{sql_type} AS {name}"


_WHOLE = "[0-9]{1,9}"
_REAL = r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

BASE_PARAMS = f"""
WITH settings AS (
    SELECT best.experiment_id, run_id,
        {_parse_param_sql("n_factors", _WHOLE, "INT")}, {_parse_param_sql("n_epochs", _WHOLE, "INT")},
        {_parse_param_sql("lr_all", _REAL, "DOUBLE")}, {_parse_param_sql("reg_all", _REAL, "DOUBLE")}
    FROM ({BEST_RUNS}) best JOIN model_runs USING (run_id) WHERE best.model_family = 'svd'
)
SELECT experiment_id, run_id AS source_run_id, run_id IS NULL AS is_default,
    coalesce(n_factors, 50) AS n_factors, coalesce(n_epochs, 20) AS n_epochs,
    coalesce(lr_all, 0.005) AS lr_all, coalesce(reg_all, 0.02) AS reg_all
FROM (SELECT DISTINCT experiment_id FROM model_runs)
LEFT JOIN (SELECT * FROM settings WHERE COLUMNS(*) IS NOT NULL) USING (experiment_id)
"""

SHORTLISTED_TRIALS = """
SELECT run_id, parent_run_id, model_family,
    row_number() OVER (search ORDER BY direction * objective_value, run_id)::INT AS trial_rank,
    objective_name, objective_value, count(*) OVER search AS scored_trials
FROM (
    SELECT *, 'f1_at_10' AS objective_name, f1_at_10 AS objective_value, -1 AS direction, 1 AS kept
    FROM model_runs WHERE model_family = 'als'
    UNION ALL SELECT *, 'rmse', rmse, 1, 3 FROM model_runs WHERE model_family <> 'als'
)
WHERE stage = 'tuning_trial' AND parent_run_id IS NOT NULL AND NOT isnan(objective_value)
WINDOW search AS (PARTITION BY parent_run_id, model_family)
QUALIFY trial_rank <= kept
"""

REGISTRY_AFTER_PROMOTION = f"""
WITH winners AS (
    SELECT experiment_id, run_id FROM ({BEST_RUNS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY experiment_id ORDER BY f1_at_10 DESC, newest_start DESC, model_family)
)
SELECT experiment_id, model_name, version_no::BIGINT AS version_no, run_id,
    is_champion
        AND NOT (model_name = 'prod' AND experiment_id IN (SELECT experiment_id FROM winners))
        AS is_champion,
    false AS is_new
FROM model_versions
UNION ALL
SELECT experiment_id, 'prod', (
        SELECT coalesce(max(version_no), 0)::BIGINT + 1 FROM model_versions v
        WHERE v.experiment_id = winners.experiment_id AND model_name = 'prod'
    ), run_id, true, true
FROM winners
"""
