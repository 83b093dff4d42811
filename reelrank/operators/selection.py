"""Model selection over logged runs, and the resulting model registry updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_number
from reelrank.operators.joins import join_lookup
from reelrank.operators.ordering import first_per_group, top_k_per_group

PARENT_STAGE = "tuning_parent"
TRIAL_STAGE = "tuning_trial"
BEST_STAGE = "best_model"
SERVED_MODEL_NAME = "prod"

BASE_FAMILY = "svd"
# The only family that does not predict ratings, so it is tuned on ranking quality alone.
RANKING_ONLY_FAMILY = "als"

# Expected run log format, type and default for each hyperparameter of the hybrid's base model.
INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
FLOAT_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
BASE_PARAM_SPECS = {
    "n_factors": (INTEGER_PATTERN, "int", 50),
    "n_epochs": (INTEGER_PATTERN, "int", 20),
    "lr_all": (FLOAT_PATTERN, "double", 0.005),
    "reg_all": (FLOAT_PATTERN, "double", 0.02),
}


def _filter_scored_runs(runs: DataFrame) -> DataFrame:
    is_best = F.col("stage") == BEST_STAGE
    return runs.filter(is_best & (F.col("model_family") != "") & is_number("f1_at_10"))


def _run_ordering_key() -> Column:
    return F.struct("f1_at_10", "start_time", "run_id")


def get_best_run_per_family(runs: DataFrame) -> DataFrame:
    """Return each model family's all-time best run; a newer but worse run does not replace it."""
    return (
        _filter_scored_runs(runs)
        .groupBy("experiment_id", "model_family")
        .agg(
            F.max(_run_ordering_key()).alias("best"),
            F.count("*").alias("scored_runs"),
            F.max("start_time").alias("newest_start"),
        )
        .select(
            "experiment_id",
            "model_family",
            "best.run_id",
            "best.f1_at_10",
            "best.start_time",
            "scored_runs",
            "newest_start",
        )
    )


def select_champions(runs: DataFrame) -> DataFrame:
    """Select each experiment's best run. Ties go to the most recently trained family."""
    order = [F.desc("f1_at_10"), F.desc("newest_start"), "model_family"]
    return first_per_group(get_best_run_per_family(runs), ["experiment_id"], order)


def assign_next_versions(new_entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign the next registry version, given one new entry per experiment and model name."""
    keys = ["experiment_id", "model_name"]
    latest_versions = registry.groupBy(keys).agg(
        F.max("version_no").alias("version_no")
    )
    versioned = new_entries.join(latest_versions, keys, "left").withColumns(
        {
            "version_no": F.zeroifnull("version_no") + 1,
            "created_at": F.current_timestamp(),
        }
    )
    return versioned.select(registry.columns)


def compute_promotion_changes(
    new_champions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the registry rows to write for a promotion: new champions and demoted ones."""
    promoted = new_champions.select(
        "experiment_id",
        "run_id",
        F.lit(SERVED_MODEL_NAME).alias("model_name"),
        F.lit(True).alias("is_champion"),
    )
    current_champions = registry.filter(
        (F.col("model_name") == SERVED_MODEL_NAME) & F.col("is_champion")
    )
    demoted = join_lookup(
        current_champions,
        new_champions.select("experiment_id"),
        "experiment_id",
        "left_semi",
    )
    return assign_next_versions(promoted, registry).union(
        demoted.withColumn("is_champion", F.lit(False))
    )


def get_tuned_base_params(runs: DataFrame) -> DataFrame:
    """Return each experiment's best SVD hyperparameters, or all defaults if any fails to parse."""
    best_runs = (
        _filter_scored_runs(runs.filter(F.col("model_family") == BASE_FAMILY))
        .groupBy("experiment_id")
        .agg(F.max_by(F.struct("run_id", "params"), _run_ordering_key()).alias("best"))
        .select("experiment_id", "best.*")
    )
    param_cols = [
        _extract_param(name, pattern).cast(dtype).alias(name)
        for name, (pattern, dtype, _) in BASE_PARAM_SPECS.items()
    ]
    valid_params = best_runs.select("experiment_id", "run_id", *param_cols).dropna()
    experiments = runs.select("experiment_id").distinct()
    return experiments.join(valid_params, "experiment_id", "left").select(
        "experiment_id",
        F.col("run_id").alias("source_run_id"),
        F.isnull("run_id").alias("is_default"),
        *(
            F.nvl(name, F.lit(default)).alias(name)
            for name, (*_, default) in BASE_PARAM_SPECS.items()
        ),
    )


def _extract_param(name: str, pattern: str) -> Column:
    """Return the first ``params`` value with this name, or null unless it matches ``pattern``."""
    value = F.get(F.filter("params", lambda entry: entry["param_name"] == name), 0)[
        "param_value"
    ]
    return F.when(value.rlike(pattern), value)


def shortlist_trials(runs: DataFrame, size: int = 3) -> DataFrame:
    """Select the trials of each hyperparameter search to evaluate on ranking quality.

    Keeps the ``size`` trials with the lowest RMSE, or only the best if the objective is already F1.
    """
    search_keys = ["parent_run_id", "model_family"]
    uses_f1 = F.col("model_family") == RANKING_ONLY_FAMILY
    trials = (
        runs.filter(F.col("stage") == TRIAL_STAGE)
        .dropna(subset=search_keys)
        .select(
            "run_id",
            *search_keys,
            F.when(uses_f1, F.col("f1_at_10"))
            .otherwise(F.col("rmse"))
            .alias("objective_value"),
        )
        .filter(is_number("objective_value"))
    )
    loss = F.when(uses_f1, -F.col("objective_value")).otherwise(
        F.col("objective_value")
    )
    top_trials = top_k_per_group(
        trials, search_keys, [loss, "run_id"], size, "trial_rank"
    )
    trial_counts = trials.groupBy(search_keys).agg(F.count("*").alias("scored_trials"))
    return (
        top_trials.filter(~uses_f1 | (F.col("trial_rank") == 1))
        .join(trial_counts, search_keys)
        .select(
            "run_id",
            *search_keys,
            "trial_rank",
            F.when(uses_f1, "f1_at_10").otherwise("rmse").alias("objective_name"),
            "objective_value",
            "scored_trials",
        )
    )
