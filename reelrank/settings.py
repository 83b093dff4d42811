"""Typed job settings and settings file loading."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, fields, replace
from pathlib import Path

DEFAULT_SEED = 42
DEFAULT_K = 10
MAX_K = 50


class BadSettings(ValueError):
    """Raised when a settings file is invalid or cannot be loaded."""


@dataclass(frozen=True)
class Paths:
    """Job input and output paths. Any Hadoop file system URI is supported."""

    raw: str = "data/raw"
    processed: str = "data/processed"
    store: str = "data/store"
    models: str = "data/models"
    serving: str = "data/serving"
    tracking: str = "data/tracking"
    monitoring: str = "data/monitoring"

    @classmethod
    def under(cls, root: str, **overrides: str) -> Paths:
        """Build paths as subdirectories of ``root``, except for those given in ``overrides``."""
        return cls(
            **{
                path_field.name: f"{root}/{path_field.name}"
                for path_field in fields(cls)
            }
            | overrides
        )

    def raw_file(self, name: str) -> str:
        return f"{self.raw}/{name}.dat"

    def processed_table(self, name: str) -> str:
        return f"{self.processed}/{name}"

    def run_model(self, run_id: int) -> str:
        return f"{self.models}/runs/{run_id}"

    @property
    def quality_report(self) -> str:
        return f"{self.processed}/quality_report.json"

    @property
    def quarantine(self) -> str:
        return f"{self.processed}/quarantine"

    @property
    def factor_model(self) -> str:
        return f"{self.models}/explicit_als"

    @property
    def metrics(self) -> str:
        return f"{self.models}/metrics.json"

    @property
    def popularity(self) -> str:
        return f"{self.serving}/popularity"

    @property
    def recommendations(self) -> str:
        return f"{self.serving}/recommendations"

    @property
    def experiments(self) -> str:
        return f"{self.models}/experiments"


@dataclass(frozen=True)
class Training:
    """Settings for preprocessing, the quality gate and the factor model behind the stored lists."""

    sample_fraction: float = 1.0
    max_dropped_ratio: float = 0.2
    train_share: float = 0.8
    n_factors: int = 20
    n_iterations: int = 10
    reg: float = 0.08
    implicit: bool = False
    list_length: int = DEFAULT_K


@dataclass(frozen=True)
class Tuning:
    """Settings for each model family's random hyperparameter search."""

    trials: int = 8
    shortlist: int = 3
    parallel_trials: int = 8
    tree_bins: int = 32


@dataclass(frozen=True)
class Serving:
    """Default and maximum number of recommendations per request."""

    default_k: int = DEFAULT_K
    max_k: int = MAX_K


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration."""

    seed: int = DEFAULT_SEED
    experiment_id: int = 1
    paths: Paths = Paths()
    training: Training = Training()
    tuning: Tuning = Tuning()
    serving: Serving = Serving()
    spark: dict[str, object] = field(default_factory=dict)

    def sampling(self, fraction: float) -> Settings:
        """Return a copy of these settings that samples the given fraction of the ratings."""
        return replace(self, training=replace(self.training, sample_fraction=fraction))


def load_settings(path: str | Path) -> Settings:
    """Read a TOML or YAML settings file. Omitted keys keep their defaults; unknown keys raise."""
    config = _parse_settings_file(Path(path))
    paths_config = config.pop("paths", {})
    try:
        return Settings(
            paths=Paths.under(paths_config.pop("root", "data"), **paths_config),
            training=Training(**config.pop("training", {})),
            tuning=Tuning(**config.pop("tuning", {})),
            serving=Serving(**config.pop("serving", {})),
            **config,
        )
    except TypeError as error:
        raise BadSettings(f"Unknown setting in {path}: {error}") from error


def _parse_settings_file(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return tomllib.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise BadSettings(
            f"Reading {path} needs PyYAML; install it or use TOML."
        ) from error
    return yaml.safe_load(text) or {}
