"""Common interface and persistence for fitted recommender models."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.models.pairs import KNOWN_FLAG_COLUMNS, with_vectors
from reelrank.settings import DEFAULT_K
from reelrank.sources import filesystem, versions

METADATA_FILE = "model.json"


@dataclass(frozen=True, eq=False)
class Recommender(ABC):
    """Base class for models that score user-movie pairs from user and movie vectors.

    Both tables have an id and a ``vector`` column. Fields added by subclasses must be
    JSON-serializable and must not grow with the size of the data.
    """

    users: DataFrame
    movies: DataFrame

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``known_user``, ``known_movie`` and ``prediction`` to every row."""

    @abstractmethod
    def _rank(self, users: DataFrame, k: int, seen: DataFrame | None) -> DataFrame:
        """Return ranked lists for the given rows of the user table."""

    def recommend(
        self,
        k: int = DEFAULT_K,
        users: DataFrame | None = None,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` movies per user, excluding ``seen`` pairs.

        Covers all known users unless ``users`` is given. Unknown users get no rows; the serving
        layer handles them with its fallback.
        """
        target_users = self.users
        if users is not None:
            target_users = target_users.join(
                users.select("user_id").distinct(), "user_id", "left_semi"
            )
        return self._rank(target_users, k, seen)

    def epoch_losses(self) -> list[float | None]:
        """Return the training loss per epoch, if the model tracks it."""
        return []

    def has_diverged(self) -> bool:
        return not all(math.isfinite(loss or 0) for loss in self.epoch_losses())

    def save(self, path: str) -> None:
        """Write both tables to a new version directory, then the metadata as a commit marker."""
        spark = self.users.sparkSession
        version_dir = versions.new_version_path(spark, path)
        metadata = {field.name: getattr(self, field.name) for field in fields(self)}
        for name in ("users", "movies"):
            table = metadata[name]
            table.write.parquet(f"{version_dir}/{name}")
            metadata[name] = table.schema.jsonValue()
        metadata["kind"] = type(self).__name__
        filesystem.write_json(spark, f"{version_dir}/{METADATA_FILE}", metadata)

    def _predicted(self, pairs: DataFrame, prediction: Column) -> DataFrame:
        """Build ``predict`` output from an expression over ``user_vector`` and ``movie_vector``."""
        joined = with_vectors(pairs, self.users, self.movies)
        return joined.select(
            *pairs.columns, *KNOWN_FLAG_COLUMNS, prediction.alias("prediction")
        )


def read_model_fields(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Return the class name and field values of the latest fully saved model."""
    for version_dir in versions.iter_versions_newest_first(spark, path):
        if field_values := filesystem.read_json(
            spark, f"{version_dir}/{METADATA_FILE}"
        ):
            for name in ("users", "movies"):
                schema = StructType.fromJson(field_values[name])
                field_values[name] = spark.read.schema(schema).parquet(
                    f"{version_dir}/{name}"
                )
            return field_values.pop("kind"), field_values
    raise FileNotFoundError(f"There is no complete model at {path}.")
