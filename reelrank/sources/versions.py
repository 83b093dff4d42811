"""Versioned tables that can be replaced safely while they are being read.

Each version is written to a new directory, and readers use the latest committed one. Partial writes
are never visible, and concurrent readers are unaffected.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import filesystem
from reelrank.sources.tables import from_records

VERSION_NAME_PATTERN = re.compile(r"v([0-9]{10})-[0-9a-f]{8}")


def iter_versions_newest_first(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield all version directories under ``path``, newest first, including uncommitted ones."""
    names = filter(VERSION_NAME_PATTERN.fullmatch, filesystem.list_names(spark, path))
    return (f"{path}/{name}" for name in sorted(names, reverse=True))


def new_version_path(spark: SparkSession, path: str) -> str:
    """Return a unique directory path that sorts after all existing versions under ``path``."""
    latest_path = next(iter_versions_newest_first(spark, path), None)
    next_version = (
        int(VERSION_NAME_PATTERN.findall(latest_path)[-1]) + 1 if latest_path else 1
    )
    return f"{path}/v{next_version:010d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table and read it back."""
    version_dir = new_version_path(df.sparkSession, path)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        version_dir
    )
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def read_latest_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table's latest committed version, or return an empty DataFrame if there is none."""
    for version_dir in iter_versions_newest_first(spark, path):
        if filesystem.exists(spark, f"{version_dir}/_SUCCESS"):
            return spark.read.schema(schema).parquet(version_dir)
    return from_records(spark, [], schema)
