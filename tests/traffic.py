"""Test helpers for measuring shuffle volume, leaked shuffle files and peak memory."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


def measure_transferred_bytes(
    spark: SparkSession, func: Callable[[], object], method_name: str = "groupBy"
) -> int:
    """Sum the bytes in binary columns of all DataFrames on which ``func`` calls ``method_name``."""
    df_class, sizes = type(spark.range(0)), []
    original_method = getattr(df_class, method_name)

    def method_spy(df, *args):
        if lengths := [
            F.length(name) for name, dtype in df.dtypes if dtype == "binary"
        ]:
            sizes.append(df.select(F.sum(sum(lengths))).first()[0] or 0)
        return original_method(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, method_name, method_spy)
        func()
    return sum(sizes)


def count_leaked_shuffles(spark: SparkSession, func: Callable[[], object]) -> int:
    """Count the shuffles ``func`` leaves on disk when its DataFrames are not garbage collected."""
    df_class, retained_dfs = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def to_arrow_and_retain(df):
        retained_dfs.append(df)
        return original_to_arrow(df)

    def list_shuffle_ids() -> set[str]:
        files = (
            file
            for local_dir in local_dirs
            for file in Path(str(local_dir)).glob("*/shuffle_*.data")
        )
        return {file.name.split("_")[1] for file in files}

    existing_ids = list_shuffle_ids()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "toArrow", to_arrow_and_retain)
        func()
    return len(list_shuffle_ids() - existing_ids)


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by ``func`` in this process."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
