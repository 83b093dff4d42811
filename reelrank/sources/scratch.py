"""Intermediate tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet there. These tables survive executor loss, support column
pruning, and give the optimiser actual sizes for choosing join strategies. This is the only module
that deletes files, and it deletes only the directories it has named and created itself.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from reelrank.session import is_local
from reelrank.sources import filesystem

_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dfs: ContextVar[list[DataFrame] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which MLlib is pointed to as well.

    Only a single-machine session may leave the setting open and get a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelrank-")
        _delete_on_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/reelrank-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, outlive_scope: bool = False
) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, truncating its lineage.

    The result belongs to ``spark`` if given, and otherwise to the DataFrame's own session. The
    files are deleted when the application exits, or at the end of an enclosing
    ``releasing_intermediates`` block unless ``outlive_scope`` is set.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    _delete_on_exit(spark, path)

    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _path_by_df[materialized_df] = path
    if (tracked_dfs := _scoped_dfs.get()) is not None and not outlive_scope:
        tracked_dfs.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames from ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if df in _path_by_df:
            fs, hadoop_path = filesystem.resolve_path(
                df.sparkSession, _path_by_df.pop(df)
            )
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """Release DataFrames this thread materialises in the block, so streams do not fill the disk."""
    tracked_dfs: list[DataFrame] = []
    token = _scoped_dfs.set(tracked_dfs)
    try:
        yield
    finally:
        _scoped_dfs.reset(token)
        release(*tracked_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block, preserving its partitioning for iterative training.

    Lineage is retained, so partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size, and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def collect_and_cleanup(rows: DataFrame) -> pa.Table:
    """Collect a single-use DataFrame of bounded size to Arrow, then clean up its shuffle files.

    Shuffle files would otherwise accumulate across training iterations until garbage collection
    removes them. Shuffles upstream of a cached DataFrame are kept.
    """
    table = rows.toArrow()
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return table


def _delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
