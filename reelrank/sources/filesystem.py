"""Hadoop file system helpers for listing directories and storing small JSON documents."""

from __future__ import annotations

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names, fetched as one string because each Py4J call is slow."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small document, such as a report or a model's settings, as a single JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write((json.dumps(document, indent=2, sort_keys=True) + "\n").encode())
    finally:
        stream.close()


def update_json(spark: SparkSession, path: str, updates: dict) -> None:
    """Merge ``updates`` into a JSON document, overwriting matching keys and keeping the rest."""
    write_json(spark, path, (read_json(spark, path) or {}) | updates)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON document. Return None if it is missing or invalid, e.g. after a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
