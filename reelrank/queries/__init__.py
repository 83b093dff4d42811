"""Predefined queries over a directory of the service's source tables.

Every query takes a session and ``sf_dir``, the source data directory, and returns a DataFrame.
Queries that write tables, models or reports use a new directory under ``spark.checkpoint.dir``;
use ``reelrank.plans`` or the command line to choose the output location.

Each module has a companion ``*_sql`` module with reference DuckDB SQL for the exact results.
"""
