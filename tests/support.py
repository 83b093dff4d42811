"""Helpers for building small DataFrames and comparing results, ignoring row order and rounding error."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.sources.schemas import SOURCE_TABLES
from reelrank.sources.tables import from_records, source_path


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return from_records(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the source tables in ``data_dir`` and any extra tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            path = source_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def configured(spark: SparkSession, conf: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in arrow_table.columns)
    )
    return sorted(rows, key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], context: str = ""
) -> None:
    """Assert that rows match in any order, counting duplicates, with floats compared to nine digits."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    differences = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first {differences[0]} {context}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)} {context}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, context: str = ""
) -> None:
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, collect_sorted_rows(expected), context)


def assert_ranked_lists(
    ranked_lists: DataFrame, unseen: DataFrame | None = None
) -> list[tuple]:
    """Assert that the lists satisfy the ranking invariants and exclude ``unseen`` pairs; return their rows."""
    rows = sorted(
        collect_sorted_rows(
            ranked_lists.select("user_id", "item_rank", "movie_id", "score")
        )
    )
    for _, entries in groupby(rows, key=lambda row: row[0]):
        _, ranks, movie_ids, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(movie_ids)) + 1))
        assert all(map(math.isfinite, scores))
        sort_keys = [(-score, movie_id) for score, movie_id in zip(scores, movie_ids)]
        assert sort_keys == sorted(sort_keys)
    if unseen is not None:
        recommended_pairs = {(user_id, movie_id) for user_id, _, movie_id, _ in rows}
        assert recommended_pairs.isdisjoint(
            collect_sorted_rows(unseen.select("user_id", "movie_id"))
        )
    return rows


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | tuple)]
    return repr(exact_values), repr(_round_floats(row))


def _round_floats(value):
    if isinstance(value, tuple):
        return tuple(map(_round_floats, value))
    return round(value, 6) + 0.0 if isinstance(value, float) else value


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
