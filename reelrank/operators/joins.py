"""Join and union helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000
BROADCAST_WIDE_ROWS = 200_000
BROADCAST_BYTES = 64_000_000


def join_lookup(
    facts: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key; the fact columns come first.

    No broadcast hint is added: Spark broadcasts the table if it is small enough, and otherwise
    adaptive query execution splits skewed partitions across tasks. Skew handling requires both
    sides to come directly from a shuffle, which is not true of a table just aggregated by the join
    key. Joining on an equivalent derived key forces a separate shuffle of that table.
    """
    join_keys = [on] if isinstance(on, str) else on
    derived_keys = {f"_lookup_{key}": F.greatest(key, key) for key in join_keys}
    conditions = [
        F.col(key) == F.col(name) for key, name in zip(join_keys, derived_keys)
    ]
    return facts.join(
        table.withColumns(derived_keys).drop(*join_keys), conditions, how
    ).drop(*derived_keys)


def broadcast_if_few_rows(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow numeric table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark switches to a broadcast join at runtime only after the other side has been shuffled,
    which is costly when that side has large text columns. Larger tables use a shuffle join.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def broadcast_if_few_bytes(table: DataFrame) -> DataFrame:
    """Like ``broadcast_if_few_rows``, but also limit the JSON size, for string or array columns."""
    row_sizes = table.select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes"))
    row_count, total_bytes = row_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    can_broadcast = row_count <= BROADCAST_WIDE_ROWS and total_bytes <= BROADCAST_BYTES
    return F.broadcast(table) if can_broadcast else table


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls if ``fill_missing``."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
