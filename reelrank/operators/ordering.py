"""Row numbering and ranking that avoid shuffling a whole table or a hot key to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_few_rows
from reelrank.sources.scratch import materialize

Order = Sequence[Column | str]

HOT_GROUP_ROWS = 100_000


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, rank: str = "item_rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark pushes a constant limit on a row number below the shuffle, so even a hot group shuffles
    at most ``k`` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, keys, order, 1, "_first").drop("_first")


def with_global_row_number(rows: DataFrame, order: Order, position: str) -> DataFrame:
    """Add a 1-based global row number in the given order, without a single-partition sort.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each
    partition's first id and row count are collected, to compute the offsets. The source partition
    id breaks ties, so heavily duplicated rows do not all land in one partition.
    """
    partitioned = materialize(
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *rows.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_slot"),
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets, next_position = {}, 1
    for partition_id, first_id, size in sorted(partition_stats):
        offsets[partition_id] = next_position - first_id
        next_position += size
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    offset = F.expr(f"array({offsets_sql})[_range]")
    return partitioned.select(*rows.columns, (F.col("_slot") + offset).alias(position))


def with_running_total(
    rows: DataFrame,
    key: str,
    bucket: Column,
    order: Order,
    amount: Column,
    before: str,
    total: str,
) -> DataFrame:
    """Add each group's running total of ``amount``, excluding the current row, and overall total.

    Groups are ordered by ``bucket`` and then by ``order``; neither key nor bucket may be null. Each
    bucket is summed independently and offset by the totals of the preceding buckets, so a hot group
    is spread over as many tasks as it has buckets.
    """
    bucketed = rows.withColumns({"_bucket": bucket, "_amount": amount})
    key_window = Window.partitionBy(key).orderBy("_bucket")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums = bucketed.groupBy(key, "_bucket").agg(F.sum("_amount").alias("_sum"))
    offsets = bucket_sums.select(
        key,
        "_bucket",
        (F.sum("_sum").over(key_window) - F.col("_sum")).alias("_shift"),
        F.sum("_sum").over(full_window).alias(total),
    )
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(*order)
    running_sum = F.sum("_amount").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, [key, "_bucket"]).select(
        *rows.columns,
        (F.col("_shift") + running_sum - F.col("_amount")).alias(before),
        total,
    )


def find_hot_groups(
    rows: DataFrame, key: str, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame | None:
    """Return the key and ``count`` of each group with more than ``hot_rows`` rows, or None."""
    hot_groups = rows.groupBy(key).count().filter(F.col("count") > hot_rows)
    return (
        None if hot_groups.isEmpty() else broadcast_if_few_rows(materialize(hot_groups))
    )


def with_group_row_number(
    rows: DataFrame,
    key: str,
    order: Order,
    position: str,
    size: str,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size. The key must not be null.

    Regular groups use a window function. To avoid skew, groups with more than ``hot_rows`` rows use
    a distributed sort instead, which gives the same result.
    """
    hot_keys = find_hot_groups(rows, key, hot_rows)
    if hot_keys is None:
        return _numbered_by_window(rows, key, order, position, size)

    numbered = with_global_row_number(
        rows.join(hot_keys, key, "left_semi"), [key, *order], position
    )
    group_stats = numbered.groupBy(key).agg(
        F.min(position).alias("_first"), F.count("*").alias(size)
    )
    skewed = numbered.join(broadcast_if_few_rows(materialize(group_stats)), key)
    regular = _numbered_by_window(
        rows.join(hot_keys, key, "left_anti"), key, order, position, size
    )
    return regular.unionByName(
        skewed.withColumn(position, F.col(position) - F.col("_first") + 1).drop(
            "_first"
        )
    )


def _numbered_by_window(
    rows: DataFrame, key: str, order: Order, position: str, size: str
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            position: F.row_number().over(window).cast("bigint"),
            size: F.count("*").over(full_window),
        }
    )
