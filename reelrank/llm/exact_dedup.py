"""Sort-based exact deduplication that compares full content instead of relying on hashes.

The normalized bytes are range-partitioned using sampled splitters. Within each range, Spark's
external sort makes identical texts adjacent, and each is compared in full with the previous row. A
splitter may fall among the copies of one text, so a heavily duplicated text spans many ranges
instead of skewing one. Only the first row of each run at a splitter is compared again across ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.rows import WHITESPACE, array_literal, deduplicate_texts
from reelrank.session import shuffle_partitions
from reelrank.sources.scratch import materialize

SAMPLES_PER_RANGE = 32
SPLITTER_BYTES = 24


def find_exact_duplicates(docs: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every
    document. Each group keeps the longest original text, with ties broken by the smallest id.
    Null, empty and blank texts form one group, and long texts are compared in full. Rows with a
    null id are dropped, repeated ids are deduplicated, other columns are ignored, and empty input
    produces no rows. ``n_ranges`` defaults to the number of shuffle partitions.
    """
    n_ranges = n_ranges or shuffle_partitions(docs.sparkSession)
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, F.col("text")
    )
    contents = deduplicate_texts(docs).select(
        "doc_id",
        F.length("text").alias("code_points"),
        normalized_text.cast("binary").alias("content"),
    )
    runs = materialize(
        _group_within_ranges(contents, _sample_splitters(contents, n_ranges))
    )
    groups = runs.filter(~F.col("at_splitter")).unionByName(
        _merge_boundary_groups(runs.filter("at_splitter"))
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _dedup_order() -> list[Column]:
    return [F.desc("code_points"), F.asc("doc_id")]


def _content_signature() -> Column:
    """Combine the content's prefix and length into a signature that identical texts share."""
    return F.concat_ws(
        " ", F.hex(F.substring("content", 1, SPLITTER_BYTES)), F.length("content")
    )


def _sort_key() -> Column:
    return F.concat_ws(
        "#", _content_signature(), F.hex(F.xxhash64("doc_id", "code_points"))
    )


def _sample_splitters(contents: DataFrame, n_ranges: int) -> list[str]:
    """Sample at most ``n_ranges`` - 1 short keys that partition the rows evenly.

    The choice of splitters never affects the result.
    """
    stride = max(1, contents.count() // (n_ranges * SAMPLES_PER_RANGE))
    sample = contents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0)
    keys = sample.select(_sort_key().alias("key"))
    quantiles = keys.withColumn("tile", F.ntile(n_ranges).over(Window.orderBy("key")))
    return sorted(
        key for _, key in quantiles.groupBy("tile").agg(F.min("key")).collect()
    )[1:]


def _range_index(key: Column, splitters: list[str]) -> Column:
    """Count the splitters less than or equal to the key, using binary search."""
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]
    bounds = array_literal(splitters, "string")
    return F.aggregate(
        array_literal(steps, "int"),
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= key, low + step
        ).otherwise(low),
    )


def _group_within_ranges(contents: DataFrame, splitters: list[str]) -> DataFrame:
    """Group duplicates within each range, retaining content only for runs that may span ranges."""
    keyed = contents.withColumn("key", _sort_key())
    with_range = keyed.withColumn("range", _range_index(F.col("key"), splitters)).drop(
        "key"
    )
    content_window = Window.partitionBy("range").orderBy("content", *_dedup_order())
    with_run_starts = with_range.repartitionById(
        len(splitters) + 1, "range"
    ).withColumns(
        {
            "place": F.row_number().over(content_window),
            "is_first": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
        }
    )

    boundaries = array_literal(
        ["", *(key.partition("#")[0] for key in splitters), ""], "string"
    )
    at_splitter = _content_signature().isin(
        boundaries[F.col("range")], boundaries[F.col("range") + 1]
    )
    pruned = with_run_starts.withColumns(
        {
            "at_splitter": at_splitter,
            "keep_id": F.when(F.col("is_first"), F.col("doc_id")),
            "text_sha256": F.when(F.col("is_first"), F.sha2("content", 256)),
            "content": F.when(F.col("is_first") & at_splitter, F.col("content")),
        }
    )
    fill_window = Window.partitionBy("range").orderBy("place")
    forward_filled = pruned.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(fill_window)
            for name in ("keep_id", "text_sha256")
        }
    )
    run_size = F.count("*").over(Window.partitionBy("range", "keep_id"))
    return forward_filled.withColumn("group_size", run_size).drop(
        "range", "place", "is_first"
    )


def _merge_boundary_groups(runs: DataFrame) -> DataFrame:
    """Merge runs with identical content across ranges. Each range has at most one run per text."""
    content_window = Window.partitionBy("content").orderBy(*_dedup_order())
    full_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = runs.filter(F.col("content").isNotNull()).select(
        F.col("doc_id").alias("run"),
        F.first("doc_id").over(full_window).alias("keep_id"),
        F.sum("group_size").over(full_window).alias("group_size"),
    )
    members = runs.drop("group_size").withColumnRenamed("keep_id", "run")
    return members.join(merged, "run").drop("run")
