"""Near-duplicate embedding detection with spherical-cap filters and exact cosine verification.

The number of filters scales with the table, so each holds a few hundred vectors. A filter skewed by
a dense cluster is split into blocks, and each pair of blocks (a tile) is one matrix product in a
task. Edges are counted and contracted within the tile and are never materialized as rows. A pair
is counted only in the first filter that both vectors match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    from_blobs,
    parent_indices,
    concat_ranges,
    to_blobs,
    to_matrix,
)
from reelrank.llm.cap_filters import CapFilters, design_filters, normalize_rows
from reelrank.llm.components import (
    connected_components,
    find_local_roots,
    replace_with_roots,
)
from reelrank.llm.rows import deduplicate_by_id
from reelrank.operators.joins import broadcast_if_few_rows, join_lookup
from reelrank.sources.scratch import materialize, releasing_intermediates

DECODE_BATCH_SIZE = 1_000
FILTER_MATCH_SCHEMA = "dimensions int, filter long, vec_id long, copies long, vector binary, earlier binary"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Cosine similarity threshold and the target recall for pairs exactly at that threshold.

    Recall is higher for more similar pairs. Filter and block sizes only tune how work is split.
    """

    cosine: float = 0.9
    recall: float = 0.98
    filter_vectors: int = 256
    block_vectors: int = 1_024
    seed: int = 42


def find_embedding_duplicates(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding`` vector.

    The smallest id in each component is kept. Vectors that are null, empty or zero, or that contain
    a null or non-finite value, are never linked, nor are vectors of different lengths. Identical
    valid vectors are always linked. Rows with a null id are dropped, repeated ids are deduplicated,
    other columns are ignored, and empty input produces no rows.
    """
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    dtype, element_type = (
        (np.float32, "float") if is_float32 else (np.float64, "double")
    )
    vector = F.col("embedding").cast(f"array<{element_type}>")
    projected = embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    deduplicated = deduplicate_by_id(projected, "vec_id", "vector")
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_vectors = deduplicated.filter(
        is_finite & F.exists("vector", lambda x: x != 0)
    )

    with releasing_intermediates():
        agg_exprs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
        distinct_vectors = materialize(valid_vectors.groupBy("vector").agg(*agg_exprs))
        tiles = _assign_tiles(
            _match_filters(distinct_vectors, dtype, settings), settings
        )
        edges = materialize(_verify_candidates(tiles, dtype, settings))
        roots = connected_components(edges)

        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        vector_stats = distinct_vectors.join(degrees, "node", "left").select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("node").alias("component_id"),
        )
        component = F.coalesce("component_id", "vec_id")
        result = join_lookup(
            deduplicated,
            replace_with_roots(vector_stats, "component_id", roots),
            "vector",
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
        return materialize(result, outlive_scope=True)


def _match_filters(
    distinct_vectors: DataFrame, dtype: type, settings: EmbeddingSettings
) -> DataFrame:
    """Return one row per vector and matching filter, with its preceding matches in ``earlier``."""
    with_dimensions = distinct_vectors.withColumn("dimensions", F.size("vector"))
    design_args = settings.cosine, settings.recall, settings.seed
    filter_params = distinct_vectors.sparkSession.sparkContext.broadcast(
        {
            dimensions: astuple(
                design_filters(
                    dimensions, count / settings.filter_vectors, *design_args
                )
            )
            for dimensions, count in with_dimensions.groupBy("dimensions")
            .count()
            .collect()
        }
    )

    def decode_batch(batch: pa.RecordBatch, filters: CapFilters) -> pa.RecordBatch:
        vectors = to_matrix(batch["vector"])
        rows, filter_ids = filters.decode(normalize_rows(vectors))
        row_starts = np.searchsorted(rows, rows)
        n_earlier = np.arange(len(rows)) - row_starts
        return pa.record_batch(
            {
                "dimensions": batch["dimensions"].take(rows),
                "filter": filter_ids,
                "vec_id": batch["node"].take(rows),
                "copies": batch["copies"].take(rows),
                "vector": to_blobs(vectors.astype(dtype)[rows], np.ones_like(rows)),
                "earlier": to_blobs(
                    filter_ids[concat_ranges(row_starts, n_earlier)], n_earlier
                ),
            }
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dimensions"].to_numpy()
            for dimensions in np.unique(lengths).tolist():
                same_dim_batch = batch.filter(lengths == dimensions)
                for offset in range(0, len(same_dim_batch), DECODE_BATCH_SIZE):
                    chunk = same_dim_batch.slice(offset, DECODE_BATCH_SIZE)
                    yield decode_batch(
                        chunk, CapFilters(*filter_params.value[dimensions])
                    )

    return with_dimensions.mapInArrow(decode_partition, FILTER_MATCH_SCHEMA)


def _assign_tiles(filter_matches: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Replicate each vector to every block pair in its filter that includes its own block."""
    keys = ["dimensions", "filter"]
    n_blocks = F.ceil(F.count("*") / settings.block_vectors)
    skewed_filters = materialize(
        filter_matches.groupBy(*keys).agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    with_block_counts = filter_matches.join(
        broadcast_if_few_rows(skewed_filters), keys, "left"
    ).fillna(1, "blocks")
    block_pairs = with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return block_pairs.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    ).drop("blocks", "partner")


def _verify_candidates(
    tiles: DataFrame, dtype: type, settings: EmbeddingSettings
) -> DataFrame:
    """Return each linked vector's edge count and smallest reachable id within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        ids, copies, block, low, high = (
            tile[name].to_numpy()
            for name in ("vec_id", "copies", "block", "low", "high")
        )
        unit_vectors = normalize_rows(
            from_blobs(tile["vector"], dtype)[0].reshape(len(ids), -1).astype(float)
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= settings.cosine
        if low[0] == high[0]:
            adjacency = np.triu(adjacency, 1)

        left_mask = adjacency.any(axis=1)
        right_mask = adjacency.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        adjacency = adjacency[left_mask][:, right_mask]
        adjacency &= ~_shares_earlier_filter(tile["earlier"], left, right)
        n_links = np.zeros(len(ids), np.int64)
        n_links[left] += adjacency @ copies[right]
        n_links[right] += copies[left] @ adjacency
        left_idx, right_idx = np.nonzero(adjacency)
        roots = ids[find_local_roots(left[left_idx], right[right_idx], len(ids))]
        return pa.table({"node": ids, "other": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    grouped = tiles.groupBy("dimensions", "filter", "low", "high")
    return grouped.applyInArrow(
        verify_tile, "node bigint, other bigint, n_links bigint"
    )


def _shares_earlier_filter(
    earlier: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) row pairs that share an earlier filter."""
    filter_ids, counts = from_blobs(
        earlier.take(np.concatenate([left, right])), np.int64
    )
    unique_ids, columns = np.unique(filter_ids, return_inverse=True)
    membership = np.zeros((len(counts), len(unique_ids)), np.float32)
    membership[parent_indices(counts), columns] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0
