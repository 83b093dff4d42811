"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import join_lookup
from reelrank.sources.scratch import materialize, release

EDGES_PER_CHUNK = 200_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return a materialized (``node``, ``root``) table for the edges (``node``, ``other``).

    The root is the smallest node in the component; root nodes have no row of their own.
    In each round, every task first reduces its local edges to stars, ``chunk_size`` edges at a time.
    Each node then hooks to its smallest neighbor and the resulting trees are contracted, which at
    least halves the node count every two rounds. The same rounds run at any graph size, until no
    edges remain. High-degree nodes are shuffled only in aggregations and in joins that Spark can
    split for skew. Duplicate edges count once; self-loops and edges with a null endpoint are ignored.
    """
    stars = materialize(_contract_local_components(edges, chunk_size))
    if stars.count() == 0:
        return stars
    forest = _compress_paths(stars.groupBy("node").agg(F.min("root").alias("root")))
    relabeled_edges = replace_with_roots(
        stars.withColumnRenamed("root", "other"), "node", forest
    )
    contracted_roots = connected_components(
        replace_with_roots(relabeled_edges, "other", forest), chunk_size
    )
    roots = materialize(
        replace_with_roots(forest, "root", contracted_roots).unionByName(
            contracted_roots
        )
    )
    release(stars, forest, contracted_roots)
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its root."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return (
        join_lookup(df, lookup, column)
        .withColumn(column, F.coalesce("_root", column))
        .drop("_root")
    )


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the roots of nodes 0 to ``num_nodes`` - 1, for an edge list that fits in task memory."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping, halving path lengths each round."""
    current = materialize(parents)
    while join_lookup(
        current, current.select(F.col("node").alias("root")), "root", "left_semi"
    ).count():
        current, previous = (
            materialize(replace_with_roots(current, "root", current)),
            current,
        )
        release(previous)
    return current


def _contract_local_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Link each node to the smallest node reachable within its chunk, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_edge_chunks(batches, chunk_size):
            nodes, endpoints = np.unique(chunk, return_inverse=True)
            roots = nodes[
                find_local_roots(endpoints[:, 0], endpoints[:, 1], len(nodes))
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    endpoint_cols = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    distinct_edges = (
        edges.filter(F.col("node") != F.col("other")).select(*endpoint_cols).distinct()
    )
    return distinct_edges.mapInArrow(contract_partition, "node bigint, root bigint")


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([batch["node"], batch["other"]])]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if len(buffer):
        yield buffer
