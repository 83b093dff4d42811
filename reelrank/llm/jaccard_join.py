"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Documents with identical shingle sets are collapsed to one representative.
2. Posting list lengths are computed for prefix filtering. A document that needs T shared shingles
   can ignore its T - 1 longest lists and still share a remaining list with every match. Most
   documents are the only entry in all their remaining lists and are pruned.
3. Documents in a remaining list are bucketed by that list's smallest id. Near-duplicates share many
   lists but land in few buckets.
4. Each bucket is searched with DivideSkip. A bucket too large for one task is split into blocks,
   which are first searched independently. Only documents left outside the bucket's largest
   component are then compared across blocks, so large near-duplicate clusters avoid pairwise work.

Shingles are compared by their 64-bit hashes. Nothing else is approximate, and nothing is capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelrank.functions.arrays import from_blobs, find_runs, to_blobs
from reelrank.llm.components import connected_components, replace_with_roots
from reelrank.llm.divide_skip import cluster_similar_sets
from reelrank.llm.rows import deduplicate_texts
from reelrank.llm.words import map_chunks, mix64, shingle_sets, split_words
from reelrank.operators.joins import broadcast_if_few_rows, join_lookup
from reelrank.session import shuffle_partitions
from reelrank.sources.scratch import materialize, releasing_intermediates

POSTINGS_PER_SHARD = 1_000_000
# A shingle in at least this many documents of a chunk is common; its full list is never built.
COMMON_SHINGLE_THRESHOLD = 8
# A posting list's rank is log2 of its length, followed by NAME_BITS bits of its hashed key.
NAME_BITS, COMMON_MAGNITUDE = 56, 64
# Fixed per-document search overhead, measured in shingles.
DOCUMENT_BASE_LOAD = 100
BRIDGE_INTERVAL = 8


@dataclass(frozen=True)
class JoinSettings:
    """Shingle width in words, similarity threshold in percent, and block capacity in shingles."""

    width: int = 5
    percent: int = 75
    block_load: int = 300_000


def find_jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    width forms a single shingle. A null, empty or blank text has no shingles and is never linked.
    Long texts are not truncated, and the threshold is inclusive. Rows with a null id are dropped,
    repeated ids are deduplicated, other columns are ignored, and empty input produces no rows.
    """
    texts = deduplicate_texts(docs)
    with releasing_intermediates():
        doc_stats = materialize(
            _with_representatives(materialize(_compute_digests(texts, settings)))
        )
        is_representative = F.col("doc_id") == F.col("component_id")
        duplicate_ids = broadcast_if_few_rows(
            doc_stats.filter(~is_representative).select("doc_id")
        )
        sizes = doc_stats.filter(is_representative).select("doc_id", "n_shingles")

        list_counts = _count_shared_posting_lists(
            texts.join(duplicate_ids, "doc_id", "left_anti"), sizes, settings
        )
        members = materialize(
            _assign_buckets(
                materialize(_apply_prefix_filter(list_counts, sizes, settings))
            )
        )
        candidate_texts = texts.join(
            broadcast_if_few_rows(members.select("doc_id")), "doc_id", "left_semi"
        )
        roots = _compute_components(members, materialize(candidate_texts), settings)
        return materialize(
            replace_with_roots(doc_stats, "component_id", roots), outlive_scope=True
        )


def _shingle_texts(
    texts: pa.Array, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts)), settings.width)


def _compute_digests(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def digest_chunk(chunk: pa.RecordBatch) -> dict:
        shingles, sizes = _shingle_texts(chunk["text"], settings)
        digests = [
            xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, np.cumsum(sizes)[:-1])
        ]
        return {"doc_id": chunk["doc_id"], "n_shingles": sizes, "digest": digests}

    return map_chunks(
        texts, digest_chunk, "doc_id bigint, n_shingles bigint, digest binary"
    )


def _with_representatives(digests: DataFrame) -> DataFrame:
    by_digest = digests.filter(F.col("n_shingles") > 0).groupBy("digest")
    matched = join_lookup(
        digests, by_digest.agg(F.min("doc_id").alias("first")), "digest"
    )
    representative = F.coalesce("first", "doc_id")
    return matched.select("doc_id", "n_shingles", representative.alias("component_id"))


def _count_shared_posting_lists(
    texts: DataFrame, sizes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Count the posting lists (``weight``) of each ``rank`` that a document shares with others.

    Postings are shuffled as packed arrays, keyed by shard and 32-bit fingerprint. Shingles that
    collide on both share a list, which can add false candidates but never drops a true one.
    """
    n_postings = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(n_postings / POSTINGS_PER_SHARD),
    )

    def build_postings(chunk: pa.RecordBatch) -> dict:
        shingles, counts = _shingle_texts(chunk["text"], settings)
        return _shard_postings(
            shingles, np.repeat(chunk["doc_id"].to_numpy(), counts), n_shards
        )

    packed = map_chunks(
        texts,
        build_postings,
        "shard int, is_common boolean, prints binary, id_gaps binary",
    )
    shards = packed.repartitionById(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(
        _rank_posting_lists, "doc_id long, rank long, weight long"
    )


def _shard_postings(shingles: np.ndarray, doc_ids: np.ndarray, n_shards: int) -> dict:
    """Shard postings by shingle, or by document for common shingles to avoid skew.

    One posting of each common shingle still goes to the shingle's shard and flags it as common for
    the chunks in which it is rare. This gives the shingle the same rank in every document.
    """
    order = np.argsort(shingles)
    starts, lengths = find_runs(shingles[order])
    is_common = np.empty(len(shingles), bool)
    is_common[order] = np.repeat(lengths >= COMMON_SHINGLE_THRESHOLD, lengths)
    shard_by_doc = is_common.copy()
    shard_by_doc[order[starts]] = False

    shards = (np.where(shard_by_doc, mix64(doc_ids), shingles) >> 32) * n_shards >> 32
    group_keys = (2 * shards + is_common).astype(np.min_scalar_type(2 * n_shards))
    order = np.argsort(group_keys, kind="stable")
    starts, lengths = find_runs(group_keys[order])
    gaps = np.diff(doc_ids[order], prepend=0)
    codec = pa.Codec("zstd")
    gaps[starts] = doc_ids[order[starts]]
    compressed_gaps = [
        codec.compress(group_gaps, asbytes=True)
        for group_gaps in np.split(gaps, starts)[1:]
    ]
    return {
        "shard": shards[order[starts]].astype(np.int32),
        "is_common": is_common[order[starts]],
        "prints": to_blobs(shingles.astype(np.uint32)[order], lengths),
        "id_gaps": pa.array(compressed_gaps, pa.binary()),
    }


def _decode_doc_ids(id_gaps: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    codec = pa.Codec("zstd")
    gap_buffers = map(codec.decompress, id_gaps.to_pylist(), (8 * counts).tolist())
    return np.concatenate(
        [np.frombuffer(buffer, np.int64).cumsum() for buffer in gap_buffers]
    )


def _rank_posting_lists(parcels: pa.Table) -> pa.Table:
    """Rank a shard's posting lists by length.

    Lists of similar length with the same smallest document id share a rank.
    """
    fingerprints, counts = from_blobs(parcels["prints"], np.uint32)
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    fingerprints = sorted_keys >> 32
    common_flags = np.repeat(parcels["is_common"].to_numpy(), counts)[order]
    is_shared = (
        common_flags
        | (fingerprints == np.roll(fingerprints, 1))
        | (fingerprints == np.roll(fingerprints, -1))
    )
    doc_ids = _decode_doc_ids(parcels["id_gaps"], counts)[order[is_shared]]
    fingerprints = fingerprints[is_shared]

    starts, lengths = find_runs(fingerprints)
    is_common = np.logical_or.reduceat(common_flags[is_shared], starts)
    list_keys = np.where(
        is_common,
        fingerprints[starts].view(np.int64),
        np.minimum.reduceat(doc_ids, starts),
    )
    ranks = (
        np.where(is_common, COMMON_MAGNITUDE, np.log2(lengths).astype(np.int64))
        << NAME_BITS
    )
    ranks |= (mix64(list_keys) >> (64 - NAME_BITS)).view(np.int64)
    postings = pa.table({"doc_id": doc_ids, "rank": np.repeat(ranks, lengths)})
    list_counts = postings.group_by(["doc_id", "rank"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return list_counts.rename_columns({"count_all": "weight"})


def _apply_prefix_filter(
    list_counts: DataFrame, sizes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Drop each document's longest posting lists while their total weight is below the threshold."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("doc_id").orderBy(F.desc("rank"))
    )
    by_doc_and_rank = list_counts.repartition("doc_id").groupBy("doc_id", "rank")
    rank_weights = by_doc_and_rank.agg(F.sum("weight").alias("weight"))
    with_cumulative = rank_weights.withColumn("reach", cumulative_weight).join(
        sizes, "doc_id"
    )
    prefix_lists = with_cumulative.filter(
        100 * F.col("reach") >= settings.percent * F.col("n_shingles")
    )
    load = F.col("n_shingles") + DOCUMENT_BASE_LOAD
    return prefix_lists.select("doc_id", "rank", load.alias("load"))


def _assign_buckets(prefix_lists: DataFrame) -> DataFrame:
    id_bounds = prefix_lists.groupBy("rank").agg(
        F.min("doc_id").alias("bucket"), F.max("doc_id").alias("last")
    )
    buckets = id_bounds.filter(F.col("bucket") < F.col("last")).drop("last")
    return (
        join_lookup(prefix_lists, buckets, "rank", "inner")
        .select("bucket", "doc_id", "load")
        .distinct()
    )


def _compute_components(
    members: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute connected components by searching within each block, then across blocks."""
    block_counts = members.groupBy("bucket").agg(
        _block_count(F.col("load"), settings).alias("blocks")
    )
    with_block_counts = materialize(join_lookup(members, block_counts, "bucket"))
    roots = connected_components(
        _search(_intra_block_tiles(with_block_counts), texts, settings)
    )

    multi_block = with_block_counts.filter(F.col("blocks") > 1)
    if multi_block.count() == 0:
        return roots
    with_roots = materialize(
        replace_with_roots(
            multi_block.withColumn("root", F.col("doc_id")), "root", roots
        )
    )
    edges = _search(_cross_block_tiles(with_roots, settings), texts, settings)
    return connected_components(edges.union(roots))


def _block_count(load: Column, settings: JoinSettings) -> Column:
    return F.coalesce(F.ceil(F.sum(load) / settings.block_load), F.lit(0))


def _salted_doc_hash(salt: str, choices: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), choices)


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating some documents to a second block to bridge the two."""
    block = _salted_doc_hash("block", F.col("blocks"))
    n_blocks = F.col("blocks")
    is_bridge = _salted_doc_hash("is bridge", F.lit(BRIDGE_INTERVAL)) == 0
    second_block = F.when(
        is_bridge, _salted_doc_hash("second block", n_blocks)
    ).otherwise(block)
    assigned_blocks = F.array_distinct(F.array(block, second_block))
    tiles = members.select(
        "doc_id", "bucket", F.explode(assigned_blocks).alias("queries")
    )
    return tiles.withColumns({"targets": F.col("queries"), "is_query": F.lit(True)})


def _cross_block_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build tiles comparing documents outside a bucket's largest component to it and each other."""
    components = members.groupBy("bucket", "root").agg(F.sum("load").alias("load"))
    largest_root = F.first("root").over(
        Window.partitionBy("bucket").orderBy(F.desc("load"), "root")
    )
    is_outer = F.col("root") != F.col("main")
    block_counts = (
        components.withColumn("main", largest_root)
        .groupBy("bucket", "main")
        .agg(
            _block_count(F.when(is_outer, F.col("load")), settings).alias("outer"),
            _block_count(F.when(~is_outer, F.col("load")), settings).alias("inner"),
        )
    )
    n_outer, n_inner = F.col("outer"), F.col("inner")
    block = F.when(is_outer, _salted_doc_hash("block", n_outer)).otherwise(
        n_outer + _salted_doc_hash("block", n_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    block_pairs = join_lookup(
        members, block_counts.filter(n_outer > 0), "bucket", "inner"
    ).select(
        "doc_id",
        "bucket",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return block_pairs.select(
        "doc_id",
        "bucket",
        F.least("block", "partner").alias("queries"),
        F.greatest("block", "partner").alias("targets"),
        (F.col("block") <= F.col("partner")).alias("is_query"),
    )


def _search(tiles: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return at most one edge per document and tile, preserving each tile's connected components."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_query", "ascending"), ("doc_id", "ascending")])
        doc_ids = tile["doc_id"].to_numpy()
        n_targets = (~tile["is_query"].to_numpy()).sum()
        shingles, sizes = _shingle_texts(tile["text"].combine_chunks(), settings)
        roots = doc_ids[
            cluster_similar_sets(shingles, sizes, settings.percent, int(n_targets))
        ]
        return pa.table({"node": doc_ids, "other": roots}).filter(doc_ids != roots)

    grouped = tiles.join(texts, "doc_id").groupBy("bucket", "queries", "targets")
    return grouped.applyInArrow(search_tile, "node bigint, other bigint")
