"""Item-based collaborative filtering: movies are similar if the same users like them.

Co-occurrence counts are the product of the user-movie like matrix with its transpose, computed as a
tiled matrix multiplication. Each task aggregates one shard of users into a dense tile of bounded
size and emits its rows in packed form. This avoids materializing a row per user and movie pair, and
sharding by user keeps popular movies from causing skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    flatten,
    from_blobs,
    parent_indices,
    concat_ranges,
    find_runs,
    to_blobs,
)
from reelrank.functions.numbers import (
    SCORE_DECIMALS,
    score_sort_key,
    explode_buckets,
    hash_bucket,
)
from reelrank.functions.ratings import USER_MOVIE_KEY, is_liked
from reelrank.models.base import Recommender
from reelrank.operators.joins import broadcast_if_few_bytes, join_lookup
from reelrank.operators.ordering import (
    HOT_GROUP_ROWS,
    find_hot_groups,
    top_k_per_group,
    with_global_row_number,
)
from reelrank.session import get_block_count, shuffle_partitions
from reelrank.settings import DEFAULT_K
from reelrank.sources.scratch import materialize

DEFAULT_NUM_NEIGHBOURS = 20
LIKES_PER_SHARD = 5_000_000
PAIR_BATCH_SIZE = 1_000_000
# Approximate upper bound on the number of ratings whose votes one task aggregates and ranks.
RATINGS_PER_TASK = 250_000
# Movies are indexed by ``block`` and by ``slot``, the offset within it. A tile is a pair of blocks.
MOVIES_PER_TILE = 4_096
# Target number of partial rows per stripe, the range of slots that one task aggregates.
STRIPE_ROWS = 1_024
STRIPE_KEY = ["block", "stripe", "other_block"]

TILE_ROW_SCHEMA = (
    "block int, slot int, other_block int, other_slots binary, shared binary"
)
CANDIDATE_SCHEMA = (
    "block int, slot int, neighbour_id bigint, other_fans bigint, shared_fans bigint"
)


@dataclass(frozen=True, eq=False)
class NeighbourModel(Recommender):
    """``users`` holds the training ratings; ``movies`` the output of ``compute_similar_movies``."""

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Flag known users and movies. ``prediction`` is null because this model only ranks."""
        for side, side_df in (("user", self.users), ("movie", self.movies)):
            known_ids = (
                side_df.select(f"{side}_id")
                .distinct()
                .withColumn(f"known_{side}", F.lit(True))
            )
            pairs = join_lookup(pairs, known_ids, f"{side}_id").fillna(
                False, f"known_{side}"
            )
        return pairs.withColumn("prediction", F.lit(None).cast("double"))

    def _rank(self, users: DataFrame, k: int, seen: DataFrame | None) -> DataFrame:
        if seen is not None:
            exclusions = join_lookup(
                seen, users.select("user_id").distinct(), "user_id", "left_semi"
            )
            users = users.unionByName(
                exclusions.select(USER_MOVIE_KEY), allowMissingColumns=True
            )
        return recommend_from_neighbours(users, self.movies, k)


def compute_similar_movies(
    ratings: DataFrame,
    neighbours: int = DEFAULT_NUM_NEIGHBOURS,
    tile_movies: int = MOVIES_PER_TILE,
) -> DataFrame:
    """Return each movie's nearest neighbours by cosine similarity of likes.

    ``ratings`` must be unique per user and movie.
    """
    likes = ratings.filter(is_liked()).select(USER_MOVIE_KEY)
    fan_counts = likes.groupBy("movie_id").agg(F.count("*").alias("fans"))
    movies = with_global_row_number(
        fan_counts, [F.desc("fans"), "movie_id"], "position"
    ).select(
        "movie_id",
        "fans",
        F.floor((F.col("position") - 1) / tile_movies).cast("int").alias("block"),
        ((F.col("position") - 1) % tile_movies).cast("int").alias("slot"),
    )
    stats = movies.agg(F.count("*"), F.max("fans"), F.sum("fans")).fillna(0)
    movie_count, max_fans, like_count = stats.first()
    blocks = math.ceil(movie_count / tile_movies)
    num_shards = get_block_count(like_count, LIKES_PER_SHARD)
    # The tolerance keeps candidates that may tie with the last neighbour after rounding.
    tolerance = math.sqrt(max_fans) * 2 * 10.0**-SCORE_DECIMALS

    baskets = _build_tile_baskets(join_lookup(likes, movies, "movie_id"), blocks)
    tile_rows = _compute_partial_cooccurrences(
        baskets, min(movie_count, tile_movies), num_shards
    )
    candidates = _select_neighbour_candidates(
        tile_rows, movies, blocks, num_shards, neighbours, tolerance
    )
    similarity = F.col("shared_fans") / F.sqrt(
        F.col("fans").cast("double") * F.col("other_fans")
    )
    scored = join_lookup(candidates, movies, ["block", "slot"]).withColumn(
        "similarity", similarity
    )
    order = [score_sort_key("similarity").desc(), "neighbour_id"]
    return top_k_per_group(
        scored, ["movie_id"], order, neighbours, "neighbour_rank"
    ).select("movie_id", "neighbour_rank", "neighbour_id", "shared_fans", "similarity")


def _build_tile_baskets(likes: DataFrame, blocks: int) -> DataFrame:
    """Return each user's liked slots along both axes of every tile the user contributes to."""
    baskets = likes.groupBy("user_id", "block").agg(
        F.collect_list("slot").alias("slots")
    )
    if blocks > 1:
        basket_pairs = baskets.join(
            baskets.toDF("user_id", "other_block", "other_slots"), "user_id"
        )
    else:
        basket_pairs = baskets.withColumns(
            {"other_block": F.col("block"), "other_slots": F.col("slots")}
        )
    return basket_pairs.filter(
        (F.col("block") != F.col("other_block")) | (F.size("slots") > 1)
    )


def _compute_partial_cooccurrences(
    baskets: DataFrame, tile_size: int, num_shards: int
) -> DataFrame:
    """Return the non-zero co-occurrence counts per movie, block of other movies and user shard."""

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _count_tile_cooccurrences(
            key[0].as_py(), key[1].as_py(), batches, tile_size
        )

    return (
        baskets.withColumn("share", hash_bucket("user_id", num_shards))
        .repartitionById(num_shards, "share")
        .groupBy("block", "other_block", "share")
        .applyInArrow(count_tile, TILE_ROW_SCHEMA)
    )


def _count_tile_cooccurrences(
    block: int, other_block: int, baskets: Iterator[pa.RecordBatch], tile_size: int
) -> pa.RecordBatch:
    tile = np.zeros((tile_size, tile_size), np.int32)
    for batch in baskets:
        (slots, lengths), (other_slots, other_lengths) = flatten(
            batch["slots"]
        ), flatten(batch["other_slots"])
        offsets = (np.cumsum(other_lengths) - other_lengths)[parent_indices(lengths)]
        other_lengths = other_lengths[parent_indices(lengths)]
        for start, count in zip(
            *find_runs(np.cumsum(other_lengths) // PAIR_BATCH_SIZE)
        ):
            chunk = slice(start, start + count)
            flat_indices = other_slots[
                concat_ranges(offsets[chunk], other_lengths[chunk])
            ]
            flat_indices += (slots[chunk] * tile_size).repeat(other_lengths[chunk])
            np.add.at(tile.ravel(), flat_indices, np.int32(1))
    if block == other_block:
        np.fill_diagonal(tile, 0)
    rows, columns = np.divmod(np.flatnonzero(tile > 0), tile_size)
    slots, lengths = np.unique(rows, return_counts=True)
    return pa.record_batch(
        {
            "block": np.full(len(slots), block, np.int32),
            "slot": slots.astype(np.int32),
            "other_block": np.full(len(slots), other_block, np.int32),
            "other_slots": to_blobs(columns.astype(np.int32), lengths),
            "shared": to_blobs(tile[rows, columns], lengths),
        }
    )


def _select_neighbour_candidates(
    tile_rows: DataFrame,
    movies: DataFrame,
    blocks: int,
    num_shards: int,
    neighbours: int,
    tolerance: float,
) -> DataFrame:
    """Sum the partial counts and keep each movie's nearest-neighbour candidates per block."""

    def aggregate_stripe(rows: pa.Table, other_movies: pa.Table) -> pa.Table:
        return _find_nearest_in_stripe(rows, other_movies, neighbours, tolerance)

    num_partitions = shuffle_partitions(movies.sparkSession)
    stripe = F.floor(F.col("slot") / max(1, STRIPE_ROWS // num_shards)).alias("stripe")
    sorted_movies = F.sort_array(F.collect_list(F.struct("slot", "movie_id", "fans")))
    block_movies = movies.groupBy(F.col("block").alias("other_block")).agg(
        sorted_movies["movie_id"].alias("movie_ids"),
        sorted_movies["fans"].alias("fans"),
    )
    stripes = (
        movies.select("block", stripe)
        .distinct()
        .withColumn("other_block", explode_buckets(blocks))
    )
    grouped_rows, grouped_movies = (
        df.repartition(num_partitions, *STRIPE_KEY).groupBy(STRIPE_KEY)
        for df in (
            tile_rows.select("*", stripe),
            join_lookup(stripes, block_movies, "other_block"),
        )
    )
    return grouped_rows.cogroup(grouped_movies).applyInArrow(
        aggregate_stripe, CANDIDATE_SCHEMA
    )


def _find_nearest_in_stripe(
    rows: pa.Table, other_movies: pa.Table, neighbours: int, tolerance: float
) -> pa.Table:
    (movie_ids, _), (fans, _) = flatten(other_movies["movie_ids"]), flatten(
        other_movies["fans"]
    )
    slots, slot_indices = np.unique(
        np.asarray(rows["slot"], np.int32), return_inverse=True
    )
    columns, lengths = from_blobs(rows["other_slots"], np.int32)
    counts, _ = from_blobs(rows["shared"], np.int32)
    flat_indices = np.repeat(slot_indices * len(fans), lengths) + columns
    cooccurrences = np.bincount(flat_indices, counts, len(slots) * len(fans)).reshape(
        len(slots), len(fans)
    )

    scores = cooccurrences / np.sqrt(fans)
    kth = -min(neighbours, len(fans))
    threshold = np.partition(scores, kth, axis=1)[:, kth, None] - tolerance
    row_indices, column_indices = np.nonzero(
        (scores >= threshold) & (cooccurrences > 0)
    )
    return pa.table(
        {
            "block": np.repeat(np.asarray(other_movies["block"]), len(row_indices)),
            "slot": slots[row_indices],
            "neighbour_id": movie_ids[column_indices],
            "other_fans": fans[column_indices],
            "shared_fans": cooccurrences[row_indices, column_indices].astype(np.int64),
        }
    )


def recommend_from_neighbours(
    ratings: DataFrame,
    similar_movies: DataFrame,
    k: int = DEFAULT_K,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Rank the unrated neighbours of each user's liked movies by their summed similarity.

    Ratings are repartitioned by user before being exploded into votes, so that aggregation and
    ranking stay partition-local. Users with more than ``hot_rows`` ratings skip this to avoid skew.
    """
    vote = F.struct(F.col("neighbour_id").alias("movie_id"), "similarity")
    votes = materialize(
        similar_movies.groupBy("movie_id").agg(F.collect_list(vote).alias("votes"))
    )
    votes = broadcast_if_few_bytes(votes)
    min_partitions = math.ceil(ratings.count() / RATINGS_PER_TASK)
    num_partitions = max(shuffle_partitions(votes.sparkSession), min_partitions)
    if (hot_users := find_hot_groups(ratings, "user_id", hot_rows)) is None:
        return _rank_top_k_by_votes(
            ratings.repartition(num_partitions, "user_id"), votes, k
        )
    regular_ratings = ratings.join(hot_users, "user_id", "left_anti").repartition(
        num_partitions, "user_id"
    )
    hot_ratings = ratings.join(hot_users, "user_id", "left_semi")
    return _rank_top_k_by_votes(regular_ratings, votes, k).union(
        _rank_top_k_by_votes(hot_ratings, votes, k)
    )


def _rank_top_k_by_votes(ratings: DataFrame, votes: DataFrame, k: int) -> DataFrame:
    # Exclude rated movies with a -inf vote, which avoids a second shuffle for an anti join.
    exclusion = F.array(F.struct("movie_id", F.lit(-math.inf).alias("similarity")))
    all_votes = F.when(
        is_liked() & F.isnotnull("votes"), F.concat(exclusion, "votes")
    ).otherwise(exclusion)
    candidates = (
        join_lookup(ratings, votes, "movie_id")
        .select("user_id", F.inline(all_votes))
        .groupBy(USER_MOVIE_KEY)
        .agg(F.sum("similarity").alias("score"))
        .filter(F.col("score") > 0)
    )
    ranked = top_k_per_group(
        candidates, ["user_id"], [score_sort_key("score").desc(), "movie_id"], k
    )
    return ranked.select("user_id", "item_rank", "movie_id", "score")
