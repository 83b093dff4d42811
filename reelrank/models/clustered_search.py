"""Approximate maximum inner product search (MIPS) over k-means clusters of movies.

Spark clusters the catalogue once. For each user, the search probes the most promising clusters
first, then prunes those whose estimated upper bound is below the user's k-th best score so far.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import parent_indices, find_runs
from reelrank.models.catalogue import Cells, top_k_lower_bound
from reelrank.settings import DEFAULT_SEED
from reelrank.sources.scratch import materialize

CLUSTERING_STEPS = 8
DEFAULT_BOUND_STDDEVS = 2.5
# The initial probes cover about this many unseen movies for each of the top k ranks.
INITIAL_MOVIES_PER_RANK = 4


def with_clusters(movies: DataFrame) -> DataFrame:
    """Cluster the movies and materialize them with the cluster id appended to each vector."""
    count = movies.count()
    vector = F.col("vector").cast("array<double>")
    if count < 2:
        clustered = movies.withColumn("prediction", F.lit(0))
    else:
        points = movies.withColumn("features", array_to_vector(vector))
        k_means = KMeans(
            k=math.isqrt(count) + 1, maxIter=CLUSTERING_STEPS, initMode="random"
        )
        clustered = k_means.setSeed(DEFAULT_SEED).fit(points).transform(points)
    extended = F.array_append(vector, F.col("prediction").cast("double"))
    return materialize(clustered.select("movie_id", extended.alias("vector")))


class ClusteredSearch:
    """Approximate top-k search with cluster pruning.

    Assumes a cluster's best score is at most ``bound_stddevs`` standard deviations above its mean.
    """

    def __init__(self, clustered: np.ndarray, bound_stddevs: float):
        self.columns = np.argsort(clustered[:, -1], kind="stable")
        self.starts, self.sizes = find_runs(clustered[self.columns, -1])
        self.movies, self.places = clustered[self.columns, :-1], np.argsort(
            self.columns
        )
        self.cluster_at = parent_indices(self.sizes)
        self.centres = np.add.reduceat(self.movies, self.starts) / self.sizes[:, None]
        sq_diffs = np.square(self.movies - self.centres[self.cluster_at])
        self.spreads = (
            bound_stddevs**2
            * np.add.reduceat(sq_diffs, self.starts)
            / self.sizes[:, None]
        )
        self.numbers_per_user = max(len(self.sizes), self.sizes.max())

    def candidates(
        self, users: np.ndarray, seen: Cells, k: int
    ) -> tuple[Cells, np.ndarray]:
        probe_mask, thresholds = self.plan_visits(users, seen, k)
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for user_idx, start, scores in self._scores(users, seen, probe_mask):
            rows, offsets = np.nonzero(scores >= thresholds[user_idx, None])
            matches.append(
                (user_idx[rows], self.columns[start + offsets], scores[rows, offsets])
            )
        rows, columns, scores = map(np.concatenate, zip(*matches))
        return (rows, columns), scores

    def plan_visits(
        self, users: np.ndarray, seen: Cells, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a users-by-clusters probe mask and a lower bound on each user's k-th best score."""
        bounds = users @ self.centres.T + np.sqrt(np.square(users) @ self.spreads.T)
        unseen_counts = np.tile(self.sizes, (len(users), 1))
        np.subtract.at(
            unseen_counts, (seen[0], self.cluster_at[self.places[seen[1]]]), 1
        )

        initial_mask = np.zeros(bounds.shape, bool)
        remaining = np.minimum(INITIAL_MOVIES_PER_RANK * k, unseen_counts.sum(axis=1))
        while len(rows := np.flatnonzero(remaining > 0)):
            clusters = np.where(initial_mask[rows], -np.inf, bounds[rows]).argmax(
                axis=1
            )
            initial_mask[rows, clusters] = True
            remaining[rows] -= unseen_counts[rows, clusters]

        top_k = np.full((len(users), k), -np.inf)
        for user_idx, _, scores in self._scores(users, seen, initial_mask):
            top_k[user_idx] = np.partition(
                np.hstack([top_k[user_idx], scores]), -k, axis=1
            )[:, -k:]
        # Allow for floating-point differences when a score is recomputed in another batch of users.
        thresholds = top_k_lower_bound(top_k - 1e-12 * np.abs(top_k), k)
        return initial_mask | (bounds >= thresholds[:, None]), thresholds

    def _scores(self, users: np.ndarray, seen: Cells, probe_mask: np.ndarray):
        """Yield (user indices, start offset, scores) per probed cluster. Seen movies score -inf."""
        positions = self.places[seen[1]]
        probed_seen = np.flatnonzero(probe_mask[seen[0], self.cluster_at[positions]])
        probed_seen = probed_seen[np.argsort(positions[probed_seen])]
        seen_by_cluster = np.split(
            probed_seen, positions[probed_seen].searchsorted(self.starts[1:])
        )
        for start, size, user_mask, seen_idx in zip(
            self.starts, self.sizes, probe_mask.T.copy(), seen_by_cluster
        ):
            if len(user_idx := np.flatnonzero(user_mask)):
                scores = users[user_idx] @ self.movies[start : start + size].T
                scores[
                    user_idx.searchsorted(seen[0][seen_idx]),
                    positions[seen_idx] - start,
                ] = -np.inf
                yield user_idx, start, scores
