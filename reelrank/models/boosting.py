"""Histogram-based gradient-boosted regression trees, with histograms aggregated by Spark.

Unlike MLlib's boosting, this supports an L2 penalty on leaf values. As in MLlib, each scan adds one
level to a tree, and each tree is fitted to the residuals of all completed trees. All fits in a
hyperparameter search share the same scans.

Histograms are computed only for the smaller of two sibling nodes; the other is derived by
subtraction from the parent. A search runs about a thousand short sequential scans, so they use an
RDD, whose cached bytes reach a task without query planning or row conversion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import to_matrix
from reelrank.functions.workers import freeze_loaded_modules
from reelrank.models.bundles import (
    Bundle,
    LeafFinder,
    left_masks,
    left_totals,
    to_bundles,
)
from reelrank.models.trees import MAX_BINS, Cuts, Tree, to_bins
from reelrank.sources.scratch import materialize, release

SIGNIFICANT_BITS = 12
DEFAULT_BINS = 32
# Each scan must apply every completed tree not yet reflected in the residuals, so residuals are
# updated frequently in the executor caches and checkpointed only occasionally.
SCANS_PER_RENEWAL, SCANS_PER_CHECKPOINT = 10, 50
# Approximate maximum number of task histograms merged by any one task or by the driver.
FAN_IN = 32
# Labels and leaf values are multiples of this step, so their sums are exact in any order.
QUANTIZATION_STEP = 2.0**-20
# A piece is one packed batch: a bin byte per feature and row, and a float32 label per row.
PIECE_SCHEMA = "bins binary, labels binary"
# A block holds the feature bundles of multiple pieces and a float32 residual per active fit and row.
BLOCK_SCHEMA = (
    "widths array<int>, patterns array<binary>, codes binary, residuals array<binary>"
)
BLOCK_ROWS = 200_000

Batches = Iterator[pa.RecordBatch]
Block = tuple[list[int], list[bytes], bytes, list[bytes]]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``reg`` is the L2 penalty on leaf values."""

    n_trees: int = 150
    max_depth: int = 5
    learning_rate: float = 0.05
    reg: float = 1.0


@dataclass
class _FitState:
    """Training state of a single fit.

    ``trees`` holds the trees not yet reflected in the stored residuals, oldest first. The next scan
    computes histograms for the ``wanted`` nodes of the last tree: either all nodes, or one child of
    each parent node whose histogram is in ``parents``.
    """

    params: BoostingParams
    trees: list[Tree] = field(default_factory=list)
    started: int = 0
    wanted: np.ndarray | None = None
    parents: np.ndarray | None = None

    def tree_in_work(self) -> Tree | None:
        """Return the tree being grown, starting a new one if needed, or None if all are built."""
        if not (self.trees and self.is_growing(self.trees[-1])):
            if self.started == self.params.n_trees:
                return None
            self.trees.append(Tree())
            self.started += 1
            self._want_all_nodes()
        return self.trees[-1]

    def is_growing(self, tree: Tree) -> bool:
        return len(tree.levels) < self.params.max_depth

    def is_finished(self) -> bool:
        return not self.trees and self.started == self.params.n_trees

    def add_level(self, tree: Tree, histograms: np.ndarray, splits: np.ndarray) -> None:
        """Split each leaf on the candidate that most reduces the regularised squared error.

        For each ``wanted`` node, ``histograms`` holds the row count and residual sum to the left of
        every candidate in ``splits``. The last candidate sends all rows left.
        """
        if self.parents is not None:
            computed_histograms = histograms
            histograms = (self.parents - histograms).repeat(2, axis=0)
            histograms[self.wanted] = computed_histograms
        child_stats = np.stack([histograms, histograms[..., -1:] - histograms], axis=1)
        counts = child_stats[:, :, 0]
        sums = child_stats[:, :, 1]
        means = sums / np.maximum(counts + self.params.reg, 1)
        split_scores = (sums * means).sum(axis=1)
        best_splits = np.where(
            split_scores.max(axis=1) > split_scores[:, -1],
            split_scores.argmax(axis=1),
            -1,
        )
        nodes = np.arange(len(best_splits))
        tree.levels.append(splits[best_splits].T)
        tree.values = _quantize(
            self.params.learning_rate * means[nodes, :, best_splits].ravel()
        )
        self.wanted, self.parents = (
            2 * nodes + counts[nodes, :, best_splits].argmin(axis=1),
            histograms,
        )

    def take_complete_trees(self) -> list[Tree]:
        completed = [tree for tree in self.trees if not self.is_growing(tree)]
        self.trees = self.trees[len(completed) :]
        # Updated residuals are rounded, so large ones may no longer match the parent histograms.
        if self.trees:
            self._want_all_nodes()
        return completed

    def _want_all_nodes(self) -> None:
        self.wanted, self.parents = np.arange(len(self.trees[-1].values)), None


def find_bin_thresholds(
    samples: DataFrame, n_features: int, n_bins: int = DEFAULT_BINS
) -> list[list[float]]:
    """Return bin thresholds at roughly even quantiles of ``features``, weighted by ``weight``.

    Values are rounded up to a few significant bits to bound their cardinality.
    """
    if not 2 <= n_bins <= MAX_BINS:
        raise ValueError(f"A feature can have from 2 to {MAX_BINS} bins, not {n_bins}.")
    value = F.col("value")
    step = F.pow(2, F.floor(F.log2(F.abs(value) + 1)) - SIGNIFICANT_BITS)
    weights = (
        samples.where(F.col("weight") > 0)
        .select(F.posexplode("features").alias("feature", "value"), "weight")
        .groupBy("feature", (F.ceil(value / step) * step).alias("value"))
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    thresholds = [[] for _ in range(n_features)]
    for feature, rows in weights.sort_values("value").groupby("feature"):
        values = rows["value"].to_numpy()
        cum_weights = rows["weight"].cumsum().to_numpy()
        if len(values) > n_bins:
            values = np.unique(
                values[
                    cum_weights.searchsorted(np.linspace(0, cum_weights[-1], n_bins))
                ]
            )
        thresholds[feature] = values[:-1].tolist()
    return thresholds


def fit_boosted_trees(
    examples: DataFrame,
    thresholds: Cuts,
    param_grid: Sequence[BoostingParams],
    tasks: int,
) -> list[list[Tree]]:
    """Fit one tree ensemble per parameter set to predict ``label`` from the ``features`` array.

    Requires at least one example. Training is deterministic, and the result is independent of both
    the row order and the number of ``tasks`` per scan.
    """
    candidates = [
        (feature, bin_idx)
        for feature, values in enumerate(thresholds)
        for bin_idx in range(len(values))
    ]
    splits = np.array([*candidates, (0, MAX_BINS)])
    fits = [_FitState(params) for params in param_grid]
    ensembles = [[] for _ in param_grid]
    n_scans = max(params.n_trees * params.max_depth for params in param_grid)
    shape = len(thresholds), max(map(len, thresholds)) + 1

    # Materialize before repartitioning, because a retried task might batch the rows differently.
    checkpoint = materialize(_pack_pieces(examples, thresholds))
    with ExitStack() as cache_stack:
        blocks = stale_blocks = None
        for first_scan in range(0, n_scans, SCANS_PER_RENEWAL):
            if first_scan % SCANS_PER_CHECKPOINT == 0:
                if blocks is None:
                    blocks_df = materialize(
                        _pack_blocks(checkpoint.repartition(tasks), len(fits))
                    )
                else:
                    blocks_df = materialize(
                        examples.sparkSession.createDataFrame(blocks, BLOCK_SCHEMA)
                    )
                cache_stack.close()
                release(checkpoint)
                checkpoint, blocks, stale_blocks = (
                    blocks_df,
                    blocks_df.rdd.map(tuple),
                    None,
                )
            cache_stack.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            for _ in range(min(SCANS_PER_RENEWAL, n_scans - first_scan)):
                _grow(blocks, fits, splits, shape, tasks)
            if stale_blocks is not None:
                stale_blocks.unpersist()
            completed = [fit.take_complete_trees() for fit in fits]
            for ensemble, trees in zip(ensembles, completed):
                ensemble.extend(trees)
            trees_by_active_fit = {
                fit_idx: trees
                for fit_idx, trees in enumerate(completed)
                if not fits[fit_idx].is_finished()
            }
            stale_blocks, blocks = blocks, _update_residuals(
                blocks, trees_by_active_fit, shape
            )
    release(checkpoint)
    return ensembles


def _pack_pieces(examples: DataFrame, thresholds: Cuts) -> DataFrame:
    def pack(batches: Batches) -> Batches:
        for batch in batches:
            labels = _quantize(np.asarray(batch["label"])).astype(np.float32)
            bins = to_bins(thresholds, to_matrix(batch["features"]))
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    return examples.mapInArrow(pack, PIECE_SCHEMA)


def _pack_blocks(pieces: DataFrame, fits: int) -> DataFrame:
    def pack(batches: Batches) -> Batches:
        for bins, labels in _concat_pieces(batches):
            yield _block(to_bundles(bins), [labels.tobytes()] * fits)

    return pieces.mapInArrow(pack, BLOCK_SCHEMA)


def _concat_pieces(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate pieces into block-sized chunks of features-by-rows bins and labels."""
    bins, labels = [], []
    for batch in batches:
        for piece in batch.to_pylist():
            labels.append(np.frombuffer(piece["labels"], np.float32))
            bins.append(
                np.frombuffer(piece["bins"], np.uint8).reshape(-1, len(labels[-1]))
            )
            if sum(map(len, labels)) >= BLOCK_ROWS:
                yield np.hstack(bins), np.hstack(labels)
                bins, labels = [], []
    if labels:
        yield np.hstack(bins), np.hstack(labels)


def _update_residuals(
    blocks: RDD, trees_by_fit: dict[int, list[Tree]], shape: tuple[int, int]
) -> RDD:
    """Subtract tree outputs from the residuals, dropping those of fits not in ``trees_by_fit``."""
    finders = {
        fit_idx: [LeafFinder(tree, *shape) for tree in trees]
        for fit_idx, trees in trees_by_fit.items()
    }

    def update_block(block: Block) -> Block:
        bundles, residuals = _unpack_block(block)
        updated = [b""] * len(residuals)
        for fit_idx, fit_finders in finders.items():
            updated[fit_idx] = (
                _subtract_tree_outputs(bundles, residuals[fit_idx], fit_finders)
                .astype(np.float32)
                .tobytes()
            )
        return (*block[:-1], updated)

    return blocks.map(update_block)


def _grow(
    blocks: RDD,
    fits: list[_FitState],
    splits: np.ndarray,
    shape: tuple[int, int],
    tasks: int,
) -> None:
    """Add one level to the current tree of each fit. ``shape`` is (n_features, n_bins)."""
    active_trees = {
        fit_idx: tree
        for fit_idx, fit in enumerate(fits)
        if (tree := fit.tree_in_work())
    }
    finders = {
        fit_idx: [LeafFinder(tree, *shape) for tree in fits[fit_idx].trees]
        for fit_idx in active_trees
    }
    wanted = {fit_idx: fits[fit_idx].wanted for fit_idx in active_trees}

    def compute_histograms(block: Block) -> np.ndarray:
        freeze_loaded_modules()
        return _histograms(finders, wanted, splits, *_unpack_block(block))

    reduce_depth = max(1, math.ceil(math.log(tasks, FAN_IN)))
    histograms = blocks.map(compute_histograms).treeReduce(np.add, reduce_depth)
    for fit_idx, tree in active_trees.items():
        fit_histograms, histograms = np.split(histograms, [len(wanted[fit_idx])])
        fits[fit_idx].add_level(tree, fit_histograms, splits)


def _histograms(
    finders: dict[int, list[LeafFinder]],
    wanted: dict[int, np.ndarray],
    splits: np.ndarray,
    bundles: list[Bundle],
    residuals: list[np.ndarray],
) -> np.ndarray:
    """Return a block's counts and residual sums left of each split, per fit and ``wanted`` node."""
    masks = left_masks(bundles, splits)
    histograms = []
    for fit_idx, (*completed_finders, active_finder) in finders.items():
        node_to_slot = np.full(len(active_finder.values), -1)
        node_to_slot[wanted[fit_idx]] = np.arange(len(wanted[fit_idx]))
        slots = node_to_slot.take(active_finder.leaves_of(bundles))
        rows = (
            np.flatnonzero(slots >= 0)
            if len(wanted[fit_idx]) < len(node_to_slot)
            else slice(None)
        )
        filtered_bundles = [
            Bundle(bundle.first, bundle.patterns, bundle.codes[rows])
            for bundle in bundles
        ]
        current_residuals = _subtract_tree_outputs(
            filtered_bundles, residuals[fit_idx][rows], completed_finders
        )
        histograms.append(
            left_totals(
                filtered_bundles,
                masks,
                slots[rows],
                len(wanted[fit_idx]),
                current_residuals,
            )
        )
    return np.concatenate(histograms)


def _subtract_tree_outputs(
    bundles: list[Bundle], residuals: np.ndarray, finders: list[LeafFinder]
) -> np.ndarray:
    updated = residuals.astype(np.float64)
    for finder in finders:
        updated -= finder.values.take(finder.leaves_of(bundles))
    return updated


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def _block(bundles: list[Bundle], residuals: list[bytes]) -> pa.RecordBatch:
    widths = [len(bundle.patterns) for bundle in bundles]
    return pa.record_batch(
        {
            "widths": pa.array([widths], pa.list_(pa.int32())),
            "patterns": [[bundle.patterns.tobytes() for bundle in bundles]],
            "codes": [
                np.array([bundle.codes for bundle in bundles], np.uint16).tobytes()
            ],
            "residuals": [residuals],
        }
    )


def _unpack_block(block: Block) -> tuple[list[Bundle], list[np.ndarray]]:
    """Deserialize a block into its feature bundles and per-fit residuals."""
    widths, patterns, codes, residuals = block
    codes_by_bundle = np.frombuffer(codes, np.uint16).reshape(len(widths), -1)
    bundles, first_feature = [], 0
    for width, blob, bundle_codes in zip(widths, patterns, codes_by_bundle):
        bins = np.frombuffer(blob, np.uint8).reshape(width, -1)
        bundles.append(Bundle(first_feature, bins, bundle_codes.astype(np.intp)))
        first_feature += width
    return bundles, [
        np.frombuffer(residual_blob, np.float32) for residual_blob in residuals
    ]
