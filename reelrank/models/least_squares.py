"""Batched ridge regression solvers for one half-step of alternating least squares (ALS)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Keep each batch small enough to fit in a core's CPU cache.
MAX_BATCH_ELEMENTS = 60_000
INIT_SCALE = 0.1
# Keeps a system non-singular when the penalty is zero.
MIN_PENALTY = 1e-9


class Pairs(NamedTuple):
    """Weighted least-squares observations, each fitting ``scale * inputs[row] @ vector`` to ``target``."""

    inputs: np.ndarray
    rows: np.ndarray
    scales: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class Objective:
    """The ALS objective, with an L2 penalty of ``reg`` per rating.

    With ``biased``, a vector's first element is a bias term. With ``implicit``, every user-movie
    pair also contributes a loss term with target 0 and weight 1.
    """

    n_factors: int
    iterations: int
    reg: float
    seed: int
    biased: bool = False
    implicit: bool = False

    @property
    def width(self) -> int:
        return self.n_factors + self.biased

    def starting_vectors(self, ids: np.ndarray) -> np.ndarray:
        """Return pseudorandom initial vectors, deterministic for a given seed and id.

        Without biases, the values are shifted to have a positive mean.
        """
        tables = np.random.default_rng(self.seed).integers(
            1 << 16, size=(8, 256, self.width)
        )
        noise = np.zeros((len(ids), self.width), np.int64)
        for table, id_bytes in zip(tables, ids.view(np.uint8).reshape(-1, 8).T):
            noise ^= table[id_bytes]
        vectors = INIT_SCALE * (noise / (1 << 14) - 2)
        if self.biased:
            vectors[:, 0] = 0
        return vectors if self.biased else vectors + 1 / np.sqrt(self.width)

    def observe(
        self,
        fixed_vectors: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        weighted_targets: np.ndarray,
    ) -> Pairs:
        """Convert weighted pairs to ordinary least squares, with the other side's vectors fixed."""
        inputs = fixed_vectors.astype(np.float64)
        scales = np.sqrt(weights)
        if self.biased:
            weighted_targets = weighted_targets - weights * inputs[rows, 0]
            inputs[:, 0] = 1
        return Pairs(inputs, rows, scales, weighted_targets / scales)


def solve_batched(
    pairs: Pairs,
    starts: np.ndarray,
    lengths: np.ndarray,
    penalties: np.ndarray,
    gram: np.ndarray | None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Solve one ridge regression per contiguous run of pairs, with ``gram`` added to every system.

    Runs are bucketed by length, padded and solved in batches. In the eigenbasis of ``gram`` the
    regularizer is diagonal, so a run shorter than the vector width can use the smaller dual system.
    """
    width = pairs.inputs.shape[1]
    eigenvalues, basis = (0, None) if gram is None else np.linalg.eigh(gram)
    inputs = pairs.inputs if basis is None else pairs.inputs @ basis
    vectors = np.empty((len(starts), width), dtype)
    length_buckets = np.ceil(3 * np.log2(lengths))
    for bucket in np.unique(length_buckets):
        bucket_runs = np.flatnonzero(length_buckets == bucket)
        bucket_runs = bucket_runs[np.argsort(lengths[bucket_runs], kind="stable")]
        batch_size = max(1, MAX_BATCH_ELEMENTS // (lengths[bucket_runs[-1]] * width))
        for batch_start in range(0, len(bucket_runs), batch_size):
            batch = bucket_runs[batch_start : batch_start + batch_size]
            offsets = np.arange(lengths[batch[-1]])
            is_valid = offsets < lengths[batch, None]
            idx = starts[batch, None] + offsets * is_valid
            x = inputs.take(pairs.rows[idx], axis=0)
            diagonals = np.maximum(eigenvalues + penalties[batch, None], MIN_PENALTY)
            solutions = _solve_ridge(
                x, pairs.scales[idx] * is_valid, pairs.targets[idx], diagonals
            )
            vectors[batch] = solutions if basis is None else solutions @ basis.T
    return vectors


def build_normal_equations(
    pairs: Pairs, start: int, length: int, penalty: float
) -> np.ndarray:
    """Return one run's normal equations as an augmented matrix, which can be summed across runs."""
    run = slice(start, start + length)
    x = pairs.inputs[pairs.rows[run]] * pairs.scales[run, None]
    matrix = x.T @ x + max(penalty, MIN_PENALTY) * np.eye(x.shape[1])
    return np.column_stack([matrix, x.T @ pairs.targets[run]])


def solve_normal_equations(
    augmented: np.ndarray, gram: np.ndarray | None
) -> np.ndarray:
    return np.linalg.solve(
        augmented[:, :-1] + (0 if gram is None else gram), augmented[:, -1]
    )


def _solve_ridge(
    x: np.ndarray, scales: np.ndarray, y: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Solve a batch of ridge regressions, overwriting ``x``.

    For each run, ``diagonals`` holds either a single penalty or one per column.
    """
    length, width = x.shape[1:]
    if length >= width:
        _scale_rows(x, scales)
        return _solve_shifted(x.mT @ x, diagonals, (y[:, None] @ x)[:, 0])
    inv_sqrt_diag = 1 / np.sqrt(diagonals)
    if inv_sqrt_diag.shape[1] == 1:
        scales = scales * inv_sqrt_diag
    else:
        x *= inv_sqrt_diag[:, None]
    matrices = x @ x.mT
    matrices *= scales[:, None] * scales[..., None]
    duals = scales * _solve_shifted(matrices, 1, y)
    return inv_sqrt_diag * np.einsum("rp,rpw->rw", duals, x)


def _scale_rows(x: np.ndarray, scales: np.ndarray) -> None:
    idx = np.nonzero(scales != 1)
    x[idx] *= scales[idx][:, None]


def _solve_shifted(
    matrices: np.ndarray, shifts: np.ndarray | int, rhs: np.ndarray
) -> np.ndarray:
    """Add ``shifts`` to each matrix's diagonal in place, then solve the systems."""
    diagonals = np.einsum("rii->ri", matrices)
    diagonals += shifts
    if diagonals.shape[1] == 1:
        return rhs / diagonals
    return np.linalg.solve(matrices, rhs[..., None])[..., 0]
