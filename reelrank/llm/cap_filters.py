"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A unit vector passes a filter if its dot product with the filter's direction is at least the cap
threshold. Each code splits the space into two random subspaces and samples a few codewords in each;
every pair of codewords defines a direction. Decoding therefore only needs dot products with the
codewords, not with every direction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Lower-dimensional vectors are embedded in this many dimensions to leave room for the caps.
MIN_DIMENSIONS = 32
MIN_CODEWORDS = 4
TRIAL_PAIRS = 2_000


@dataclass(frozen=True)
class CapFilters:
    """Product codes of shape (2 subspaces, dimensions, codewords) and their shared cap threshold."""

    codes: tuple[np.ndarray, ...]
    cap: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching (row, filter) index pairs, sorted by row and then by filter."""
        n_filters = self.codes[0].shape[2] ** 2
        matches = [_list_decode(code, self.cap, unit_vectors) for code in self.codes]
        rows = np.concatenate([code_rows for code_rows, _ in matches])
        filters = np.concatenate(
            [
                code_filters + i * n_filters
                for i, (_, code_filters) in enumerate(matches)
            ]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]


def design_filters(
    dimensions: int, n_filters: float, cosine: float, recall: float, seed: int
) -> CapFilters:
    """Add codes of about ``n_filters`` filters until pairs at ``cosine`` reach the target recall.

    A vector passes one filter per code on average. Because the codes are random, a pair's collision
    probability depends only on its angle and can be estimated from synthetic pairs.
    """
    rng = np.random.default_rng([seed, dimensions])
    ambient_dim = max(dimensions, MIN_DIMENSIONS)
    n_codewords = max(MIN_CODEWORDS, round(math.sqrt(n_filters)))
    cap = _cap_threshold(1 / n_codewords**2, ambient_dim)

    anchors = normalize_rows(rng.normal(size=(TRIAL_PAIRS, ambient_dim)))
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal

    codes = []
    has_collided = np.zeros(TRIAL_PAIRS, bool)
    while has_collided.mean() < recall:
        bases = np.array_split(
            np.linalg.qr(rng.normal(size=(ambient_dim, ambient_dim))).Q, 2
        )
        codewords = [
            normalize_rows(rng.normal(size=(n_codewords, len(basis)))) @ basis
            for basis in bases
        ]
        code = np.stack(codewords).transpose(0, 2, 1) / math.sqrt(2)
        matches = (_list_decode(code, cap, vectors) for vectors in (anchors, neighbors))
        collisions = np.intersect1d(
            *(filters * TRIAL_PAIRS + rows for rows, filters in matches)
        )
        has_collided[collisions % TRIAL_PAIRS] = True
        codes.append(np.ascontiguousarray(code[:, :dimensions]))
    return CapFilters(tuple(codes), cap)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero rows, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _list_decode(
    code: np.ndarray, cap: float, unit_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """List-decode vectors, pruning first codewords that miss the cap with the best second codeword."""
    first_scores, second_scores = unit_vectors @ code
    rows, first_ids = np.nonzero(
        first_scores + second_scores.max(axis=1, keepdims=True) >= cap
    )
    hits, second_ids = np.nonzero(
        first_scores[rows, first_ids, None] + second_scores[rows] >= cap
    )
    return rows[hits], first_ids[hits] * code.shape[2] + second_ids


def _cap_threshold(area_fraction: float, dimensions: int) -> float:
    """Return the dot product threshold of a cap that covers ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 100_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])
