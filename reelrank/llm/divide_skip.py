"""T-occurrence search over the shingle sets in one task, using DivideSkip (Li, Lu and Lu, 2008).

Two sets are similar if one appears in at least T of the posting lists of the other's shingles. The
longest lists are excluded from the merge. The rest are merged with a heap that skips documents that
cannot reach the threshold, and the remaining candidates are binary-searched in the long lists.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from reelrank.functions.arrays import parent_indices, concat_ranges, find_runs

# Coefficient from the paper: the smaller it is, the more lists are probed instead of merged.
PROBING_COST = 0.1
FIRST_WINDOW, WINDOW_GROWTH = 8, 16


class InvertedIndex:
    """Map each shingle shared by multiple documents to a sorted posting list of document indices.

    Shingles with identical postings share one list, weighted by the number of such shingles. Lists
    are numbered from shortest to longest and stored in a flat array as list_id * n_docs + doc.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        self.n_docs = len(sizes)
        order = np.argsort(shingles, kind="stable")
        docs = parent_indices(sizes)[order]
        starts, lengths = find_runs(shingles[order])
        doc_hashes = np.random.default_rng(0).integers(
            1 << 64, size=self.n_docs, dtype=np.uint64
        )
        shared = np.flatnonzero(lengths > 1)
        signatures = np.add.reduceat(doc_hashes[docs], starts)[shared]
        _, first_idx, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        by_length = np.argsort(lengths[shared[first_idx]], kind="stable")
        unique_lists = shared[first_idx[by_length]]

        self.weights = weights[by_length]
        self.lengths = lengths[unique_lists]
        self.ends = np.cumsum(self.lengths)
        self.docs, list_ids = docs[
            concat_ranges(starts[unique_lists], self.lengths)
        ], parent_indices(self.lengths)
        self.entries = list_ids * self.n_docs + self.docs
        self._lists_by_doc = list_ids[np.argsort(self.docs, kind="stable")]
        self._bounds = np.cumsum(np.bincount(self.docs + 1, minlength=self.n_docs + 1))

    def search(
        self, query: int, min_overlap: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the candidates that share at least their ``min_overlap`` shingles with the query.

        Matches are yielded in ascending batches. The caller may clear entries of
        ``candidate_mask`` between batches.
        """
        list_ids = self._lists_by_doc[self._bounds[query] : self._bounds[query + 1]]
        threshold = int(min_overlap[candidate_mask].min())
        suffix_weights = np.cumsum(self.weights[list_ids][::-1])[::-1]
        if not len(list_ids) or suffix_weights[0] < threshold:
            return
        is_long = suffix_weights < threshold / (
            PROBING_COST * math.log2(self.lengths[list_ids[-1]]) + 1
        )
        long_lists = list_ids[is_long]
        long_weight = int(suffix_weights[is_long].max(initial=0))

        for docs, counts in self._merge(
            list_ids[~is_long], threshold - long_weight, candidate_mask
        ):
            can_match = candidate_mask[docs] & (
                counts + long_weight >= min_overlap[docs]
            )
            docs, counts = docs[can_match], counts[can_match]
            if len(
                matches := docs[
                    counts + self._probe(long_lists, docs) >= min_overlap[docs]
                ]
            ):
                yield matches

    def _merge(
        self, list_ids: np.ndarray, min_weight: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield windows of documents and their weights, skipping those below ``min_weight``.

        The heap orders the lists by their next document. The pivot is the head at which the popped
        weight reaches ``min_weight``. No earlier document can qualify, so all lists skip to it.
        A growing window is then counted in one step, which keeps the per-entry work inside NumPy.
        """
        n_lists = len(list_ids)
        weights = self.weights[list_ids].tolist()
        heads = self.docs[self.ends[list_ids] - self.lengths[list_ids]]
        heap = (heads * n_lists + np.arange(n_lists)).tolist()
        window_size = FIRST_WINDOW
        heapq.heapify(heap)
        while True:
            popped, weight = [], 0
            while heap and weight < min_weight:
                pivot, slot = divmod(heapq.heappop(heap), n_lists)
                popped.append(slot)
                weight += weights[slot]
            if weight < min_weight or not candidate_mask[pivot:].any():
                return
            low = pivot + int(candidate_mask[pivot:].argmax())
            high = min(
                low + window_size, self.n_docs - int(candidate_mask[::-1].argmax())
            )
            while heap and heap[0] < high * n_lists:
                popped.append(heapq.heappop(heap) % n_lists)

            slots = np.sort(popped)
            active_lists = list_ids[slots]
            starts, stops = self.entries.searchsorted(
                active_lists * self.n_docs + [[low], [high]]
            )
            doc_offsets = self.docs[concat_ranges(starts, stops - starts)] - low
            counts = np.bincount(
                doc_offsets,
                np.repeat(self.weights[active_lists], stops - starts),
                high - low,
            )
            yield np.arange(low, high), counts

            if not candidate_mask[high:].any():
                return
            has_next = stops < self.ends[active_lists]
            for entry in (
                self.docs[stops[has_next]] * n_lists + slots[has_next]
            ).tolist():
                heapq.heappush(heap, entry)
            window_size *= WINDOW_GROWTH

    def _probe(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return, for each document, the total weight of the given lists that contain it."""
        search_keys = list_ids[:, None] * self.n_docs + docs
        is_present = (
            self.entries.take(self.entries.searchsorted(search_keys), mode="clip")
            == search_keys
        )
        return self.weights[list_ids] @ is_present


def cluster_similar_sets(
    shingles: np.ndarray, sizes: np.ndarray, threshold_percent: int, n_targets: int
) -> np.ndarray:
    """Return, for each set, the smallest index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold_percent``. The first
    ``n_targets`` sets are the targets, and the rest are queried against them. With no targets, each
    set is queried against all earlier sets. Sets already in the query's component are skipped, so
    near-duplicates cost one search each rather than one comparison per pair.
    """
    index = InvertedIndex(shingles, sizes)
    roots = np.arange(len(sizes))
    for query in range(max(n_targets, 1), len(sizes)):
        min_overlap = -(
            -threshold_percent * (sizes + sizes[query]) // (100 + threshold_percent)
        )
        candidate_mask = min_overlap <= np.minimum(sizes, sizes[query])
        candidate_mask[n_targets or query :] = False
        for matches in (
            index.search(query, min_overlap, candidate_mask)
            if candidate_mask.any()
            else ()
        ):
            is_merged_root = np.zeros(len(sizes), bool)
            is_merged_root[roots[matches]] = is_merged_root[roots[query]] = True
            in_component = is_merged_root[roots]
            roots[in_component] = is_merged_root.argmax()
            candidate_mask &= ~in_component
    return roots
