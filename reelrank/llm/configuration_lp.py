"""Bin packing for a histogram of chunk lengths, using the configuration linear program.

A configuration is one way to fill a sequence. The LP (Gilmore and Gomory, 1961) chooses how often
to use each configuration so that demand for every length is covered with the fewest sequences. It
is solved with multiplicative weights (Garg and Koenemann, 1998): each length has a weight, a
knapsack table finds the maximum-weight configuration, a small amount of it is added, and the
weights of its lengths decay. A phase ends once all demand is covered. The next phase uses a smaller
decay and warm-starts from the weights reached a quarter of the way through. The weights also give
a lower bound, which serves as the stopping criterion. The running time depends only on the capacity.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# The (chunk length, count) pairs in one sequence, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# (decay, increments) per phase: a weight shrinks by a factor of exp(-decay) as its demand is covered
# in that many increments. The first phase is a fast pass that suffices if short chunks are plentiful.
PHASES = ((1e-4, 1), *((0.7**phase, 12) for phase in range(16)))
RELATIVE_GAP = 5e-4
# A fraction of one token's weight: enough to favor fewer chunks, but too small to justify padding.
PIECE_PENALTY = 0.6
STEPS_PER_TABLE = 32


class FractionalSolution(NamedTuple):
    """Fractional configuration counts that cover the demand, and a lower bound on the optimum."""

    amounts: Counter[Configuration]
    lower_bound: float


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, with exactly one slot for every chunk.

    The fractional solution is rounded down, and the few leftover chunks are placed using best-fit
    decreasing.
    """
    if not histogram:
        return Counter()
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    amounts = solve_lp(demand).amounts
    plan = +Counter(
        {configuration: int(amount) for configuration, amount in amounts.items()}
    )
    for configuration, num_bins in plan.items():
        for length, count in configuration:
            demand[length] -= num_bins * count
    return _best_fit_decreasing(plan, demand, capacity)


def solve_lp(demand: np.ndarray) -> FractionalSolution:
    """Return the best solution across phases, given ``demand[length]`` for lengths up to capacity."""
    capacity = len(demand) - 1
    weights = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    best, lower_bound = None, 0.0
    for decay, num_increments in PHASES:
        weights = weights / _knapsack(weights)[capacity]
        lower_bound = max(lower_bound, float(weights @ demand))
        amounts, weights = _run_covering_phase(demand, weights, decay, num_increments)
        best = min(best or amounts, amounts, key=Counter.total)
        if best.total() <= math.ceil(lower_bound) * (1 + RELATIVE_GAP):
            break
    return FractionalSolution(best, lower_bound)


def _knapsack(weights: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack table: the maximum total weight for each capacity."""
    capacity = len(weights) - 1
    max_weight = np.zeros(capacity + 1)
    reversed_weights = weights[:0:-1].copy()
    for size in range(1, capacity + 1):
        max_weight[size] = (
            max_weight[:size] + reversed_weights[capacity - size :]
        ).max(initial=0)
    return max_weight


def _run_covering_phase(
    demand: np.ndarray, initial_weights: np.ndarray, decay: float, num_increments: int
) -> tuple[Counter[Configuration], np.ndarray]:
    """Run one phase and return its amounts and its weights at 25% coverage.

    Each step targets the length with the largest fraction of uncovered demand.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    remaining = demand.astype(float)
    uncovered_fraction = (demand > 0).astype(float)
    weights = np.where(
        remaining > 0, initial_weights - PIECE_PENALTY / capacity, -np.inf
    )
    amounts = Counter()
    warm_start_weights = initial_weights
    total_tokens = demand @ lengths
    for step in itertools.count():
        if not remaining.any():
            return amounts, warm_start_weights
        if step % STEPS_PER_TABLE == 0:
            knapsack_table = _knapsack(weights)
        if remaining @ lengths >= 0.75 * total_tokens:
            warm_start_weights = initial_weights * np.exp(
                decay * (uncovered_fraction - 1)
            )
        least_covered_length = capacity - int(uncovered_fraction[::-1].argmax())
        configuration = _best_configuration_with(
            least_covered_length, weights, knapsack_table, remaining
        )
        amount = min(
            min(
                remaining[length] / count,
                math.ceil(demand[length] / num_increments / count),
            )
            for length, count in configuration
        )
        amounts[configuration] += float(amount)
        for length, count in configuration:
            remaining[length] -= amount * count
            weights[length] *= math.exp(-decay * amount * count / demand[length])
            if remaining[length] <= 1e-12 * demand[length]:
                remaining[length], weights[length] = 0, -np.inf
            uncovered_fraction[length] = remaining[length] / demand[length]


def _best_configuration_with(
    length: int, weights: np.ndarray, knapsack_table: np.ndarray, remaining: np.ndarray
) -> Configuration:
    """Build a configuration containing ``length`` by backtracking through the knapsack table.

    Only lengths with remaining demand are used. The table may assume exhausted lengths are still
    available, so each step also considers finishing with a single chunk.
    """
    available_weights = weights.copy()
    free_space = len(weights) - 1
    counts = Counter()
    total_weight, candidates = 0.0, []
    while available_weights[length] > -np.inf:
        counts[length] += 1
        free_space = free_space - length
        total_weight = total_weight + available_weights[length]
        if counts[length] >= remaining[length]:
            available_weights[length] = -np.inf
        last_length = int(available_weights[: free_space + 1].argmax())
        candidates.append(
            (
                total_weight + available_weights[last_length],
                counts + Counter([last_length]),
            )
        )
        length = int(
            (
                available_weights[: free_space + 1] + knapsack_table[free_space::-1]
            ).argmax()
        )
    return _to_configuration(
        max([(total_weight, counts), *candidates], key=itemgetter(0))[1]
    )


def _to_configuration(counts: Counter[int]) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _best_fit_decreasing(
    plan: Counter[Configuration], demand: np.ndarray, capacity: int
) -> Counter[Configuration]:
    """Place the remaining chunks, longest first, into the fullest sequences that can fit them."""

    def get_free_space(configuration: Configuration) -> int:
        return capacity - sum(length * count for length, count in configuration)

    empty_bins = capacity, (), int(demand.sum())
    bin_groups = sorted(
        [
            *((get_free_space(config), config, n) for config, n in plan.items()),
            empty_bins,
        ]
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, config, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            count = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // count)
            counts = Counter(dict(config)) + Counter({length: count})
            insort(
                bin_groups,
                (free_space - count * length, _to_configuration(counts), num_filled),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, config, num_bins - num_filled))
            remaining -= num_filled * count

    result: Counter[Configuration] = Counter()
    for _, config, num_bins in bin_groups:
        if config:
            result[config] += num_bins
    return result
