"""Histograms with fixed bucket bounds, stored as arrays of cumulative counts.

A histogram with ``n`` bounds has ``n + 1`` entries: the count of values less than or equal to each
bound, followed by the total count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_number


def cumulative_counts(column: str, bounds: Sequence[float]) -> Column:
    """Aggregate a column into a cumulative histogram, ignoring nulls and NaN."""
    bucket_counts = [F.count_if(F.col(column) <= float(bound)) for bound in bounds]
    return F.array(*bucket_counts, F.count_if(is_number(column)))


def bound_labels(bounds: Sequence[float]) -> list[str]:
    """Return the dashboard label for each histogram bucket."""
    return [*map(str, bounds), "+Inf"]


def total_count(histogram: str) -> Column:
    """Return the total number of values in a histogram."""
    return F.element_at(histogram, -1)


def bucket_quantile(histogram: str, bounds: Sequence[float], quantile: float) -> Column:
    """Estimate a quantile by linear interpolation within its bucket.

    The first bucket starts at 0, a quantile above the last bound is clamped to that bound, and
    an empty histogram returns null.
    """
    counts = F.col(histogram)
    target_rank = total_count(histogram) * quantile
    estimate = F.when(target_rank == 0, F.lit(None).cast("double"))
    lower, prev_count = 0.0, F.lit(0)
    for index, upper in enumerate(bounds):
        offset = (
            (upper - lower) * (target_rank - prev_count) / (counts[index] - prev_count)
        )
        estimate = estimate.when(counts[index] >= target_rank, offset + lower)
        lower, prev_count = upper, counts[index]
    return estimate.otherwise(float(bounds[-1]))


def population_stability_index(observed: str, expected: str) -> Column:
    """Compute the PSI of two histograms with the same bounds; 0 means no drift."""
    terms = F.zip_with(
        _smoothed_proportions(observed),
        _smoothed_proportions(expected),
        lambda p, q: (p - q) * F.log(p / q),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def _smoothed_proportions(histogram: str) -> Column:
    """Return bucket proportions with add-one (Laplace) smoothing, so that none is zero."""
    smoothed_total = total_count(histogram) + F.size(histogram)
    return F.transform(
        histogram,
        lambda count, i: (count - F.zeroifnull(F.get(histogram, i - 1)) + 1)
        / smoothed_total,
    )
