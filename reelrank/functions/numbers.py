"""Numeric expressions that handle nulls, NaN, empty groups and floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def is_number(value: Column | str) -> Column:
    """Return true unless the value is null or NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return is_number(value) & (F.abs(value) != float("inf"))


def number_or_zero(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def score_sort_key(score: str) -> Column:
    """Return a rounded sort key so that scores differing only by summation order compare equal."""
    return F.floor(F.col(score) * 10.0**SCORE_DECIMALS + 0.5)


def hash_bucket(key: str, num_buckets: Column | int) -> Column:
    """Hash the key to a deterministic bucket id in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: int) -> Column:
    """Return a generator expression that replicates each row across all buckets."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
