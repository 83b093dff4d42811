"""Expressions for fixed-length vectors stored in array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite

# An unrolled sum uses Spark codegen and is faster than a loop until it gets too large for the JIT.
MAX_UNROLLED_LENGTH = 20


def is_valid_vector(vector: str, length: int) -> Column:
    """Check that the vector has exactly ``length`` elements, all finite."""
    return (F.size(vector) == length) & F.forall(vector, is_finite)


def dot(left: str, right: str, length: int, start: int = 0) -> Column:
    """Compute the double-precision dot product of ``length`` elements; null if either vector is null."""
    if length <= MAX_UNROLLED_LENGTH:
        products = [
            f"double({left}[{i}]) * {right}[{i}]" for i in range(start, start + length)
        ]
        return F.expr(" + ".join(products) or "0D")
    slices = (F.slice(vector, start + 1, length) for vector in (left, right))
    products = F.zip_with(*slices, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
