"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level stores the member keys. The second stores the first level's false positives from a
known universe, the third stores the members that are false positives of the second, and so on until
no false positives remain. The first level to reject a key determines its membership (Larisch et al.,
"CRLite", 2017). The size is linear in the member count and only logarithmic in the universe size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.rows import array_literal
from reelrank.sources.scratch import materialize, release

DEEP_LEVEL_ERROR_RATE = 1 / 16
# Each level is embedded in the query plan. This limit is 64 MB, enough for tens of millions of keys.
MAX_LEVEL_BITS = 1 << 29


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter whose hash functions are seeded by its depth in the cascade."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> Column:
        num_bits = F.lit(64 * len(self.words))
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.hashes)),
            lambda hash_index: F.pmod(
                F.xxhash64(F.lit(self.depth), hash_index, key), num_bits
            ).cast("int"),
        )

    def passes(self, key: Column) -> Column:
        words = array_literal(self.words, "bigint")
        return F.forall(
            self.positions(key),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for keys in the universe it was built from."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, first_error_rate: float | None = None
) -> BloomCascade:
    """Build a cascade that encodes which ``key`` values in ``universe`` are also in ``members``.

    By default, the first level is sized to yield fewer false positives than it has keys. Duplicate
    keys are allowed, and null keys are ignored.
    """
    members = members.select("key").dropna()
    universe = universe.select("key").dropna()
    num_keys = members.count()
    if num_keys == 0:
        return BloomCascade(())
    if first_error_rate is None:
        universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
        first_error_rate = (
            DEEP_LEVEL_ERROR_RATE * num_keys / max(num_keys, universe_size)
        )

    key = F.col("key")
    levels = [_build_level(members, num_keys, first_error_rate, depth=0)]
    positives = universe.filter(levels[0].passes(key)).withColumn(
        "is_listed", F.lit(False)
    )
    labeled_keys = members.withColumn("is_listed", F.lit(True)).union(positives)
    candidates = materialize(
        labeled_keys.groupBy("key").agg(F.max("is_listed").alias("is_listed"))
    )

    false_positives = candidates.filter(~F.col("is_listed"))
    level_keys = candidates.filter("is_listed")
    while num_keys := false_positives.count():
        levels.append(
            _build_level(false_positives, num_keys, DEEP_LEVEL_ERROR_RATE, len(levels))
        )
        false_positives, level_keys = (
            level_keys.filter(levels[-1].passes(key)),
            false_positives,
        )
    release(candidates)
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, num_keys: int, error_rate: float, depth: int
) -> BloomLevel:
    num_hashes = max(1, round(-math.log2(error_rate)))
    num_bits = num_keys * num_hashes / math.log(2)
    if num_bits > MAX_LEVEL_BITS:
        raise ValueError(
            f"{num_keys} keys need more than the {MAX_LEVEL_BITS} bits of a level."
        )
    words = [0] * math.ceil(num_bits / 64)
    positions = BloomLevel(depth, num_hashes, tuple(words)).positions(F.col("key"))
    bits_by_word = keys.select(F.explode(positions).alias("bit")).groupBy(
        F.shiftright("bit", 6)
    )
    for index, word in bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    ).collect():
        words[index] = word
    return BloomLevel(depth, num_hashes, tuple(words))
