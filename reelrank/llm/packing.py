"""Pack tokenised documents into as few sequences as possible, splitting only oversized ones.

Only the length histogram is collected to the driver. The packing plan built from it assigns a slot
to the n-th piece of each length, so Spark only has to number the pieces within each length and
join them to their slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.configuration_lp import Configuration, plan_sequences
from reelrank.llm.rows import array_literal
from reelrank.llm.tokens import TOKEN_ID_DTYPE
from reelrank.operators.ordering import with_running_total
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import from_records

SLOT_SCHEMA = "length long, first long, end long, first_sequence long, per_sequence long, base long"


def split_into_pieces(tokens: DataFrame, capacity: int) -> DataFrame:
    """Split ``tokenize`` output into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` rows.

    A document longer than ``capacity`` is split so that every piece except the first is full. Rows
    with null or empty ids produce no pieces.
    """
    n_tokens = F.expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}")
    piece_indices = F.sequence(F.lit(0), (F.ceil(n_tokens / capacity) - 1).cast("int"))
    end = (n_tokens - 1) % capacity + 1 + F.col("piece").cast("bigint") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring(
        "ids",
        start * TOKEN_ID_DTYPE.itemsize + 1,
        (end - start) * TOKEN_ID_DTYPE.itemsize,
    )
    pieces = tokens.filter(n_tokens > 0).select(
        "doc_id", "ids", F.explode(piece_indices).alias("piece")
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``, with no gaps.

    All input columns are preserved, but existing columns with these two names are overwritten.
    Duplicate rows are each packed, and rows of equal length are placed in hash order, so the result
    is deterministic. Rows with a null or non-positive length are dropped. A length above
    ``capacity`` raises ``ValueError``. Empty input returns no rows.
    """
    non_empty_df = pieces.filter(F.col("length") > 0)
    rows = materialize(
        non_empty_df.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    )
    histogram = dict(
        rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens."
        )
    slots = from_records(
        rows.sparkSession, _iter_slots(plan_sequences(histogram, capacity)), SLOT_SCHEMA
    )

    row_hash = F.xxhash64(F.to_json("row"))
    n_buckets = [
        math.isqrt(histogram.get(length, 0)) // 4 + 1 for length in range(capacity + 1)
    ]
    bucket = F.pmod(row_hash, array_literal(n_buckets, "int")[F.col("length")])
    numbered_df = with_running_total(
        rows, "length", bucket, [row_hash], F.lit(1), "number", "peers"
    )

    # Safe to broadcast: the plan has a few configurations per length, regardless of piece count.
    row_index = F.col("number")
    joined_df = numbered_df.join(F.broadcast(slots), "length")
    joined_df = joined_df.filter(
        (F.col("first") <= row_index) & (row_index < F.col("end"))
    )
    sequence_id = F.col("first_sequence") + F.expr("(number - first) div per_sequence")
    offset = F.col("base") + (row_index - F.col("first")) % F.col(
        "per_sequence"
    ) * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return joined_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _iter_slots(plan: Counter[Configuration]) -> Iterator[dict]:
    """Yield records mapping each length's piece index ranges to sequences and base offsets."""
    next_index, sequence_id = Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, count in configuration:
            yield {
                "length": length,
                "first": next_index[length],
                "end": next_index[length] + n_sequences * count,
                "first_sequence": sequence_id,
                "per_sequence": count,
                "base": offset,
            }
            next_index[length] += n_sequences * count
            offset += length * count
        sequence_id += n_sequences
