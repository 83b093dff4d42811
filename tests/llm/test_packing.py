"""Tests for sequence packing against the LP lower bound, best-fit decreasing and a round trip."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import queries
from reelrank.llm.configuration_lp import plan_sequences, solve_lp
from reelrank.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from reelrank.llm.tokens import TOKEN_ID_DTYPE, tokenize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    sample_data_dir,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if (
            best_fit := min(
                (space for space in free_space if space >= length), default=None
            )
        ) is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


def assert_contiguous_packing(packed, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the sequence count."""
    end_offsets = Counter()
    placements = collect_sorted_rows(packed.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("seed", range(8))
def test_plan_has_one_slot_per_piece_and_is_within_one_percent_of_best_fit(seed):
    rng = Random(seed)
    min_length, max_length = sorted(rng.sample(range(1, 129), 2))
    lengths = [rng.randint(min_length, max_length) for _ in range(800)]
    plan = plan_sequences(Counter(lengths), 128)

    slot_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert sum(length * count for length, count in configuration) <= 128
        slot_counts.update(
            {length: n_sequences * count for length, count in configuration}
        )
    assert slot_counts == Counter(lengths)
    assert (
        solve_lp(np.bincount(lengths, minlength=129)).lower_bound <= plan.total() + 1e-6
    )
    assert plan.total() <= 1.01 * best_fit_decreasing(lengths, 128)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_packs_best_fit_worst_case_optimally(scale):
    histogram = Counter({51: 6, 27: 6, 26: 6, 23: 12})
    plan = plan_sequences(
        {length: scale * count for length, count in histogram.items()}, 100
    )

    assert best_fit_decreasing(list(histogram.elements()), 100) == 11
    assert plan.total() == 9 * scale


def test_query_splits_and_packs_tokenizer_output(spark):
    data_dir = sample_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file())
    packed = queries.packed_pieces(spark, data_dir)
    expected = []
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        ids = np.array(
            tokenizer.encode(doc.text, add_special_tokens=False).ids + [0],
            TOKEN_ID_DTYPE,
        )
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )

    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    assert assert_contiguous_packing(packed, 2048) <= 1 + math.ceil(
        sum(row[3] for row in expected) / 2048
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 5, id % 64 + 1) AS length"
    )
    packed = pack_pieces(pieces, 64)

    assert_contiguous_packing(packed, 64)
    assert collect_sorted_rows(packed.select(pieces.columns)) == collect_sorted_rows(
        pieces
    )
    assert collect_sorted_rows(
        pack_pieces(pieces.repartition(5), 64)
    ) == collect_sorted_rows(packed)


def test_edge_case_documents_round_trip_through_sequences(spark):
    tokens = tokenize(make_edge_case_documents(spark), queries.resolve_tokenizer_file())
    packed = pack_pieces(with_conflicting_columns(split_into_pieces(tokens, 512)), 512)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    tokens_by_doc = dict(collect_sorted_rows(tokens))

    assert_contiguous_packing(packed, 512)
    placements = collect_sorted_rows(
        packed.select("doc_id", "start", "length", "sequence_id", "offset")
    )
    for doc_id, start, length, sequence_id, offset in placements:
        piece = tokens_by_doc[doc_id][4 * start : 4 * (start + length)]
        assert sequences[sequence_id].startswith(piece, 4 * offset)
    assert sum(map(len, sequences.values())) == sum(
        map(len, tokens_by_doc.values())
    ) + len(tokens_by_doc[1])


def test_drops_empty_pieces_and_rejects_oversized_pieces(spark):
    assert_rows_equal(
        pack_pieces(make_df(spark, "length int", [(None,), (0,), (8,)]), 8), [(8, 0, 0)]
    )
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(make_df(spark, "length int", [(9,)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()
