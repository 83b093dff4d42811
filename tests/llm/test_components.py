"""Tests for connected components against an in-memory reference implementation."""

from random import Random

import pytest

from reelrank.llm.components import EDGES_PER_CHUNK, connected_components
from tests.llm.corpus import reference_connected_components
from tests.support import assert_rows_equal, make_df

EDGES_SCHEMA = "node bigint, other bigint"


@pytest.mark.parametrize("chunk_links", [3, EDGES_PER_CHUNK])
def test_path_and_star_graphs_match_reference_for_any_chunk_size(spark, chunk_links):
    nodes = Random(0).sample(range(-500, 500), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((node, nodes[60]) for node in nodes[60:110]),
    ]
    roots_df = connected_components(make_df(spark, EDGES_SCHEMA, edges), chunk_links)

    assert_rows_equal(
        roots_df,
        [
            pair
            for pair in reference_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_ignores_duplicate_edges_self_loops_and_null_endpoints(spark):
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (None, 1), (2**62, 2)]

    assert_rows_equal(
        connected_components(make_df(spark, EDGES_SCHEMA, edges)), [(2, 1), (2**62, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    roots_df = connected_components(make_df(spark, EDGES_SCHEMA, []))

    assert roots_df.columns == ["node", "root"]
    assert roots_df.isEmpty()
