"""Tests for embedding near-duplicate detection against brute-force cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.cap_filters import design_filters, normalize_rows
from reelrank.llm.embedding_dedup import EmbeddingSettings, find_embedding_duplicates
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    sample_data_dir,
)

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_all_directions_meeting_cap_threshold():
    filters = design_filters(48, 900, cosine=0.9, recall=0.9, seed=0)
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(200, 48)))
    directions = np.hstack(
        [
            (first[:, :, None] + second[:, None]).reshape(48, -1)
            for first, second in filters.codes
        ]
    )

    assert np.linalg.norm(directions, axis=0) == pytest.approx(1)
    assert np.array_equal(
        filters.decode(unit_vectors),
        np.nonzero(unit_vectors @ directions >= filters.cap),
    )


@pytest.mark.parametrize("filter_vectors", [2, 256])
def test_high_recall_and_no_false_positives_near_threshold(spark, filter_vectors):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(500, 64)))
    neighbors = make_vectors_at_cosine(
        rng, base_vectors[:400], 0.901
    ), make_vectors_at_cosine(rng, base_vectors[400:], 0.899)
    vectors = np.vstack([base_vectors, *neighbors]).astype(np.float32)
    settings = EmbeddingSettings(filter_vectors=filter_vectors)

    result_df = find_embedding_duplicates(
        make_df(spark, SCHEMA, enumerate(vectors)), settings
    )
    degrees, expected_degrees = np.array(
        [sorted(collect_sorted_rows(result_df)), brute_force_dedup(vectors)]
    )[..., 1]
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.95 * expected_degrees.sum()


@pytest.mark.parametrize("block_vectors", [25, 1_024])
def test_counts_each_edge_once_in_dense_cluster(spark, block_vectors):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 40))
    vectors[::3] = vectors[0] + 0.1 * vectors[::3]
    vectors = np.vstack([vectors, vectors[:40], 3 * vectors[:10]]).astype(np.float32)
    settings = EmbeddingSettings(block_vectors=block_vectors)

    result_df = find_embedding_duplicates(
        make_df(spark, SCHEMA, enumerate(vectors)), settings
    )
    assert_rows_equal(result_df, brute_force_dedup(vectors))


def test_query_matches_brute_force(spark):
    data_dir = sample_data_dir("sf0.001")
    embeddings = (
        queries.read_table(spark, data_dir, "embeddings").sort("vec_id").toPandas()
    )

    assert_rows_equal(
        queries.similar_embeddings(spark, data_dir),
        brute_force_dedup(np.stack(embeddings.embedding)),
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    valid_vectors = {20: [1.0, 2.0], 21: [1e300, 2e300], 22: [1e-300, 2e-300]}
    valid_vectors |= {23: [1.0, 2.0, 0.0], 24: [5.0]}
    rows = [
        *enumerate(invalid_vectors),
        *valid_vectors.items(),
        (20, valid_vectors[20]),
        (None, valid_vectors[20]),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, "vec_id int, embedding array<double>", rows)
    )

    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23, 24]
    ]
    duplicates = [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)]
    assert_rows_equal(find_embedding_duplicates(embeddings_df), singletons + duplicates)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, SCHEMA, [])).isEmpty()
