"""Tests for the Jaccard join and its building blocks against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelrank.llm import jaccard_join, queries, queries_sql
from reelrank.llm.divide_skip import InvertedIndex, cluster_similar_sets
from reelrank.llm.jaccard_join import JoinSettings, find_jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
    run_sql,
    split_words,
)
from tests.support import assert_rows_equal, assert_tables_equal, sample_data_dir


def brute_force_similar_pairs(sets: dict, percent: int = 75) -> list[tuple]:
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sets.items(), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_dedup(texts: dict) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    roots = reference_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets)
    )
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_overlapping_sets(seed: int) -> list[set]:
    rng = Random(seed)
    bases = [rng.sample(range(150), rng.randrange(1, 60)) for _ in range(4)]
    return [
        {
            item if rng.random() < 0.9 else rng.randrange(400)
            for item in rng.choice(bases)
        }
        for _ in range(rng.randrange(2, 200))
    ]


def flatten_sets(sets: list[set]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([item for items in sets for item in items], np.uint64), np.array(
        [*map(len, sets)]
    )


@pytest.fixture(scope="module")
def crowded() -> dict:
    """Build a skewed corpus.

    It contains a large cluster of near duplicates of varying similarity, a chain of successive
    edits, many documents that share a passage, and unrelated documents.
    """
    rng = Random(0)
    base_text = prose(rng, 90)
    passage = prose(rng, 60)
    chain = [prose(rng, 50)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(200)]
    texts += [f"{passage} {prose(rng, rng.randrange(6, 30))}" for _ in range(120)]
    texts += chain + [prose(rng, rng.randrange(1, 40)) for _ in range(100)]
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.mark.parametrize("seed", range(12))
def test_search_returns_exactly_the_sets_meeting_min_overlap(seed):
    sets = make_overlapping_sets(seed)
    index = InvertedIndex(*flatten_sets(sets))
    for query, items in enumerate(sets):
        min_overlap = np.random.default_rng(query).integers(
            len(items) // 2 + 1, len(items) + 1, len(sets)
        )
        batches = index.search(query, min_overlap, np.arange(len(sets)) != query)

        expected = np.flatnonzero([len(items & other) for other in sets] >= min_overlap)
        assert [doc for batch in batches for doc in batch] == expected[
            expected != query
        ].tolist()


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("percent", [50, 75, 100])
def test_skipping_connected_pairs_preserves_components(seed, percent):
    sets = dict(enumerate(make_overlapping_sets(seed)))

    roots = cluster_similar_sets(
        *flatten_sets(list(sets.values())), percent, n_targets=0
    )
    assert dict(enumerate(roots)) == reference_connected_components(
        sets, brute_force_similar_pairs(sets, percent)
    )


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")

    assert_tables_equal(
        queries.near_duplicate_groups(spark, data_dir),
        run_sql(data_dir, queries_sql.NEAR_DUPLICATE_GROUPS),
    )


def test_skewed_corpus_matches_brute_force(spark, crowded):
    assert_rows_equal(
        find_jaccard_components(documents(spark, crowded)), brute_force_dedup(crowded)
    )


def test_splitting_buckets_preserves_components_and_bounds_tile_size(
    spark, crowded, monkeypatch
):
    original_search = jaccard_join._search
    max_tile_sizes = []

    def search_spy(tiles, *args):
        tile_sizes = tiles.groupBy("bucket", "queries", "targets").count()
        max_tile_sizes.append(tile_sizes.toPandas()["count"].max())
        return original_search(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    result = find_jaccard_components(
        documents(spark, crowded), JoinSettings(block_load=3_000)
    )

    assert_rows_equal(result, brute_force_dedup(crowded))
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 70


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g",
        "A B C D E F G h",
        "s t u v w x",
        "s t u v w x y",
        "É",
        "é",
    ]

    assert_rows_equal(
        find_jaccard_components(documents(spark, texts)),
        [(0, 3, 0), (1, 4, 0), (2, 2, 2), (3, 3, 3), (4, 1, 4), (5, 1, 5)],
    )


def test_handles_edge_case_rows(spark):
    assert_rows_equal(
        find_jaccard_components(make_edge_case_documents(spark)),
        brute_force_dedup(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_duplicates(spark, texts):
    assert_rows_equal(
        find_jaccard_components(documents(spark, texts)),
        brute_force_dedup(dict(enumerate(texts))),
    )
