"""Tests for source mixing against a reference that allocates one block at a time."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import mixing, queries
from reelrank.llm.mixing import MixSettings, mix_sources, select_mixed_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    physical_plan,
    collect_sorted_rows,
    sample_data_dir,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_capped_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate 150% of the total size by weight, iteratively capping each source at twice its size."""
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in weights.keys() - capped)
        shares = {
            name: remaining * weights[name] / uncapped_weight
            for name in weights.keys() - capped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_query_meets_targets_without_python_udfs(spark):
    data_dir = sample_data_dir("sf0.01")
    mix = queries.source_mix(spark, data_dir)
    pdf = mix.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).toPandas()
    sizes = pdf.groupby("source")["size"].sum().to_dict()
    targets = reference_capped_allocation(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    )

    assert pdf["size"].tolist() == [len(split_words(text)) for text in pdf.text]
    assert len(pdf) == 1_000 and (pdf.source_size == pdf.source.map(sizes)).all()
    assert pdf.target.to_numpy() == pytest.approx(pdf.source.map(targets))
    assert pdf.groupby("source").taken.sum().to_dict() == pytest.approx(targets, abs=64)
    assert pdf.taken.between(0, 2 * pdf["size"]).all()
    assert "Python" not in physical_plan(mix)


def test_quotas_match_sainte_lague_apportionment(spark):
    weights = {"a": 7.0, "b": 2.0, "c": 2.0, "d": 0.3, "e": 4.7}
    sizes = make_df(
        spark,
        SIZES_SCHEMA,
        [(doc_id, name, 1_600) for doc_id, name in enumerate(weights)],
    )
    settings = MixSettings(budget=1, max_epochs=3, block_words=50, shards=7)
    mix = mix_sources(sizes, make_df(spark, WEIGHTS_SCHEMA, weights.items()), settings)

    block_counts, quotas = Counter(), Counter()
    for shard in range(7):
        while block_counts.total() < 160 * (shard + 1) // 7:
            next_source = max(
                weights, key=lambda name: weights[name] / (2 * block_counts[name] + 1)
            )
            block_counts[next_source] += 1
            quotas[next_source, shard] += 1
    assert_rows_equal(
        mix.quotas.where("blocks > 0"), [(*key, count) for key, count in quotas.items()]
    )
    word_totals = mix.spans.groupBy("source", "shard").sum("words")
    assert_rows_equal(
        word_totals, [(*key, 50 * count) for key, count in quotas.items()]
    )


def test_sampling_exhausts_source_before_repeating_and_is_deterministic_per_seed(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "STRETCH_WORDS", 100)
    rng = Random(0)
    rows = [
        (doc_id, ["hot", "hot", None][doc_id % 3], rng.randrange(250))
        for doc_id in range(300)
    ]
    sizes = make_df(spark, SIZES_SCHEMA, rows)
    weights = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.0)])
    mix = mix_sources(sizes, weights, MixSettings(budget=1))

    spans = collect_sorted_rows(mix.spans.select("doc_id", "start", "words"))
    word_counts = Counter(
        (doc_id, start + i) for doc_id, start, words in spans for i in range(words)
    )
    source_epochs = {
        (name, word_counts.pop((doc_id, i), 0))
        for doc_id, name, size in rows
        for i in range(size)
    }
    assert not word_counts and source_epochs == {
        ("hot", 0),
        ("hot", 1),
        (None, 1),
        (None, 2),
    }

    repartitioned = mix_sources(sizes.repartition(5), weights, MixSettings(budget=1))
    reseeded = mix_sources(sizes, weights, MixSettings(budget=1, seed=7))
    assert (
        collect_sorted_rows(repartitioned.documents)
        == collect_sorted_rows(mix.documents)
        != collect_sorted_rows(reseeded.documents)
    )


def test_skips_unweighted_and_empty_sources_and_caps_the_rest(spark):
    sizes = make_df(
        spark,
        SIZES_SCHEMA,
        [(1, "a", 640), (2, "blank", 0), (3, "zero", 900), (4, "new", 9)],
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("blank", 9.0), ("zero", 0.0), ("gone", 1.0)],
    )

    assert_rows_equal(
        mix_sources(sizes, weights).documents.select("doc_id", "target", "taken"),
        [(1, 1_280.0, 1_280), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)],
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = queries.build_weighted_mix(docs)
    mixed = select_mixed_documents(docs, mix)

    sizes = [
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert_rows_equal(
        mix.documents.where("taken BETWEEN 0 AND 2 * size").select("doc_id", "size"),
        sizes,
    )
    assert mixed.dtypes == docs.dtypes
    expected_counts = mix.documents.selectExpr(
        "doc_id", "bigint(round(try_divide(taken, size))) AS count"
    )
    assert_tables_equal(
        mixed.groupBy("doc_id").count(), expected_counts.where(F.col("count") > 0)
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_input_without_words_returns_empty_mix(spark, texts):
    mix = queries.build_weighted_mix(documents(spark, texts))

    assert_rows_equal(mix.documents, [(0, 0, 0, 0.0, 0)] * len(texts))
