"""Tests for exact deduplication against an in-memory reference implementation."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import queries, queries_sql
from reelrank.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    run_sql,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    sample_data_dir,
)


def reference_exact_dedup(texts: dict) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, keep_id in [min(group)]
        for _, doc_id in group
    ]


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    expected = run_sql(data_dir, queries_sql.EXACT_DUPLICATE_GROUPS)

    assert_tables_equal(queries.exact_duplicate_groups(spark, data_dir), expected)


@pytest.mark.parametrize("ranges", [1, 2, 13])
def test_groups_are_independent_of_range_partition_boundaries(spark, ranges):
    rng = Random(0)
    header = "a header that is longer than any splitter "
    bodies = [header + prose(rng, 2) for _ in range(60)] + [
        prose(rng, 1) for _ in range(60)
    ]
    texts = {
        doc_id: rng.choice(bodies if doc_id % 3 else bodies[:1]).replace(" ", separator)
        for doc_id, separator in enumerate(rng.choices(["", " ", "\r\n", "\t"], k=600))
    }

    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), ranges),
        reference_exact_dedup(texts),
    )


def test_hot_key_is_sorted_across_multiple_tasks(spark):
    text = F.when(F.col("id") % 3 == 0, "flood").otherwise(F.col("id").cast("string"))
    result_df = find_exact_duplicates(
        spark.range(9_000).select("id", text).toDF("doc_id", "text"), 12
    )

    sorted_runs_df = spark.read.parquet(*result_df.inputFiles())
    assert (
        sorted_runs_df.groupBy(F.input_file_name())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_500
    )
    assert result_df.filter("keep_id = 0 AND group_size = 3000").count() == 3_000


def test_handles_edge_case_rows(spark):
    assert_rows_equal(
        find_exact_duplicates(make_edge_case_documents(spark)),
        reference_exact_dedup(EDGE_CASE_TEXTS),
    )


def test_keeps_max_text_for_duplicate_id(spark):
    docs = make_df(
        spark, "doc_id int, text string", [(1, "a"), (1, "b"), (1, None), (2, "b")]
    )

    assert_rows_equal(
        find_exact_duplicates(docs), reference_exact_dedup({1: "b", 2: "b"})
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
