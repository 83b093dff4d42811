"""Tests for the corpus pipeline stages on a corpus with known toxic and duplicate documents."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from reelrank.llm.queries import read_table
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import source_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    insulting,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_tables_equal, make_df

CLEAN, TOXIC = range(100, 250), range(250, 290)
EXACT_COPIES = range(300, 320)
NEAR_COPIES = range(320, 340)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(0)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {doc_id: prose(rng, 120) for doc_id in CLEAN}
    texts |= {doc_id: insulting(rng, 120) for doc_id in TOXIC}
    texts |= {
        doc_id: texts[doc_id - 200].replace(" ", "", 30) for doc_id in EXACT_COPIES
    }
    texts |= {
        doc_id: replace_random_words(rng, texts[doc_id - 200], 2)
        for doc_id in NEAR_COPIES
    }
    synthetic_docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, f"site {doc_id % 4}") for doc_id, text in texts.items()],
    )
    docs = make_edge_case_documents(spark).unionByName(
        synthetic_docs, allowMissingColumns=True
    )
    docs.write.parquet(source_path(path, "documents"))
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        source_path(path, "labels")
    )
    return path


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    *document_dfs, packed = results
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in document_dfs
    )

    assert all(df.dtypes == docs.dtypes for df in document_dfs)
    assert raw.keys() - non_toxic == {None, *TOXIC}
    assert non_toxic.keys() - exact_deduped == {-(2**63), -1, 2**32 + 1, *EXACT_COPIES}
    assert exact_deduped.keys() - near_deduped == {2, 6, *NEAR_COPIES}
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in packed.filter("piece = 0").collect()) == mixed
    assert_tables_equal(corpus_pipeline.run(spark, folder), packed)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id bigint, toxic int",
    }.items():
        make_df(spark, schema, []).write.parquet(source_path(str(tmp_path), name))

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
