"""Tests for the secret scan. All credentials are randomly generated test data; none is real."""

import string
from hashlib import sha256
from random import Random

import pytest

from reelrank.llm.secret_scan import (
    ScanSettings,
    dictionary_coverage,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from reelrank.operators.joins import union_all
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows_equal, make_df, physical_plan

ALPHABET = string.ascii_letters + string.digits
FAKE_SECRET = "x7Qp2LmZ9vTb4KsW1dYh"


def make_labeled_candidates(spark, seed: int):
    """Build documents with one candidate each, labeled by whether it is a secret.

    Each kind of candidate needs a different feature to be classified correctly.
    """
    rng, rows = Random(seed), []
    for doc_id in range(600):
        random_value = "".join(rng.choices(ALPHABET, k=rng.randint(18, 40)))
        snippet, path, is_secret = rng.choice(
            [
                (f"api_key = '{random_value}'", "app/.env", True),
                (f"password={random_value}", "app/main.py", True),
                (f"checksum = '{random_value}'", "app/.env", False),
                (f"password={random_value}", "tests/fixtures.py", False),
                (f"password={prose(rng, 6).replace(' ', '')}", "app/main.py", False),
            ]
        )
        rows.append(
            (doc_id, f"{prose(rng, 9)} {snippet} {prose(rng, 9)}", path, is_secret)
        )
    return make_df(spark, f"{DOCUMENTS_SCHEMA}, truth boolean", rows)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = make_labeled_candidates(spark, seed=0)
    return find_candidates(docs).join(
        docs.selectExpr("doc_id", "truth AS is_secret"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_secret_model(labelled, ScanSettings(trees=20, max_findings=500))


def test_classifies_held_out_candidates_without_python_udfs(spark, model):
    docs = make_labeled_candidates(spark, seed=1)
    report = scan_secrets(docs, model)

    assert report.join(docs, "doc_id").filter("is_secret = truth").count() >= 0.98 * 600
    assert not [name for name in ("Python", "Arrow") if name in physical_plan(report)]


def test_candidate_offsets_are_relative_to_full_text(spark):
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{FAKE_SECRET}\n{FAKE_SECRET}==\n-----END RSA PRIVATE KEY-----"
    text = f"{FAKE_SECRET} \U0001f3ac\x00 pwd: 'p@ss.w0rd!' short=abc http://a.b/c\n"
    text += f"{key} {LONG_TEXT} a{FAKE_SECRET}"
    expected = [FAKE_SECRET, "p@ss.w0rd!", key, f"a{FAKE_SECRET}"]

    actual = find_candidates(documents(spark, [text])).select("start", "candidate")
    assert_rows_equal(
        actual, [(text.index(candidate), candidate) for candidate in expected]
    )


def test_dictionary_coverage_counts_each_matched_character_once(spark):
    cases = {
        "": 0.0,
        "xyz": 0.0,
        "Pass_words": 0.8,
        "passwordy": 8 / 9,
        "keyes": 1.0,
        "9key": 0.75,
    }
    texts = make_df(spark, "text string", [(text,) for text in cases])
    dictionary = ("key", "pass", "password", "word", "yes")

    assert_rows_equal(
        texts.select("text", dictionary_coverage("text", dictionary)), cases.items()
    )


def test_handles_edge_case_rows(spark, model):
    candidate_rows = [
        (7, f"password={FAKE_SECRET}", None),
        (8, "A" * 100_000, None),
    ] * 2
    docs = union_all(
        [
            make_edge_case_documents(spark),
            make_df(spark, DOCUMENTS_SCHEMA, candidate_rows),
        ],
        fill_missing=True,
    )
    secret, non_secret = scan_secrets(docs, model).sort("doc_id").collect()

    assert secret[:4] == (7, 9, 20, sha256(FAKE_SECRET.encode()).hexdigest())
    assert (
        secret.is_secret and not non_secret.is_secret and non_secret.length == 100_000
    )
    assert scan_secrets(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("kept", ["is_secret", "false"])
def test_flags_all_candidates_when_training_data_lacks_a_class(spark, labelled, kept):
    report = scan_secrets(
        documents(spark, ["a" * 20]), fit_secret_model(labelled.filter(kept))
    )

    assert_rows_equal(report.select("score", "is_secret"), [(1.0, True)])
