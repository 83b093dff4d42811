"""Exact round-trip tests for tokenization, the entropy coder and token files."""

import os
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelrank.llm import queries, rans
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents, prose
from tests.support import (
    assert_rows_equal,
    configured,
    collect_sorted_rows,
    sample_data_dir,
)

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u2028\u3000\u180e"
FRAGMENTS = [*WHITESPACE_CHARS, *".,!'|<9aSé字€", "'s", "'ll", "<|endoftext|>"]
TEXTS = strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer.to_str())


def expected_token_rows(tokenizer: Tokenizer, texts: list[tuple]) -> list[tuple]:
    """Return the expected token file rows for the given (doc_id, text) pairs."""
    doc_ids, sorted_texts = zip(*sorted((doc_id, text or "") for doc_id, text in texts))
    ids = [
        encoding.ids + [0]
        for encoding in tokenizer.encode_batch(sorted_texts, add_special_tokens=False)
    ]
    starts = accumulate(map(len, ids), initial=0)
    return list(
        zip(
            doc_ids,
            starts,
            map(len, ids),
            (np.array(token_ids, TOKEN_ID_DTYPE).tobytes() for token_ids in ids),
        )
    )


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(TEXTS, min_size=1))
@example(["\n\n", "."])
def test_cached_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts]).slice(1))

    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, lengths = CachingEncoder(word_tokenizer.to_str()).encode(
        pa.array(["", EDGE_CASE_TEXTS[3]])
    )

    assert (
        ids.tolist()
        == word_tokenizer.encode(EDGE_CASE_TEXTS[3], add_special_tokens=False).ids
    )
    assert lengths.tolist() == [0, len(ids)]


@pytest.mark.parametrize("size", [1, 511, 513, 70_001])
@pytest.mark.parametrize("symbols", [1, 2, 200_000])
def test_spans_decode_independently_and_compress_close_to_entropy(
    size, symbols, monkeypatch
):
    monkeypatch.setattr(rans, "MAX_LANES", 32)
    ids = (np.random.default_rng(0).zipf(1.3, size) % symbols).astype(TOKEN_ID_DTYPE)
    counts = np.bincount(ids)
    stream, checkpoints = rans.encode(ids, rans.FrequencyTable.from_counts(counts))

    table = rans.FrequencyTable.from_bytes(
        rans.FrequencyTable.from_counts(counts).to_bytes()
    )
    reversed_spans = [
        rans.decode(stream, checkpoint, table) for checkpoint in checkpoints[::-1]
    ]
    assert np.array_equal(np.concatenate(reversed_spans[::-1]), ids)
    assert len(checkpoints) == -(-size // (32 * rans.SPAN_STEPS))
    assert 8 * len(stream) <= -1.01 * np.log2(counts[ids] / size).sum()


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-40], lambda data: b"\x01\x02" + data[2:]]
)
def test_decode_rejects_corrupted_stream(damage):
    ids = np.random.default_rng(0).integers(0, 300, 5_000).astype(TOKEN_ID_DTYPE)
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    stream, [checkpoint] = rans.encode(ids, table)

    with pytest.raises(rans.CorruptBlockError):
        rans.decode(damage(stream), checkpoint, table)


def test_query_digests_match_tokenizer_output(spark, tokenizer):
    data_dir = sample_data_dir("sf0.001")
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_token_rows(tokenizer, texts)
    ]
    assert_rows_equal(queries.token_file_digests(spark, data_dir), expected)


def test_supports_range_reads_across_blocks_and_shards(spark, tokenizer, tmp_path):
    rng = Random(0)
    texts = {doc_id: prose(rng, 40) for doc_id in rng.sample(range(2_000), 300)}
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_files(
            documents(spark, texts),
            str(tmp_path),
            queries.resolve_tokenizer_file(),
            0,
            500,
        )
    expected = expected_token_rows(tokenizer, list(texts.items()))

    assert len(list(Path(tmp_path, "blocks").glob("*.parquet"))) > 1
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    subset = read_token_files(spark, str(tmp_path), between=(900, 1_100))
    assert_rows_equal(subset, [row for row in expected if 900 <= row[0] <= 1_100])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, texts), str(tmp_path), queries.resolve_tokenizer_file()
        )


def test_handles_edge_case_rows(spark, tokenizer, tmp_path):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path), queries.resolve_tokenizer_file()
    )

    expected = expected_token_rows(
        tokenizer, [*EDGE_CASE_TEXTS.items(), (1, EDGE_CASE_TEXTS[1])]
    )
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), queries.resolve_tokenizer_file()
    )

    assert read_token_files(spark, str(tmp_path)).isEmpty()
