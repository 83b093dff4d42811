"""Tests for encoding uncached words against the tokenizer's output on full texts."""

import json
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm import queries, tokens


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_file())


def assert_ids_match_tokenizer(
    encoder: tokens.CachingEncoder, tokenizer: Tokenizer, texts: list[str]
):
    ids, lengths = encoder.encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_plain_words_bypass_per_word_splitting_and_alignment(tokenizer, monkeypatch):
    rng = Random(0)
    encoder = tokens.CachingEncoder(tokenizer.to_str())
    requested_parts = set()
    # These words are synthetic test data.
    words = [
        "".join(rng.choices("theanTéßíжλ字한", k=1 + i % 11)) for i in range(6_000)
    ]
    original_ask = encoder._ask

    def ask_spy(parts):
        requested_parts.update(parts.to_pylist())
        return original_ask(parts)

    monkeypatch.setattr(encoder, "_ask", ask_spy)
    texts = [" ".join(words) + " end", "", "\n".join(words) + " end"]
    assert_ids_match_tokenizer(encoder, tokenizer, texts)
    assert requested_parts == {b"\n"}


def test_pre_tokenizer_does_not_split_between_letters(tokenizer):
    letters = re.findall(f"[{tokens.LETTERS}]", "".join(map(chr, range(0xD800))))

    assert len(tokenizer.pre_tokenizer.pre_tokenize_str(" " + "".join(letters))) == 1


@pytest.mark.parametrize(
    "oddity", ["merged gap", "word as token", "whole words", "suffix"]
)
def test_ids_match_tokenizer_when_vocabulary_is_unsafe_for_word_batching(
    tokenizer, oddity
):
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    if oddity == "merged gap":
        model["vocab"]["x\xff"] = 60_000
        model["merges"].insert(0, ["x", "\xff"])
    elif oddity == "word as token":
        config["added_tokens"][0]["content"] = "zq"
    elif oddity == "whole words":
        model["vocab"]["azqx"], model["ignore_merges"] = 60_000, True
    else:
        model["end_of_word_suffix"] = "e"

    config_json = json.dumps(config)
    assert_ids_match_tokenizer(
        tokens.CachingEncoder(config_json),
        Tokenizer.from_str(config_json),
        ["azqx box and fox"],
    )
