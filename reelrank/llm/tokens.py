"""Tokenisation of full texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from reelrank.functions.arrays import to_blobs
from reelrank.llm.rows import WHITESPACE, select_texts
from reelrank.llm.words import (
    byte_mask,
    from_byte_buffer,
    map_chunks,
    to_byte_buffer,
    translate,
)

# Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_PARTS = 1_200_000
PARTS_PER_CALL = 2_000
WORDS_PER_RUN = 50

IS_WHITESPACE = byte_mask(WHITESPACE.encode())
IS_LETTER = byte_mask(string.ascii_letters.encode())
# UTF-8 whitespace starts with a control byte, a space, or one of these four lead bytes.
IS_NON_SPACE_LEAD_BYTE = ~byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
# Latin, Greek, Cyrillic, Hebrew, Arabic and East Asian letters, stable across Unicode versions.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ʯḀ-ỹΑ-ΡΣ-ώЀ-ҁ" "א-תء-غف-يぁ-ゖァ-ヺ一-龥가-힣"
PLAIN_WORD = f"^ ?[{LETTERS}]+$"

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points from 256.
IS_UNPRINTABLE = byte_mask(bytes([*range(33), *range(127, 161), 173]))
BYTE_TO_UNICODE = np.where(
    IS_UNPRINTABLE, 255 + IS_UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")
# The vocabulary symbol for a byte that never occurs in valid UTF-8.
SEPARATOR = "\xff"


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its text, followed by ``end_id``.

    No other special tokens are added, and nothing is truncated. A null or empty text yields only
    ``end_id``. Rows with a null ``doc_id`` are dropped, duplicates are kept, extra columns are
    ignored, and empty input returns no rows. The tokenizer file is only needed on the driver.
    """
    encode_chunk = make_chunk_encoder(docs.sparkSession, tokenizer_file, end_id)
    return map_chunks(select_texts(docs), encode_chunk, "doc_id bigint, ids binary")


def make_chunk_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[pa.RecordBatch], dict]:
    """Build the per-chunk encoder used by ``tokenize``, for tasks that process the ids further."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        ids, lengths = broadcast_state.value["encoder"].encode(chunk["text"])
        terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
        return {"doc_id": chunk["doc_id"], "ids": to_blobs(terminated_ids, lengths + 1)}

    return encode_chunk


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches the encoding of repeated words.

    Byte-level BPE never merges across the boundaries of its pre-tokenizer regex. Texts are split
    where that regex is guaranteed to split, and the ids of each part are cached. Other tokenizers
    fall back to encoding whole texts.

    The regex never splits a plain (letters-only) word, so uncached ones go directly to the BPE
    model, concatenated into runs with a separator that no merge can cross.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts = self._ids = pa.array([], pa.binary())

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_chars = set("".join(token.content for token in added_tokens))
        self._ends_word = byte_mask(
            "".join(set(string.punctuation) - reserved_chars).encode()
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        config = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        required_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._can_cut = (
            required_config.items() <= config.items()
            and self._tokenizer.normalizer is None
            and reserved_chars.isdisjoint(WHITESPACE)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        starts_added_token = byte_mask(
            bytes(token.content.encode()[0] for token in added_tokens)
        )
        self._starts_word = IS_NON_SPACE_LEAD_BYTE & ~starts_added_token

        model = self._tokenizer.model
        self._merger = Tokenizer(model)
        self._can_join = (
            isinstance(model, BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not model.ignore_merges
            and not any(token.content.isalpha() for token in added_tokens)
            and [token for token in self._merger.get_vocab() if SEPARATOR in token]
            == [SEPARATOR]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._can_cut:
            ids_per_text = [self._encoding(text).ids for text in texts.to_pylist()]
            return np.concatenate(ids_per_text).astype(TOKEN_ID_DTYPE), np.array(
                [len(ids) for ids in ids_per_text]
            )

        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            translate(data, IS_WHITESPACE)[:-1] & translate(data, self._starts_word)[1:]
        )
        # Only a space attaches to the following word; split after any other whitespace.
        is_boundary[1:] |= is_boundary[:-1] & (data != ord(" "))
        is_boundary[1:-1] |= (
            translate(data, IS_LETTER)[:-1] & translate(data, self._ends_word)[1:]
        )
        # The lookahead from a text's last byte reads the next text, so it must not cause a split.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        parts = pc.dictionary_encode(from_byte_buffer(data, boundaries, pa.binary()))
        ids, id_offsets = to_byte_buffer(
            self._recall(parts.dictionary).take(parts.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)])
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, parts: pa.BinaryArray) -> pa.BinaryArray:
        """Look up the token ids of each distinct part, encoding and caching any misses.

        A full cache evicts its newer half, since older entries tend to be more frequent.
        """
        if len(self._parts) > MAX_CACHED_PARTS:
            half = MAX_CACHED_PARTS // 2
            self._parts, self._ids = self._parts[:half], self._ids[:half]
        part_indices = pc.index_in(self._parts, parts)
        cache_indices = np.full(len(parts), -1)
        cache_indices[part_indices.drop_null()] = pc.indices_nonzero(
            part_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            parts.take(misses).view(pa.string()), PLAIN_WORD
        )
        can_concat = np.asarray(is_plain) & self._can_join
        cached_parts = [self._parts]
        cached_ids = [self._ids]
        for encode_fn, indices in (
            (self._ask_model, misses[can_concat]),
            (self._ask, misses[~can_concat]),
        ):
            cache_indices[indices] = sum(map(len, cached_parts)) + np.arange(
                len(indices)
            )
            for start in range(0, len(indices), PARTS_PER_CALL):
                cached_parts.append(parts.take(indices[start : start + PARTS_PER_CALL]))
                cached_ids.append(encode_fn(cached_parts[-1]))
        self._parts, self._ids = pa.concat_arrays(cached_parts), pa.concat_arrays(
            cached_ids
        )
        return self._ids.take(cache_indices)

    def _ask_model(self, words: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = to_byte_buffer(words)
        symbols = (
            np.insert(BYTE_TO_UNICODE[data], offsets[1:], ord(SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:WORDS_PER_RUN].tolist()
        runs = [symbols[start:end] for start, end in pairwise([*starts, len(symbols)])]
        [encoding] = self._merger.encode_batch_fast([runs], is_pretokenized=True)
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        is_separator = ids == self._merger.token_to_id(SEPARATOR)
        return to_blobs(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _ask(self, parts: pa.BinaryArray) -> pa.BinaryArray:
        encoding = self._encoding(
            [part.decode(errors="replace") for part in parts.to_pylist()]
        )
        lengths = np.bincount(encoding.word_ids, minlength=len(parts))
        return to_blobs(np.array(encoding.ids, TOKEN_ID_DTYPE), lengths)

    def _encoding(self, text: str | list[str]):
        is_pretokenized = isinstance(text, list)
        return self._tokenizer.encode(
            text, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
