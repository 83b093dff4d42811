"""Estimation and scoring for two byte-level Kneser-Ney models with shared lower orders.

Words are predicted byte by byte, so inflections and misspellings of a known word retain most of
its weight. An n-gram is a byte together with its history, the preceding bytes in the word. Each
class has its own counts for some n-grams. Both back off to a shared trigram model, estimated from
continuation counts: the number of distinct n-grams that end in each trigram.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import concat_ranges
from reelrank.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    byte_mask,
    from_byte_buffer,
    to_byte_buffer,
    split_words,
    translate,
)

WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
NON_WORD_TO_SPACE = np.where(byte_mask(WORD_BYTES), np.arange(256), ord(" ")).astype(
    np.uint8
)
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN\p{So}]"


class ByteNgrams(NamedTuple):
    """History hash and trailing trigram for each byte and end-of-word marker in a word array."""

    history: np.ndarray
    trigram: np.ndarray
    per_word: np.ndarray


class BackoffTables(NamedTuple):
    """Log-probabilities in backoff form. Class-specific tables have one column per class."""

    shared_row: np.ndarray
    shared: np.ndarray
    histories: np.ndarray
    backoff: np.ndarray
    expressions: np.ndarray
    own: np.ndarray


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters, digits and pictographs."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_PUNCTUATION, " ")
    )
    return split_words(
        from_byte_buffer(translate(data, NON_WORD_TO_SPACE), offsets, pa.string())
    )


def extract_ngrams(words: pa.StringArray, order: int) -> ByteNgrams:
    """Extract n-grams of up to ``order`` bytes from each word, left-padded with zeros."""
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(words, "", " "))
    ngrams_per_word = np.diff(offsets)
    position = np.minimum(
        concat_ranges(np.zeros_like(ngrams_per_word), ngrams_per_word), 255
    ).astype(np.uint8)
    history = np.zeros(len(data), np.uint64)
    trigram = data.astype(np.int32)
    for lag in range(1, max(order, 3)):
        lagged_bytes = np.roll(data, lag) * (position >= lag)
        history += lagged_bytes
        history *= GOLDEN_RATIO_64
        if lag < 3:
            trigram |= lagged_bytes.astype(np.int32) << 8 * lag
    return ByteNgrams(history.view(np.int64), trigram, ngrams_per_word)


def ngram_keys(history: np.ndarray, trigram: np.ndarray) -> np.ndarray:
    return history + (trigram & 255)


def build_shared_model(
    trigrams: np.ndarray, continuation_counts: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index for each two-byte context and the next-byte probability table."""

    def smooth(counts: np.ndarray, lower_order_probs: np.ndarray) -> np.ndarray:
        totals = counts.sum(-1, keepdims=True)
        distinct_counts = (counts > 0).sum(-1, keepdims=True)
        return _interpolate(
            counts, totals, distinct_counts, lower_order_probs, discount
        )

    contexts, context_idx = np.unique(trigrams >> 8, return_inverse=True)
    trigram_counts = np.zeros((len(contexts), 256))
    trigram_counts[context_idx, trigrams & 255] = continuation_counts
    bigram_counts = np.bincount(trigrams & 0xFFFF, minlength=1 << 16).reshape(256, 256)
    bigram_probs = smooth(
        bigram_counts, smooth((bigram_counts > 0).sum(axis=0), np.full(256, 1 / 256))
    )

    shared_row = np.arange(1 << 16) & 255
    shared_row[contexts] = 256 + np.arange(len(contexts))
    return shared_row, np.vstack(
        [bigram_probs, smooth(trigram_counts, bigram_probs[contexts & 255])]
    )


def build_class_tables(
    shared_model: tuple[np.ndarray, np.ndarray],
    history: np.ndarray,
    trigram: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    distinct_counts: np.ndarray,
    discount: float,
) -> BackoffTables:
    """Compute per-class probabilities for the given n-grams and backoff weights for their histories.

    ``totals`` is the number of times a history occurred in each class, and ``distinct_counts`` is
    the number of distinct bytes that followed it.
    """
    shared_row, shared_probs = shared_model
    lower_order_probs = shared_probs[shared_row[trigram >> 8], trigram & 255][:, None]
    class_probs = _interpolate(
        counts, totals, distinct_counts, lower_order_probs, discount
    )

    histories, history_idx = np.unique(history, return_inverse=True)
    remaining_mass = np.ones((len(histories), 3))
    np.subtract.at(
        remaining_mass, history_idx, np.hstack([class_probs, lower_order_probs])
    )
    remaining_mass = np.log(np.maximum(remaining_mass, np.finfo(float).eps))

    keys = ngram_keys(history, trigram)
    order = np.argsort(keys)
    backoff = remaining_mass[:, :2] - remaining_mass[:, 2:]
    return BackoffTables(
        shared_row,
        np.log(shared_probs),
        histories,
        backoff,
        keys[order],
        np.log(class_probs[order]),
    )


def log_probabilities(
    tables: BackoffTables, history: np.ndarray, trigram: np.ndarray
) -> np.ndarray:
    """Return the per-class log-probability of each n-gram's last byte given its history."""
    shared_log_probs = tables.shared[tables.shared_row[trigram >> 8], trigram & 255]
    result = np.column_stack([shared_log_probs, shared_log_probs])
    history_hits, table_rows = _search_sorted(tables.histories, history)
    result[history_hits] += tables.backoff[table_rows]
    ngram_hits, table_rows = _search_sorted(
        tables.expressions, ngram_keys(history[history_hits], trigram[history_hits])
    )
    result[history_hits[ngram_hits]] = tables.own[table_rows]
    return result


def _interpolate(
    counts: np.ndarray,
    totals: np.ndarray,
    distinct_counts: np.ndarray,
    lower_order_probs: np.ndarray,
    discount: float,
) -> np.ndarray:
    mass = (
        np.maximum(counts - discount, 0)
        + discount * distinct_counts * lower_order_probs
    )
    return np.where(totals > 0, mass / np.maximum(totals, 1), lower_order_probs)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in the sorted array, and their positions in it."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    found = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return found, positions[found]
