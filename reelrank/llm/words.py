"""Words and shingles of many texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from reelrank.functions.arrays import flatten, parent_indices, concat_ranges, find_runs

CHUNK_BYTES = 3 << 20
# The odd multiplier of Fibonacci hashing: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of some texts, in order, as numbers into the list of the distinct ones."""

    distinct: pa.StringArray
    codes: np.ndarray
    per_text: np.ndarray


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """About ``size`` bytes of whole texts at a time, which bounds the arrays made from them.

    A worker outlives its task, so at the end it hands back the memory that Arrow keeps in reserve.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, length in zip(*find_runs(ends // size)):
            yield batch.slice(start, length)
    pa.default_memory_pool().release_unused()


def map_chunks(
    texts: DataFrame,
    work: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each of the ``chunks`` of the texts into the columns that ``work`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(work(chunk)) for chunk in iter_chunks(batches, size))

    return texts.mapInArrow(run, schema)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the offsets that part them. Nothing may be null."""
    _, offsets, data = texts.buffers()
    wide = texts.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(
        offsets, np.int64 if wide else np.int32, texts.offset + len(texts) + 1
    )
    first, last = bounds[texts.offset], bounds[-1]
    return (
        np.frombuffer(data or b"", np.uint8)[first:last],
        bounds[texts.offset :] - first,
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``raw_bytes``, as strings or binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look each byte up in a table of 256 bytes or booleans."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def byte_mask(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of the members."""
    return np.isin(np.arange(256), list(members))


def split_words(texts: pa.Array) -> Words:
    """Split at runs of ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(parts.flatten())
    codes, lengths = flatten(pa.ListArray.from_arrays(parts.offsets, encoded.indices))
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    blanks = np.searchsorted(np.cumsum(lengths), np.flatnonzero(~is_word), "right")
    per_text = lengths - np.bincount(blanks, minlength=len(texts))
    return Words(encoded.dictionary.cast(pa.string()), codes[is_word], per_text)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers."""
    mixed = values.view(np.uint64) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's distinct runs of ``width`` words, sorted, and their number.

    A text with fewer words has them all as one shingle, and a text without words has none.
    """
    spelled = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, spelled), np.uint64, len(spelled))
    room = np.maximum(words.per_text, width)
    starts = np.cumsum(room) - room
    padded = np.zeros(room.sum() + width, np.uint64)
    padded[concat_ranges(starts, words.per_text)] = hashes[words.codes]

    windows = padded[:-width]
    for shift in range(1, width):
        windows = mix64(windows) + padded[shift : shift - width]
    counts = np.where(words.per_text > 0, room - width + 1, 0)
    shingles = windows[concat_ranges(starts, counts)]

    firsts = np.cumsum(counts) - counts
    for first, count in zip(firsts.tolist(), counts.tolist()):
        shingles[first : first + count].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[firsts[counts > 0]] = True
    repeats = np.bincount(parent_indices(counts)[~is_new], minlength=len(counts))
    return shingles[is_new], counts - repeats
