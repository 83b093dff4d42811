"""Static interleaved range asymmetric numeral system (rANS) codec (Duda, 2013; Giesen, 2014).

The id at index i is assigned to lane i modulo the number of lanes. All lanes advance in a single
vectorised operation and share one stream of 32-bit words. Periodic checkpoints record the lane
states, the stream offset and a checksum, so each span of ids can be decoded independently.
"""

from __future__ import annotations

import math
import zlib
from functools import cached_property
from typing import NamedTuple

import numpy as np

PRECISION = 22
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 2048
SPAN_STEPS = 512
WORD, STATE = np.dtype("<u4"), np.dtype("<i8")


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or its decoded ids fail checksum verification."""


class Checkpoint(NamedTuple):
    """Decoder state and checksum needed to decode and verify the next ``n_ids`` ids of a block."""

    n_ids: int
    first_word: int
    states: bytes
    crc32: int


class FrequencyTable:
    """Observed ids and their integer frequencies, normalised to sum to 2 ** PRECISION."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.ids = ids.astype(WORD)
        self.frequency = np.zeros(int(ids.max()) + 1, np.int64)
        self.frequency[ids] = frequencies
        self.first_slot = np.cumsum(self.frequency) - self.frequency

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot per observed id, and allocate the rest in proportion to the counts."""
        ids = np.flatnonzero(counts)
        cum_counts = np.cumsum(counts[ids])
        cum_extra_slots = np.round(
            cum_counts / cum_counts[-1] * ((1 << PRECISION) - len(ids))
        ).astype(np.int64)
        return cls(ids, 1 + np.diff(cum_extra_slots, prepend=0))

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        id_deltas, frequencies = np.frombuffer(zlib.decompress(data), WORD).reshape(
            2, -1
        )
        return cls(np.cumsum(id_deltas), frequencies)

    def to_bytes(self) -> bytes:
        rows = [np.diff(self.ids, prepend=0), self.frequency[self.ids]]
        return zlib.compress(np.array(rows, WORD).tobytes())

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        downcast_ids = self.ids.astype(np.min_scalar_type(self.ids.max()))
        return np.repeat(downcast_ids, self.frequency[self.ids])


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, list[Checkpoint]]:
    """Encode one block and return its stream and checkpoints.

    Ids are encoded in reverse so that they decode in their original order.
    """
    n_lanes = min(MAX_LANES, math.ceil(len(ids) / SPAN_STEPS))
    states = np.full(n_lanes, STATE_LOWER_BOUND, STATE)
    emitted_words, raw_checkpoints, n_words = [], [], 0
    for span_start in reversed(range(0, len(ids), n_lanes * SPAN_STEPS)):
        span = ids[span_start : span_start + n_lanes * SPAN_STEPS]
        for start in reversed(range(0, len(span), n_lanes)):
            symbols = span[start : start + n_lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = table.frequency[symbols]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            emitted_words.append(state[renorm_lanes].astype(WORD))
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION) + remainder + table.first_slot[symbols]
        raw_checkpoints.append(
            Checkpoint(len(span), n_words, states.tobytes(), zlib.crc32(span))
        )
    checkpoints = [
        cp._replace(first_word=n_words - cp.first_word) for cp in raw_checkpoints[::-1]
    ]
    return np.concatenate(emitted_words[::-1]).tobytes(), checkpoints


def decode(stream: bytes, checkpoint: Checkpoint, table: FrequencyTable) -> np.ndarray:
    """Decode and verify a block's ids from ``checkpoint`` up to the next checkpoint."""
    words = np.frombuffer(stream, WORD, len(stream) // 4)
    offset = checkpoint.first_word
    states = np.frombuffer(checkpoint.states, STATE).copy()
    ids = np.empty(checkpoint.n_ids, WORD)
    for start in range(0, len(ids), len(states)):
        state = states[: len(ids) - start]
        slot = state & ((1 << PRECISION) - 1)
        ids[start : start + len(state)] = symbols = table.id_of_slot[slot].astype(
            np.intp
        )
        state[:] = (
            table.frequency[symbols] * (state >> PRECISION)
            + slot
            - table.first_slot[symbols]
        )
        renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        if offset + len(renorm_lanes) > len(words):
            raise CorruptBlockError("The stream ends too early.")
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
        )
        offset += len(renorm_lanes)
    if zlib.crc32(ids) != checkpoint.crc32:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids
