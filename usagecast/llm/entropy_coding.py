"""Static range asymmetric numeral system over token ids, vectorised in NumPy.

A block holds `LANES` interleaved coders that share one frequency table and
one word stream. Every `CHECKPOINT` steps the states of all lanes and the
position in the stream are kept, so decoding can start there, and each block
ends with a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT = 512
_LOW = np.uint64(1 << 31)
_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"ANS1"


class FrequencyTable:
    """Scaled frequencies of the symbols that occur; shared by all blocks."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        """`symbols` ascending with positive counts; fewer than 2**SCALE_BITS of them."""
        total, size = int(counts.sum()), 1 << SCALE_BITS
        scaled = np.maximum(counts.astype(np.float64) * (size / max(total, 1)), 1).astype(np.int64)
        while (excess := int(scaled.sum()) - size) > 0:
            # Frequent symbols give up what rare ones were rounded up by.
            room = scaled - 1
            take = np.minimum(-(-room * excess // max(int(room.sum()), 1)), room)
            take[np.cumsum(take) > excess] = 0
            if not take.any():
                take[np.argmax(room)] = 1
            scaled -= take
        if len(scaled):
            scaled[np.argmax(scaled)] -= excess
        self.symbols = symbols.astype(np.uint32)
        self.frequency = scaled.astype(np.uint64)
        self.start = np.append(0, np.cumsum(scaled)[:-1]).astype(np.uint64)[:len(scaled)]
        self.slot = np.repeat(np.arange(len(scaled), dtype=np.int32), scaled)
        self.place = np.zeros(int(self.symbols.max(initial=0)) + 1, np.int32)
        self.place[self.symbols] = np.arange(len(scaled))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """One self-contained block; every id must occur in the table."""
    n = len(ids)
    steps = -(-n // LANES)
    index = np.zeros(steps * LANES, np.int64)
    index[:n] = table.place[ids]
    index = index.reshape(steps, LANES)
    state = np.full(LANES, _LOW)
    words, length, checkpoints = [], 0, []
    for step in range(steps - 1, -1, -1):
        frequency, start = table.frequency[index[step]], table.start[index[step]]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        if full.any():
            words.append(state[full][::-1].astype(np.uint32))
            length += len(words[-1])
            state = np.where(full, state >> np.uint64(32), state)
        quotient, rest = np.divmod(state, frequency)
        state = (quotient << np.uint64(SCALE_BITS)) + rest + start
        if step % CHECKPOINT == 0:
            checkpoints.append(struct.pack("<I", length) + state.astype("<u8").tobytes())
    stream = np.concatenate(words)[::-1] if words else np.empty(0, np.uint32)
    return b"".join([_HEADER.pack(_MAGIC, n, length, len(checkpoints), zlib.crc32(ids.astype("<u4").tobytes())),
                     *reversed(checkpoints), stream.astype("<u4").tobytes()])


def decode_block(block: bytes, table: FrequencyTable, first: int = 0, end: int | None = None) -> np.ndarray:
    """Ids first..end-1 of a block, starting from the checkpoint before `first`.

    A whole block is held against its checksum.
    """
    magic, n, length, marks, checksum = _HEADER.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a token block")
    end = n if end is None else min(end, n)
    if first >= end:
        return np.empty(0, np.uint32)
    mark = first // LANES // CHECKPOINT
    size = 4 + 8 * LANES
    at = _HEADER.size + mark * size
    position = length - struct.unpack_from("<I", block, at)[0]
    state = np.frombuffer(block, "<u8", LANES, at + 4).astype(np.uint64)
    stream = np.frombuffer(block, "<u4", length, _HEADER.size + marks * size)
    step, last = mark * CHECKPOINT, -(-end // LANES)
    out = np.empty((last - step, LANES), np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for row in out:
        place = state & mask
        index = table.slot[place]
        row[:] = table.symbols[index]
        state = table.frequency[index] * (state >> np.uint64(SCALE_BITS)) + place - table.start[index]
        low = np.flatnonzero(state < _LOW)
        if len(low):
            state[low] = (state[low] << np.uint64(32)) | stream[position:position + len(low)]
            position += len(low)
    ids = out.reshape(-1)[first - step * LANES:end - step * LANES]
    if first == 0 and end == n and zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("token block is damaged")
    return ids
