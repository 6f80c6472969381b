"""Elias-Fano encoding of sorted sequences (Vigna, "Quasi-Succinct Indices", 2013).

For n values up to u, the low log2(u / n) bits of each are stored verbatim. The high bits of value i are encoded
as the number of zeros before the i-th set bit of a bit vector. This takes about 2 + log2(u / n) bits per value.
Reading a value requires a select query on the vector, supported by a 32-bit count of the set bits preceding
each 512-bit block.
"""

import struct
from typing import NamedTuple

import numpy as np

from playlog.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 64
# Header fields: value count, low bits per value and block count.
HEADER = struct.Struct("<IBI")

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
SET_BIT_POSITIONS = np.argsort(_BYTE_BITS == 0, axis=1, kind="stable")


class EliasFano(NamedTuple):
    """An encoded non-decreasing sequence of fewer than 2**32 unsigned 64-bit values."""

    size: int
    low_width: int
    low_bytes: np.ndarray
    high_blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing array of values."""
        values, size = values.astype("<u8"), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(size, 8), axis=1, bitorder="little"
        )
        low_bytes = np.packbits(bits[:, :low_width], bitorder="little")

        n_blocks = ((max_value >> low_width) + size) // (8 * BLOCK_BYTES) + 1
        high_bits = np.zeros(n_blocks * 8 * BLOCK_BYTES, bool)
        high_bits[(values >> low_width).astype(np.int64) + np.arange(size)] = True
        high_blocks = np.packbits(high_bits, bitorder="little").reshape(
            n_blocks, BLOCK_BYTES
        )
        ones_before = lengths_to_offsets(high_bits.reshape(n_blocks, -1).sum(axis=1))[
            :-1
        ].astype("<u4")
        return cls(size, low_width, low_bytes, high_blocks, ones_before)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes` without decoding the values."""
        size, low_width, n_blocks = HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=HEADER.size)
        ones_before, high, low = np.split(
            body, [4 * n_blocks, (4 + BLOCK_BYTES) * n_blocks]
        )
        return cls(
            size,
            low_width,
            low,
            high.reshape(n_blocks, BLOCK_BYTES),
            ones_before.view("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, cumulative set-bit counts, high-bit blocks and low bits, in that order."""
        header = HEADER.pack(self.size, self.low_width, len(self.high_blocks))
        return (
            header
            + self.ones_before.tobytes()
            + self.high_blocks.tobytes()
            + self.low_bytes.tobytes()
        )

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit for each index i, locating its block, then byte, then bit."""
        block_indices = (
            np.searchsorted(self.ones_before, indices.astype(np.uint32), "right") - 1
        )
        blocks = self.high_blocks[block_indices]
        rank_in_block = indices - self.ones_before[block_indices]
        popcounts = np.bitwise_count(blocks).astype(np.int16)
        is_before_target = np.cumsum(popcounts, axis=1) <= rank_in_block[:, None]
        byte_indices = is_before_target.sum(axis=1)
        bit_indices = SET_BIT_POSITIONS[
            blocks[np.arange(len(indices)), byte_indices],
            rank_in_block - (popcounts * is_before_target).sum(axis=1),
        ]
        return (block_indices * BLOCK_BYTES + byte_indices) * 8 + bit_indices

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise IndexError(f"the sequence has {self.size} values")
        bit_offsets = np.arange(self.low_width)
        bit_positions = indices[:, None] * self.low_width + bit_offsets
        bits = (self.low_bytes[bit_positions >> 3] >> (bit_positions & 7)) & 1
        high = self._select(indices) - indices
        low = (bits << bit_offsets).sum(axis=1)
        return high.astype(np.uint64) << self.low_width | low.astype(np.uint64)
