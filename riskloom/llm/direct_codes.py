"""Directly addressable codes: integers of varying length with access to each one.

An integer is split into chunks of eight bits.  The first level holds the lowest
chunk of every integer, the next level the second chunk of those that have one,
and so on.  A bitmap beside each level says which integers continue, and a rank
directory counts its set bits before every 512th, which gives an integer's place
in the next level.  Any integer is read without decoding those around it.

Layout, little-endian: ``DAC1``, number of levels (u32), and for each level its
length (u64), chunks (u8 each), bitmap and directory (u32 each).
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"DAC1"
CHUNK_BITS = 8
DIRECTORY_BITS = 512


def encode(values: np.ndarray) -> bytes:
    """Codes of unsigned integers below 2**32."""
    rest = np.asarray(values, np.uint32)
    levels: list[bytes] = []
    while len(rest) or not levels:
        further = rest >> CHUNK_BITS
        more = further > 0
        bitmap = np.packbits(more, bitorder="little")
        per_entry = np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS), dtype=np.uint32) \
            if len(more) else np.zeros(0, np.uint32)
        directory = (np.cumsum(per_entry) - per_entry).astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes()
                      + bitmap.tobytes() + directory.tobytes())
        rest = further[more]
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class DirectCodes:
    """Reads encoded integers, one at a time (``codes[i]``) or all together (``decode``)."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a block of directly addressable codes")
        at, self.levels = 8, []
        for _ in range(struct.unpack_from("<I", data, 4)[0]):
            n = struct.unpack_from("<Q", data, at)[0]
            parts = []
            at += 8
            for kind, size in (("u1", n), ("u1", -(-n // 8)), ("<u4", -(-n // DIRECTORY_BITS))):
                parts.append(np.frombuffer(data, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = 0
        for depth, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[index]) << (CHUNK_BITS * depth)
            byte, bit = divmod(index, 8)
            if not bitmap[byte] >> bit & 1:
                break
            entry = index // DIRECTORY_BITS
            between = bitmap[entry * DIRECTORY_BITS // 8:byte]
            index = int(directory[entry]) + int(np.bitwise_count(between).sum()) \
                + (int(bitmap[byte]) & (1 << bit) - 1).bit_count()
        return value

    def decode(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            deeper, values = values, chunks.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)
            values[more] |= deeper << CHUNK_BITS
        return values
