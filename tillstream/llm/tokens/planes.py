"""Bit/byte shuffle compression: transpose a block of token ids into planes and compress each plane separately.

Frequent tokens have small ids, so high-order planes compress much better than low-order ones. Separating them
gives each its own entropy table. Planes above the highest bit of the block's largest id are omitted.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8


def pack_block(
    ids: np.ndarray, plane_bits: int, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Compress a non-empty block into one Zstandard frame per plane, least significant first."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        compressor.compress(
            np.packbits(plane & 1) if plane_bits == BIT_PLANES else plane
        )
        for plane in planes
    ]


def unpack_block(
    frames: Sequence[bytes],
    count: int,
    plane_bits: int,
    decompressor: zstandard.ZstdDecompressor,
) -> np.ndarray:
    """Decompress a packed block into `count` token ids, as little-endian unsigned 32-bit integers."""
    ids = np.zeros(count, dtype="<u4")
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        plane_values = (
            np.unpackbits(plane, count=count) if plane_bits == BIT_PLANES else plane
        )
        ids |= plane_values.astype("<u4") << (plane_idx * plane_bits)
    return ids
