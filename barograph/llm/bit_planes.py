"""Bit-sliced integers: one bitmap per bit position, so each machine word holds that bit for 64 values."""

import numpy as np

LANES = 64


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first, zero-padding the final word."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), "<u8")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word along the last axis into 64 booleans; the inverse of ``pack_bits``."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)


def to_planes(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the lowest ``n_bits`` bit planes of the integers along the last axis, least significant first."""
    return np.stack(
        [pack_bits((values >> bit).astype(np.uint8) & 1) for bit in range(n_bits)]
    )


def carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bitmaps lane by lane, returning the sum and carry bitmaps."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
