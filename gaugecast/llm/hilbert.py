"""Hilbert curve indexing (Skilling, 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point on an integer grid, `bits` per axis. Consecutive indices are adjacent."""
    axes = points.T.astype(np.int64)
    if bits * len(axes) > 63:
        raise ValueError("the keys would not fit a long")
    # From the most significant bit down, invert or swap the lower bits to match the curve's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the resulting bits gives the key in Gray code, which is decoded here to binary.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
