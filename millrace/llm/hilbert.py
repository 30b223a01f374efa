"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``points``, using ``bits`` bits per coordinate.

    Consecutive indices map to adjacent grid cells, so points that are close on the curve are close in space.
    """
    if points.shape[1] * bits > 63:
        raise ValueError("a key has room for 63 bits over all dimensions")
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaving the axes' bits gives the key's Gray code, which is decoded in the same pass.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
