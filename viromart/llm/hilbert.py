"""Hilbert curve indexing of grid points (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert key for each row of integer coordinates in ``[0, 2 ** bits)``.

    Points with consecutive keys are adjacent on the grid. Keys are limited to 63 bits.
    """
    if points.shape[1] * bits > 63:
        raise ValueError("The key would not fit in 63 bits.")
    axes = np.array(points.T, np.int64, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        lower_mask = bit_mask - 1
        for axis in axes:
            is_set = axis & bit_mask > 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_set, lower_mask, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    last_axis = axes[-1].copy()
    for bit_mask in bit_masks:
        axes ^= np.where(last_axis & bit_mask > 0, bit_mask - 1, 0)

    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
