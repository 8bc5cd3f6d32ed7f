"""Hilbert curve indexing. See Skilling, "Programming the Hilbert Curve" (AIP Conference Proceedings, 2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates. Cells with consecutive keys are adjacent.

    Each coordinate uses ``bits`` bits, and the total across all dimensions must not exceed 63.
    """
    axes = np.array(coords.T, np.int64, order="C")
    # Undo each subcube's reflection or axis swap, starting from the coarsest level.
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_bits | low_mask * is_bit_set
            axis ^= swap_bits
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the key.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
