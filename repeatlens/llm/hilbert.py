"""Vectorised Hilbert curve indexing using Skilling's transform (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given ``bits`` bits per coordinate (at most 63 in total).

    Cells with consecutive keys share a face.
    """
    axes = np.array(cells.T, np.min_scalar_type((1 << bits) - 1), order="C")
    # From the coarsest level down, rotate and reflect each cell's lower bits to match the curve's entry orientation.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | ((axis >> level) & 1).astype(np.uint8)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
