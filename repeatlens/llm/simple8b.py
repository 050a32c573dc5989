"""Simple-8b word-aligned encoding (Anh and Moffat 2010) of unsigned 32-bit ids, with escapes and block offsets.

The top four bits of a 64-bit word select how the other 60 are divided into equal slots, least significant slot first. A
slot holds ``id + 1``, or 0 to escape to the next value in a list of raw 32-bit ids. Zero-width slots represent id 0.
An id is escaped when it is so much wider than the rest of its block that its neighbours would pack inefficiently.

Every block of ``BLOCK_IDS`` ids starts a new word, allowing independent, vectorised decoding of any range of blocks.
"""

from typing import NamedTuple

import numpy as np

# For each of the sixteen selectors, the number of slots in a word and their width in bits.
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1024

_PAYLOAD_BITS = 60
_ESCAPE = 0
_IDS_PER_ESCAPE = 32
_ONE_BIT, _WIDEST, _FITS_NONE = 2, 15, 16
_SELECTOR_FOR_BITS = np.searchsorted(SLOT_BITS, np.arange(_PAYLOAD_BITS + 1)).astype(
    np.uint8
)


class EncodedBlocks(NamedTuple):
    """Simple-8b encoded ids. ``blocks`` has one row per block with its id, word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def pack(ids: np.ndarray) -> EncodedBlocks:
    """Pack ``ids`` greedily: each word takes as many of its block's next ids as any selector allows."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= 0xFFFFFFFF:
        raise ValueError("token ids must be unsigned 32-bit numbers")
    slots = ids.astype(np.uint64) + 1
    min_selectors = _SELECTOR_FOR_BITS[np.frexp(slots)[1]]
    min_selectors[ids == 0] = 0
    escape_positions = _outlier_positions(min_selectors)
    slots[escape_positions], min_selectors[escape_positions] = _ESCAPE, _ONE_BIT

    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    best_selectors = _densest_selectors(min_selectors)
    starts = _word_starts(best_selectors, bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, n_slots, bit_width in _group_by_selector(selectors):
        first_slots = starts[word_indices]
        packed = words[word_indices]
        for slot in range(n_slots):
            packed |= slots[first_slots + slot] << (slot * bit_width)
        words[word_indices] = packed
    offsets = np.column_stack(
        [
            bounds,
            np.searchsorted(starts, bounds),
            np.searchsorted(escape_positions, bounds),
        ]
    )
    return EncodedBlocks(
        words, ids[escape_positions].astype(np.uint32), np.diff(offsets, axis=0)
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of complete blocks from their words and escapes."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = SLOT_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    slots = np.ones(counts.sum(), np.uint64)
    for word_indices, n_slots, bit_width in _group_by_selector(selectors):
        first_slots = starts[word_indices]
        packed = words[word_indices]
        for slot in range(n_slots):
            slots[first_slots + slot] = (packed >> (slot * bit_width)) & (
                (1 << bit_width) - 1
            )
    ids = slots.astype(np.uint32) - 1
    ids[slots == _ESCAPE] = escapes
    return ids


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and bit width of each selector in use, skipping zero-width selectors."""
    used = np.flatnonzero(np.bincount(selectors, minlength=len(SLOT_BITS)) * SLOT_BITS)
    return [
        (np.flatnonzero(selectors == sel), int(SLOT_COUNTS[sel]), int(SLOT_BITS[sel]))
        for sel in used.tolist()
    ]


def _as_blocks(selectors: np.ndarray, padding: int) -> np.ndarray:
    return np.pad(
        selectors, (0, -len(selectors) % BLOCK_IDS), constant_values=padding
    ).reshape(-1, BLOCK_IDS)


def _outlier_positions(min_selectors: np.ndarray) -> np.ndarray:
    """Return the positions of ids that need more than twice the bit width that fits nearly all ids in their block."""
    blocks = _as_blocks(min_selectors, 0)
    block_indices = np.arange(len(blocks))
    max_escapes = (
        np.minimum(BLOCK_IDS, len(min_selectors) - BLOCK_IDS * block_indices)
        // _IDS_PER_ESCAPE
    )
    baseline_selectors = np.sort(blocks, axis=1, kind="stable")[
        block_indices, -1 - max_escapes
    ]
    thresholds = (
        np.searchsorted(SLOT_BITS, 2 * SLOT_BITS[baseline_selectors], side="right") - 1
    )
    return np.flatnonzero(blocks > thresholds.astype(np.uint8)[:, None])


def _densest_selectors(min_selectors: np.ndarray) -> np.ndarray:
    """For each position, find the selector with the most slots that the ids from there can fill within the block."""
    window_max = np.pad(
        _as_blocks(min_selectors, _FITS_NONE),
        ((0, 0), (0, 1)),
        constant_values=_FITS_NONE,
    )
    best_selectors = np.full(window_max.shape, _WIDEST, np.uint8)
    for selector in reversed(range(_WIDEST)):
        # No selector has more than twice the slots of the next, so two of the previous windows cover the new one.
        shift = SLOT_COUNTS[selector] - SLOT_COUNTS[selector + 1]
        window_max[:, :-shift] = np.maximum(
            window_max[:, :-shift], window_max[:, shift:]
        )
        fits = window_max <= selector
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors[:, :-1].ravel()[: len(min_selectors)]


def _word_starts(best_selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Find the position of each word's first id, advancing through all blocks together one word at a time."""
    is_start = np.zeros(len(best_selectors), bool)
    cursors, ends = bounds[:-1], bounds[1:]
    while cursors.size:
        is_start[cursors] = True
        cursors = cursors + SLOT_COUNTS[best_selectors[cursors]]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    return np.flatnonzero(is_start)
