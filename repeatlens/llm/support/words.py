"""Zero-copy word splitting for batches of text, and caching of expensive per-word computations."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repeatlens.llm.support.batches import from_list_array, to_list_array

MAX_CACHE_BYTES = 40 << 20

# Non-ASCII Unicode whitespace characters.
UNICODE_SPACES = "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
_UNICODE_SPACE_CODES = [int.from_bytes(space.encode()) for space in UNICODE_SPACES]


def byte_table(char_classes: Mapping[int, str]) -> np.ndarray:
    """Build a lookup table from each byte to its ASCII character class, defaulting to 0."""
    table = np.zeros(256, np.uint8)
    for char_class, characters in char_classes.items():
        table[list(characters.encode("ascii"))] = char_class
    return table


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets, inverting :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split the :func:`raw_bytes` of texts wherever ``split_mask`` marks a boundary between two adjacent bytes.

    Returns the segments of all texts, and the offsets at which each text's segments start.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_raw_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Apply :func:`split_at_boundaries` where ASCII whitespace follows a word. Words keep their leading whitespace."""
    data, offsets = raw_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    split_mask = is_space[1:] & ~is_space[:-1]
    multibyte_ends = np.flatnonzero(split_mask & (data[:-1] >= 0x80))
    last_two = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    last_three = data[multibyte_ends - 2].astype(np.int32) << 16 | last_two
    split_mask[multibyte_ends] = ~(
        np.isin(last_two, _UNICODE_SPACE_CODES)
        | np.isin(last_three, _UNICODE_SPACE_CODES)
    )
    return split_at_boundaries(data, offsets, split_mask)


def concat_lists(segment_lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-segment lists into one list per text, using the ``offsets`` returned by the split."""
    values, starts = from_list_array(segment_lists)
    return to_list_array(values, starts[offsets])


def packed_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Serialise each list of ids as little-endian unsigned 32-bit integers, the format trainers read."""
    ids, offsets = from_list_array(id_lists)
    return from_raw_bytes(ids.astype("<u4"), 4 * offsets, pa.binary())


class WordCache:
    """Per-task cache that calls ``compute`` on unseen words and reuses its results for the rest.

    The cache is cleared when it exceeds ``max_bytes``, which causes recomputation but does not affect results.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, words: pa.StringArray) -> pa.Array:
        if self._words.nbytes + self._answers.nbytes > self._max_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        # Probe the batch's distinct words with the cached words, so the hash table is built on the smaller side.
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._answers = pa.concat_arrays([self._answers, self._compute(new_words)])
        return self._answers.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._answers = self._compute(self._words)
