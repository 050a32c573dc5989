"""Byte-level BPE encoding and decoding, using a segment tree to select each merge.

A piece of text starts as one token per byte. The lowest-ranked adjacent pair (the leftmost on ties) is merged
repeatedly until no pair has a rank. A segment tree over the byte positions keeps that pair at its root, and each merge
updates three leaves, so a piece of n bytes takes O(n log n) in the worst case.

No shuffle is needed. Each task encodes each distinct word once and vectorises tree updates across many pieces.
"""

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from repeatlens.llm.support.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    task_udf,
    to_list_array,
)
from repeatlens.llm.support.documents import unique_column_name, text_or_empty
from repeatlens.llm.support.words import (
    WordCache,
    from_raw_bytes,
    concat_lists,
    packed_ids,
    raw_bytes,
    split_words,
)

# GPT-2 pre-tokenisation pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_RANK = np.iinfo(np.int32).max
_NO_TOKEN = -1
_LEAVES_PER_BATCH = 1 << 16
_WORD_BYTES_PER_BATCH = 1 << 20


def with_token_ids(documents: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Encode the full ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Rows are encoded independently, so duplicates are preserved and other columns may be null. Null or empty text
    yields no tokens. Special token strings are encoded as ordinary text.
    """
    return documents.withColumn(
        "token_ids", task_udf(codec.new_encoder, "array<int>")(text_or_empty())
    )


def with_decoded_bytes(encoded: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Null arrays and null elements yield no bytes. An out-of-vocabulary id raises an error.
    """
    return encoded.withColumn(
        "decoded", task_udf(lambda: codec.decode, "binary")(col("token_ids"))
    )


def with_round_trip(documents: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_bytes` in one pass, using one Python worker per task.

    Here ``token_ids`` are packed into a binary value, as little-endian unsigned 32-bit integers.
    """

    def init_task() -> Callable[[pa.Array], pa.StructArray]:
        encode = codec.new_encoder()

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [packed_ids(ids), codec.decode(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    struct_col = unique_column_name(documents, "both")
    result = documents.withColumn(
        struct_col,
        task_udf(init_task, "token_ids binary, decoded binary")(text_or_empty()),
    )
    return result.withColumns(
        {name: col(struct_col)[name] for name in ("token_ids", "decoded")}
    ).drop(struct_col)


class RankSegmentTrees:
    """A batch of segment trees, one per row of ``ranks``. The row length must be a power of two.

    Each node stores the minimum ``rank << 32 | position`` in its subtree, so rank ties go to the leftmost position.
    """

    def __init__(self, ranks: np.ndarray):
        self._width = width = ranks.shape[1]
        self._heights = np.arange(width.bit_length())
        nodes = np.empty((len(ranks), 2 * width), np.int64)
        nodes[:, width:] = ranks << 32 | np.arange(width)
        while width > 1:
            children = nodes[:, width : 2 * width]
            nodes[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        self._nodes = nodes.ravel()

    def lowest(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each of the given trees."""
        roots = self._nodes[2 * self._width * tree_ids + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per given tree and recompute its ancestors as a running minimum over siblings on the path."""
        tree_offsets = 2 * self._width * tree_ids[:, None]
        paths = (positions[:, None] + self._width) >> self._heights
        leaf_and_siblings = np.column_stack(
            [ranks << 32 | positions, self._nodes[tree_offsets + (paths[:, :-1] ^ 1)]]
        )
        self._nodes[tree_offsets + paths] = np.minimum.accumulate(
            leaf_and_siblings, axis=1
        )


class BytePairCodec:
    """A BPE encoder and decoder whose token ids are also merge ranks. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self._pattern = pattern
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Append a sentinel so that a binary search past the last real pair stays in bounds.
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, NO_RANK)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def new_encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, for use within a single task."""
        if self._pattern != SPLIT_PATTERN:
            return self._encode_strings
        # Caching per word is safe because no match of the default pattern spans a word and its trailing whitespace.
        cache = WordCache(self._encode_strings)

        def encode(texts: pa.Array) -> pa.ListArray:
            words, offsets = split_words(texts)
            return concat_lists(cache(words), offsets)

        return encode

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count > flat_ids.null_count:
            raise IndexError("a token id is missing from the vocabulary")
        data, offsets = raw_bytes(tokens.fill_null(b""))
        return from_raw_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
            pa.binary(),
        )

    def _encode_strings(self, strings: pa.Array) -> pa.ListArray:
        split = regex.compile(self._pattern).findall
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in slice_by_bytes(strings, _WORD_BYTES_PER_BATCH):
            matches = pa.array(map(split, batch.to_pylist()), pa.list_(pa.string()))
            ids = self._encode_pieces(matches.flatten().cast(pa.binary()))
            encoded.append(concat_lists(ids, matches.offsets.to_numpy()))
        return pa.concat_arrays(encoded)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode in-vocabulary pieces as single tokens, and apply BPE merges to the rest, batched by tree width."""
        data, offsets = raw_bytes(pieces)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        encoded_indices = [np.flatnonzero(vocab_ids != _NO_TOKEN)]
        encoded = [
            to_list_array(
                vocab_ids[encoded_indices[0]], np.arange(len(encoded_indices[0]) + 1)
            )
        ]
        widths = np.where(
            vocab_ids == _NO_TOKEN,
            1 << np.frexp(np.diff(offsets))[1].astype(np.int64),
            0,
        )
        for width in np.unique(widths[widths > 0]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                positions = offsets[batch, None] + np.arange(width)
                ids = np.where(
                    positions < offsets[batch + 1, None],
                    self._byte_ids[data.take(positions, mode="clip")],
                    _NO_TOKEN,
                )
                self._merge(ids)
                token_mask = ids != _NO_TOKEN
                encoded.append(
                    to_list_array(
                        ids[token_mask].astype(np.int32),
                        lengths_to_offsets(token_mask.sum(axis=1)),
                    )
                )
                encoded_indices.append(batch)
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(encoded_indices))
        )

    def _merge(self, ids: np.ndarray) -> None:
        """Apply BPE merges in place. Each row must end in padding, which acts as a sentinel for both of its ends."""
        rows = np.arange(len(ids))
        positions = np.arange(ids.shape[1])
        next_pos, prev_pos = (
            np.tile(np.roll(positions, shift), (len(ids), 1)) for shift in (-1, 1)
        )
        trees = RankSegmentTrees(self._rank(ids, np.roll(ids, -1, axis=1)))
        while (rows := rows[trees.lowest(rows)[0] != NO_RANK]).size:
            merged_ids, left = trees.lowest(rows)
            right = next_pos[rows, left]
            before = prev_pos[rows, left]
            after = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = merged_ids, _NO_TOKEN
            next_pos[rows, left], prev_pos[rows, after] = after, left
            trees.update(rows, right, NO_RANK)
            trees.update(rows, left, self._rank(merged_ids, ids[rows, after]))
            trees.update(rows, before, self._rank(ids[rows, before], merged_ids))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )
