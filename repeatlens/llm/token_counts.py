"""Token counting under a unigram language model (Kudo 2018), using the Viterbi algorithm over a trie.

The most likely segmentation of a word is found left to right, and the score of a prefix does not depend on what
follows it. Each task therefore inserts its distinct pre-tokens into a trie, computes one forward score per node, and
keeps the piece count at each terminal node. A text's count is the sum over its pre-tokens. No shuffle is needed, and
the token strings are never constructed.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from repeatlens.llm.support.batches import lengths_to_offsets, slice_by_bytes, task_udf
from repeatlens.llm.support.words import WordCache, raw_bytes, split_words

# Penalty for an out-of-vocabulary byte relative to the rarest piece, in natural log-probability.
FALLBACK_PENALTY = 10.0
_ROOT = 0
_TRIE_BYTES = 1 << 20


def with_token_count(documents: DataFrame, model: "UnigramModel") -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in the most likely segmentation of ``text``.

    A pre-token is a word with its leading whitespace; a space is prepended so that the first word is treated like the
    others. Ties go to the shortest segmentation. Null or empty text has 0 tokens. Texts and words are never truncated.
    Rows are counted independently, so duplicates are preserved and other columns may be null.
    """
    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise("")
    return documents.withColumn(
        "n_tokens", task_udf(model.new_counter, "long")(prefixed_text)
    )


class Trie:
    """Byte-level prefix tree, with nodes numbered in breadth-first order from the root.

    ``terminals`` holds the node at which each string ends, and ``levels`` the first node at each depth, starting at 1.
    """

    def __init__(self, strings: pa.Array):
        data, offsets = raw_bytes(strings)
        lengths = np.diff(offsets)
        active = np.arange(len(strings))
        depth = 0
        self.terminals = np.full(len(strings), _ROOT)
        self.levels = [1]
        edges = [np.array([-1])]
        while (active := active[lengths[active] > depth]).size:
            level_edges, edge_indices = np.unique(
                self.terminals[active] << 8 | data[offsets[active] + depth],
                return_inverse=True,
            )
            self.terminals[active] = self.levels[-1] + edge_indices
            self.levels.append(self.levels[-1] + len(level_edges))
            edges.append(level_edges)
            depth += 1
        # Each node's incoming edge, encoded as ``parent << 8 | byte``, in ascending order.
        self._edges = np.concatenate(edges)

    def __len__(self) -> int:
        return len(self._edges)

    def up(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parents of ``nodes`` and the byte labels of the edges into ``nodes``."""
        edges = self._edges[nodes]
        return edges >> 8, edges & 0xFF

    def down(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the children reached from ``nodes`` via ``next_bytes``, or the root where no such child exists."""
        edges = nodes << 8 | next_bytes
        children = np.searchsorted(self._edges, edges)
        return np.where(
            self._edges.take(children, mode="clip") == edges, children, _ROOT
        )


class UnigramModel:
    """Vocabulary of pieces with log-probabilities. Out-of-vocabulary text falls back to one token per UTF-8 byte."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        fallback = min(log_probabilities.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback for byte in range(256)}
        scores |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        # Store pieces reversed, because they are matched while walking from a node up to the root.
        self._pieces = Trie(pa.array([piece[::-1] for piece in scores], pa.binary()))
        self._scores = np.full(len(self._pieces), -np.inf)
        self._scores[self._pieces.terminals] = list(scores.values())

    def new_counter(self) -> Callable[[pa.Array], pa.Array]:
        """Create a function that maps texts to their token counts, for use by a single task."""
        cache = WordCache(self._count_words)

        def count_tokens(texts: pa.Array) -> pa.Array:
            words, offsets = split_words(texts)
            return pa.array(
                np.diff(lengths_to_offsets(cache(words).to_numpy())[offsets])
            )

        return count_tokens

    def _count_words(self, words: pa.StringArray) -> pa.Array:
        """Count the tokens in each word using tries of bounded size, sorting first to keep shared prefixes together."""
        order = pc.sort_indices(words).to_numpy()
        counts, offset = np.zeros(len(words), np.int32), 0
        for chunk in slice_by_bytes(words.take(order), _TRIE_BYTES):
            trie = Trie(chunk)
            counts[order[offset : offset + len(chunk)]] = self._forward(trie)[
                trie.terminals
            ]
            offset += len(chunk)
        return pa.array(counts)

    def _forward(self, trie: Trie) -> np.ndarray:
        """Compute the number of pieces in the best segmentation of each node's prefix, level by level."""
        ends, starts, piece_scores = self._matches(trie)
        match_offsets = np.searchsorted(ends, np.arange(len(trie) + 1))
        best_scores = np.zeros(len(trie))
        counts = np.zeros(len(trie), np.int32)
        for first, stop in pairwise(trie.levels):
            level = slice(match_offsets[first], match_offsets[stop])
            node_offsets = match_offsets[first:stop] - level.start
            scores = best_scores[starts[level]] + piece_scores[level]
            best_scores[first:stop] = np.maximum.reduceat(scores, node_offsets)
            lengths = np.where(
                scores == best_scores[ends[level]], counts[starts[level]] + 1, len(trie)
            )
            counts[first:stop] = np.minimum.reduceat(lengths, node_offsets)
        return counts

    def _matches(self, trie: Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, preceding node and score of every piece match in ``trie``, sorted by end node."""
        ends = starts = np.arange(1, len(trie))
        vocab_nodes = np.full(len(ends), _ROOT)
        matches = []
        while ends.size:
            starts, last_bytes = trie.up(starts)
            vocab_nodes = self._pieces.down(vocab_nodes, last_bytes)
            scores = self._scores[vocab_nodes]
            is_piece = np.isfinite(scores)
            matches.append((ends[is_piece], starts[is_piece], scores[is_piece]))
            can_extend = (vocab_nodes != _ROOT) & (starts != _ROOT)
            ends = ends[can_extend]
            starts = starts[can_extend]
            vocab_nodes = vocab_nodes[can_extend]
        ends, starts, scores = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        return ends[order], starts[order], scores[order]


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the pieces of a SentencePiece model file, with log-probabilities for :class:`UnigramModel`.

    A unigram model's scores are used as is. A BPE model only has integer ranks, so its pieces are assigned
    probabilities by Zipf's law. The resulting counts approximate those of the BPE merges but may differ.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(scores, start=1)
    }
