"""Tests comparing unigram token counts with a dynamic programming reference and the tokenizers library."""

import math
import re

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from repeatlens.llm.support.words import UNICODE_SPACES
from repeatlens.llm.token_counts import (
    FALLBACK_PENALTY,
    Trie,
    UnigramModel,
    read_piece_scores,
    with_token_count,
)
from tests.llm.corpora import (
    edge_case_texts,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

MODEL_FILE = "piece_bpe_32k.model"


class ReferenceTokenCounter:
    """Count tokens by segmenting each pre-token independently, without a trie or cache."""

    def __init__(self, pieces: dict[str, float]):
        fallback_score = min(pieces.values()) - FALLBACK_PENALTY
        self.scores = {bytes([byte]): fallback_score for byte in range(256)}
        self.scores |= {piece.encode(): score for piece, score in pieces.items()}
        self.longest = max(map(len, self.scores))

    def __call__(self, text: str) -> int:
        return sum(
            self.count(word.encode())
            for word in re.split(f"(?<![ \t-\r{UNICODE_SPACES}])(?=[ \t-\r])", text)
        )

    def count(self, word: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            starts = (
                start
                for start in range(max(0, end - self.longest), end)
                if word[start:end] in self.scores
            )
            best.append(
                max(
                    (best[start][0] + self.scores[word[start:end]], best[start][1] - 1)
                    for start in starts
                )
            )
        return -best[-1][1]


@pytest.fixture(scope="module")
def pieces() -> dict[str, float]:
    return read_piece_scores(tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def model(pieces) -> UnigramModel:
    return UnigramModel(pieces)


@pytest.fixture(scope="module")
def plain(pieces) -> ReferenceTokenCounter:
    return ReferenceTokenCounter(pieces)


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie(pa.array(["tea", "team", "ten", "", "tea"]))
    assert len(trie) == 6
    assert trie.terminals.tolist() == [3, 5, 4, 0, 3]


def test_segmentation_prefers_highest_score_then_fewest_tokens_with_byte_fallback():
    count_tokens = UnigramModel(
        {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -3.0, "bc": -2.0}
    ).new_counter()
    assert count_tokens(pa.array(["ab", "bc", "aé", ""])).to_pylist() == [2, 1, 3, 0]


@settings(deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=8))
def test_edge_case_token_counts_match_reference(model, plain, texts):
    assert model.new_counter()(pa.array(texts)).to_pylist() == list(map(plain, texts))


def test_token_counts_match_tokenizers_unigram_model(pieces, model):
    library_model = Unigram([("<unk>", 0.0), *pieces.items()], 0)
    words = [f" {word}" for word in generate_text(1, 2_000).split()]
    assert model.new_counter()(pa.array(words)).to_pylist() == [
        len(library_model.tokenize(word)) for word in words
    ]


def test_rank_based_scores_are_normalized_and_approximate_bpe_counts(pieces, model):
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    text = generate_text(2, 2_000)
    bpe_ids = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(MODEL_FILE)
    ).encode(text)
    assert model.new_counter()(pa.array([f" {text}"]))[0].as_py() == pytest.approx(
        len(bpe_ids), rel=0.05
    )


def test_with_token_count_handles_edge_cases_without_shuffle(spark, model, plain):
    counts_df = with_token_count(
        with_conflicting_columns(table(spark, make_edge_case_documents())), model
    )
    assert [tuple(row) for row in counts_df.select("doc_id", "n_tokens").collect()] == [
        (doc_id, plain(f" {text}") if text else 0)
        for doc_id, text in make_edge_case_documents()
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
