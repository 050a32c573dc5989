"""Tests for byte-level BPE, using tiktoken as the reference."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from repeatlens.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    RankSegmentTrees,
    with_decoded_bytes,
    with_token_ids,
)
from tests.llm.corpora import (
    edge_case_texts,
    make_edge_case_documents,
    get_physical_plan,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(
    ranks: dict[bytes, int] | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(RANK_FILE)).read_bytes().splitlines())
    ranks = ranks or {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file(tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return make_tiktoken_encoding()


def test_segment_tree_returns_leftmost_minimum_after_each_update():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 4, (5, 16))
    rows = np.arange(5)
    trees = RankSegmentTrees(ranks)
    for _ in range(200):
        positions = rng.integers(0, 16, 5)
        new_ranks = rng.integers(0, 9, 5)
        ranks[rows, positions] = new_ranks
        trees.update(rows, positions, new_ranks)
        assert np.array_equal(
            trees.lowest(rows), (ranks.min(axis=1), ranks.argmin(axis=1))
        )


@settings(deadline=None, max_examples=150)
@given(st.lists(edge_case_texts, min_size=1, max_size=12))
def test_edge_case_texts_match_tiktoken_and_round_trip(codec, library, texts):
    token_ids = codec.new_encoder()(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"[\s\S]+"])
def test_ties_merge_leftmost_and_in_vocabulary_pieces_are_not_split(pattern):
    ranks = BYTE_RANKS | {b"aa": 256, b"a a": 257, b"aaa": 258, b"a ": 259, b"xyz": 261}
    texts = ["a" * n for n in range(1, 19)] + ["xyz", "xyzxyz", "a a a aa"]
    expected = make_tiktoken_encoding(ranks, pattern).encode_ordinary_batch(texts)
    assert (
        BytePairCodec(ranks, pattern).new_encoder()(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
    for unknown_id in (256, 999):
        with pytest.raises(IndexError):
            BytePairCodec(BYTE_RANKS | {b"ab": 257}).decode(pa.array([[unknown_id]]))


def test_nulls_decode_to_empty_bytes():
    assert BytePairCodec(BYTE_RANKS).decode(
        pa.array([None, [97, None, 98], []])
    ).to_pylist() == [b"", b"ab", b""]


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, library):
    decoded_df = with_decoded_bytes(
        with_token_ids(
            with_conflicting_columns(table(spark, make_edge_case_documents())), codec
        ),
        codec,
    )
    assert [
        tuple(row)
        for row in decoded_df.select("doc_id", "token_ids", "decoded").collect()
    ] == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_documents()
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)
