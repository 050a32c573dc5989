"""Tests for Simple-8b encoding and token shard files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from repeatlens.llm.simple8b import BLOCK_IDS, SLOT_BITS, SLOT_COUNTS, pack, unpack
from repeatlens.llm.token_files import (
    TokenShard,
    library_encoder,
    load_tokenizer,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    edge_case_texts,
    make_edge_case_documents,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def test_pack_stores_selector_in_high_bits_and_fills_slots_from_lowest_bit():
    assert pack(np.array([20_000, 1, 2, 3])).words.tolist() == [
        12 << 60 | 4 << 45 | 3 << 30 | 2 << 15 | 20_001
    ]


@pytest.mark.parametrize("selector", range(16))
def test_pack_chooses_selector_that_exactly_fits_ids(selector):
    max_id = min(max(0, 2 ** int(SLOT_BITS[selector]) - 2), 2**32 - 1)
    ids = np.full(SLOT_COUNTS[selector], max_id)
    packed = pack(ids)
    assert (packed.words >> 60).tolist() == [selector]
    assert np.array_equal(unpack(packed.words, packed.escapes), ids)


def test_pack_escapes_outliers_without_widening_slots():
    ids = np.full(1_000, 5)
    ids[::100] = 2**32 - 1
    packed = pack(ids)
    assert packed.blocks.tolist() == [[1_000, 50, 10]]
    assert np.array_equal(unpack(packed.words, packed.escapes), ids)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 61, 300, BLOCK_IDS])),
        max_size=12,
    )
)
def test_blocks_decode_independently(segments):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [np.zeros(0, np.int64), *(rng.integers(0, 2**bits, n) for bits, n in segments)]
    )
    packed = pack(ids)
    end_offsets = packed.blocks.cumsum(axis=0).T
    assert np.array_equal(unpack(packed.words, packed.escapes), ids)
    for block_ids, words, escapes in zip(
        *map(np.split, (ids, packed.words, packed.escapes), end_offsets)
    ):
        assert np.array_equal(unpack(words, escapes), block_ids)


def test_pack_rejects_negative_ids():
    with pytest.raises(ValueError, match="unsigned"):
        pack(np.array([-1]))


def test_per_word_encoding_matches_full_text_encoding():
    word_encoder, text_encoder = (
        library_encoder(tokenizer_path(TOKENIZER_FILE), by_word)()
        for by_word in (True, False)
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(edge_case_texts, min_size=1, max_size=4).map(pa.array))
    def assert_encodings_match(texts):
        assert word_encoder(texts).to_pylist() == text_encoder(texts).to_pylist()

    assert_encodings_match()


def test_tokenizer_is_cached_across_tasks_on_same_worker():
    pickled_factory = cloudpickle.dumps(
        library_encoder(tokenizer_path(TOKENIZER_FILE), by_word=True)
    )
    load_tokenizer.cache_clear()
    for _ in range(3):
        cloudpickle.loads(pickled_factory)()(pa.array(["one task after another"]))
    assert load_tokenizer.cache_info()[:2] == (2, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("token files") / "corpus"
    encoder_factory = library_encoder(tokenizer_path(TOKENIZER_FILE), by_word=True)
    write_token_files(
        with_conflicting_columns(table(spark, make_edge_case_documents())),
        str(output_dir),
        encoder_factory,
        end_id=1,
    )
    return output_dir


def test_edge_case_documents_round_trip_in_order_ignoring_failed_task_output(
    spark, folder
):
    (folder / "tokens-999999-lost.s8b").write_bytes(
        b"made-up remains of a failed attempt"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows([(row.doc_id, row.token_ids) for row in rows], expected)
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(row.token_ids) for row in rows[:-1])]
    ).tolist()


def test_shard_supports_range_reads_and_rejects_corrupt_data(folder):
    shard_bytes = max((path.read_bytes() for path in folder.glob("*.s8b")), key=len)
    shard = TokenShard(pa.BufferReader(shard_bytes))
    ids = np.concatenate([batch["token_ids"].flatten() for batch in shard.documents()])
    for start, end in [
        (0, 0),
        (0, 1),
        (BLOCK_IDS - 1, 3 * BLOCK_IDS),
        (len(ids) - 5, len(ids)),
    ]:
        assert np.array_equal(shard.ids(start, end), ids[start:end])
    # Deliberately corrupt the shard by removing 8 bytes.
    for corrupt_bytes in (shard_bytes[8:], shard_bytes[:100] + shard_bytes[108:]):
        with pytest.raises(ValueError, match="shard"):
            TokenShard(pa.BufferReader(corrupt_bytes))


def test_write_fails_if_output_directory_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, []),
            str(folder),
            library_encoder(tokenizer_path(TOKENIZER_FILE)),
            end_id=1,
        )
