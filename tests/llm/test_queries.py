"""Tests for the corpus queries on sample and empty tables."""

import hashlib
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from repeatlens.llm import queries
from repeatlens.llm.token_counts import read_piece_scores
from tests.comparing import assert_matches_sql, assert_same_rows, get_sample_data_dir
from tests.llm.corpora import tokenizer_path
from tests.llm.test_byte_pairs import make_tiktoken_encoding
from tests.llm.test_neighbours import recall_at_k
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_sanitising import PATTERNS, reference_identifiers
from tests.llm.test_simhash import reference_groups
from tests.llm.test_token_counts import ReferenceTokenCounter

QUERIES = [
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.token_file_checksums,
    queries.exact_duplicates,
    queries.token_counts,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.byte_pair_round_trip,
    queries.quality_scores,
    queries.near_duplicate_groups,
]


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple[int, str]]:
    return duckdb.sql(
        f"SELECT doc_id, text FROM '{data_dir}/documents.parquet' ORDER BY doc_id"
    ).fetchall()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_nearest_embeddings(spark, data_dir):
    vectors = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall_at_k(
            queries.nearest_embeddings(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


def test_token_counts_and_packed_sequences(spark, data_dir, documents):
    count_tokens = ReferenceTokenCounter(
        read_piece_scores(tokenizer_path("piece_bpe_32k.model"))
    )
    expected = {doc_id: count_tokens(f" {text}") for doc_id, text in documents}
    assert_same_rows(queries.token_counts(spark, data_dir), expected.items())
    chunks = queries.packed_sequences(spark, data_dir).toPandas()
    assert (chunks.groupby("doc_id")["n_tokens"].sum() - 1).to_dict() == expected
    assert_valid_packing(chunks, [512, 1024, 2048, 4096, 8192])


def test_token_file_checksums(spark, data_dir, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert_same_rows(queries.token_file_checksums(spark, data_dir), expected)


def test_exact_duplicates(spark, data_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_matches_sql(
        queries.exact_duplicates(spark, data_dir),
        connection.sql(queries.EXACT_DUPLICATES_SQL),
    )


def test_personal_data_spans(spark, data_dir, documents):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(documents)
    for doc_id, text in documents:
        spans = reference_identifiers(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(serialised_spans.encode()))
        assert rows_by_id[doc_id].spans.startswith(serialised_spans) and bool(
            rows_by_id[doc_id].spans
        ) == bool(spans)


def test_url_verdicts(spark, data_dir):
    verdict_rows = queries.url_verdicts(spark, data_dir).collect()
    curated_verdicts = {
        rule.host + rule.path: rule.verdict for rule in queries.CURATED_URLS
    }
    assert len(verdict_rows) == pq.read_metadata(f"{data_dir}/pages.parquet").num_rows
    assert {
        row.rule: row.verdict for row in verdict_rows if row.rule
    } == curated_verdicts
    assert {row.verdict for row in verdict_rows if row.mined_rule} == {"allow", "block"}


def test_byte_pair_round_trip(spark, data_dir, documents):
    encoded = make_tiktoken_encoding().encode_ordinary_batch(
        [text for _, text in documents]
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(pack_token_ids(token_ids)),
            sha256(text.encode()),
        )
        for (doc_id, text), token_ids in zip(documents, encoded)
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, data_dir), expected)


def test_quality_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    flipped_labels = labels["quality"].mask(is_held_out, 1 - labels["quality"])
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(data_dir, "documents.parquet"))
    scores, flipped_label_scores = (
        queries.quality_scores(spark, str(input_dir)).toPandas()
        for input_dir in (data_dir, tmp_path)
    )
    assert flipped_label_scores["score"].tolist() == pytest.approx(
        scores["score"].tolist()
    )
    held_out_scores = scores[scores["held_out"]].merge(labels)
    assert len(held_out_scores) == is_held_out.sum()
    assert (held_out_scores["predicted"] == held_out_scores["quality"]).mean() >= 0.97


def test_near_duplicate_groups(spark, data_dir, documents):
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir), reference_groups(documents)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, data_dir, tmp_path, query):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
