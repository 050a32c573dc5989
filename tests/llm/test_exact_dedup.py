"""Tests for exact deduplication and its extendible hash index."""

from collections import Counter

import duckdb
import pytest

from repeatlens.llm.exact_dedup import (
    HashIndex,
    IndexSettings,
    drop_exact_duplicates,
    exact_duplicates,
    grow_directory,
)
from repeatlens.llm.queries import EXACT_DUPLICATES_SQL
from repeatlens.llm.support.joins import BROADCAST_ROWS_SETTING
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_documents(),
    *((doc_id, generate_text(0)) for doc_id in range(100, 160)),
]
ROWS += [(200, "one"), (201, "One "), (202, "One")]


def run_reference_sql(documents_df) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    connection.register("documents", documents_df.toArrow())
    return connection.sql(EXACT_DUPLICATES_SQL)


def test_grow_directory_splits_only_overflowing_buckets_and_doubles_as_needed():
    assert grow_directory({}, 3, 4) == [0]
    assert grow_directory({0b000: 3, 0b100: 3}, 3, 4) == [0, 1]
    assert grow_directory({0b000: 3, 0b001: 3, 0b100: 3}, 3, 4) == [
        0,
        3,
        2,
        2,
        1,
        1,
        1,
        1,
    ]
    assert grow_directory({0b11: 99}, 2, 4) == [0, 0, 1, 2]


def test_edge_case_rows_match_sql_and_index_is_bucketed_by_key_range(spark, tmp_path):
    documents_df = with_conflicting_columns(table(spark, ROWS))
    result_df = exact_duplicates(
        documents_df, str(tmp_path / "index"), IndexSettings(bucket_bytes=300)
    )
    assert_matches_sql(result_df, run_reference_sql(documents_df))
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )

    index = HashIndex(spark, str(tmp_path / "index"))
    bucket_by_slot = dict(map(tuple, index.directory.collect()))
    entries = index.entries().collect()
    assert len(bucket_by_slot) == 2**index.depth > index.n_buckets > 4
    assert len(entries) == len({text or "" for _, text in ROWS})
    assert all(
        entry.bucket == bucket_by_slot[entry.key % 2**64 >> (64 - index.depth)]
        for entry in entries
    )


def test_resolves_hash_collisions_by_chaining_without_broadcast(
    spark, tmp_path, configure, as_on_a_cluster
):
    configure(BROADCAST_ROWS_SETTING, "0")
    documents_df = table(spark, ROWS)
    result_df = exact_duplicates(
        documents_df, str(tmp_path / "index"), IndexSettings(key_bits=3)
    )
    assert_matches_sql(result_df, run_reference_sql(documents_df))
    entries = HashIndex(spark, str(tmp_path / "index")).entries().collect()
    chain_lengths = Counter(entry.key for entry in entries)
    assert len(chain_lengths) <= 8
    assert {(entry.key, entry.link) for entry in entries} == {
        (key, n) for key in chain_lengths for n in range(chain_lengths[key])
    }


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, configure, as_on_a_cluster, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    documents_df = with_conflicting_columns(table(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(documents_df)
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    max_id_row_by_text = {text or "": (doc_id, text) for doc_id, text in sorted_rows}
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), max_id_row_by_text.values()
    )
