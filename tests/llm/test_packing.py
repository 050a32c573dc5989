"""Tests for best-fit bin packing with variable bin capacities."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repeatlens.llm.packing import DEFAULT_COSTS, best_fit, pack_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns

COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def assert_valid_packing(chunks: pd.DataFrame, bin_sizes) -> None:
    """Assert that each bin has no gaps or overlaps and uses the smallest capacity that fits its chunks."""
    for _, bin_chunks in chunks.sort_values(["bin_offset", "n_tokens"]).groupby(
        "bin_id"
    ):
        total_tokens = bin_chunks["n_tokens"].sum()
        assert (
            bin_chunks["bin_offset"]
            == bin_chunks["n_tokens"].cumsum() - bin_chunks["n_tokens"]
        ).all()
        assert set(bin_chunks["bin_tokens"]) == {total_tokens}
        assert set(bin_chunks["bin_capacity"]) == {
            min(size for size in bin_sizes if size >= total_tokens)
        }


def test_bins_open_at_lowest_cost_per_token_then_shrink_to_fit():
    bin_ids, offsets, capacities, bin_tokens = best_fit([13, 8, 4, 3, 2], COSTS)
    assert bin_ids.tolist() == [0, 1, 2, 0, 1]
    assert offsets.tolist() == [0, 0, 0, 13, 8]
    assert capacities.tolist() == bin_tokens.tolist() == [16, 10, 4, 16, 10]


@given(st.lists(st.integers(0, 16), max_size=60))
def test_best_fit_matches_linear_scan(lengths):
    free_space, expected = [], []
    for length in lengths:
        if not any(space >= length for space in free_space):
            free_space.append(10 if length <= 10 else 16)
        expected.append(
            min(
                (space, bin_id)
                for bin_id, space in enumerate(free_space)
                if space >= length
            )[1]
        )
        free_space[expected[-1]] -= length
    assert best_fit(lengths, COSTS)[0].tolist() == expected


def test_packs_each_token_of_edge_case_rows_once_regardless_of_partitioning(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 16), (5, 17), (6, 1_000)]
    rows += [(None, 7), (None, 7), (7, 3), (7, 5), *[(8, 2)] * 90]
    lengths_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, n_tokens int")
    )
    packed = pack_documents(lengths_df, COSTS, pool_chunks=30).collect()
    expected = [
        (doc_id, copy_index, start, min(16, length - start))
        for (doc_id, length), n_copies in Counter(
            (doc_id, max(0, length or 0)) for doc_id, length in rows
        ).items()
        for copy_index in range(n_copies)
        for start in range(0, max(1, length), 16)
    ]
    assert_same_rows([row[:4] for row in packed], expected)
    assert_valid_packing(pd.DataFrame(row.asDict() for row in packed), COSTS)
    assert max(Counter(row.bin_id >> 32 for row in packed).values()) < 60
    assert_same_rows(
        pack_documents(lengths_df.repartition(5), COSTS, pool_chunks=30), packed
    )


def test_padding_is_low_for_typical_web_page_lengths(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6, 1.3))) for doc_id in range(6_000)]
    chunks = pack_documents(
        table(spark, rows, "doc_id long, n_tokens long"), pool_chunks=2_000
    ).toPandas()
    bins = chunks.drop_duplicates("bin_id")
    assert bins["bin_tokens"].sum() == sum(length for _, length in rows)
    assert bins["bin_tokens"].sum() / bins["bin_capacity"].sum() > 0.99
    assert (
        np.isin(bins["bin_capacity"], list(DEFAULT_COSTS)).all()
        and bins["bin_capacity"].nunique() >= 3
    )


@pytest.mark.parametrize("costs", [{}, {0: 1.0}, {4: 0.0}])
def test_rejects_invalid_bin_sizes_and_costs(spark, costs):
    with pytest.raises(ValueError, match="size"):
        pack_documents(table(spark, [], "doc_id long, n_tokens long"), costs)
