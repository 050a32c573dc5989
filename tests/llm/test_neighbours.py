"""Tests for Hilbert curve nearest neighbour search, using brute-force search as the reference."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from repeatlens.llm.hilbert import hilbert_keys
from repeatlens.llm.neighbours import CurveSettings, curve_keys, nearest_neighbours
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity(left: list[float], right: list[float]) -> float:
    return math.fsum(
        a / math.hypot(*left) * b / math.hypot(*right) for a, b in zip(left, right)
    )


def recall_at_k(
    results: list, vectors: np.ndarray, query_ids: range, k: int = 5
) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1 : k + 1]
    }
    assert all(
        abs(row.score - unit_vectors[row.query_id] @ unit_vectors[row.vec_id]) < 1e-14
        for row in results
    )
    assert sorted(row[:2] for row in results) == list(
        product(query_ids, range(1, k + 1))
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


@pytest.mark.parametrize(
    ("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2), (1, 10)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_returns_top_k_within_fixed_window_across_blocks(spark, as_on_a_cluster):
    vectors = np.random.default_rng(0).normal(size=(600, 12)).tolist()
    settings = CurveSettings(curves=3, window=7, block_rows=5)
    curve_orders = np.argsort(
        curve_keys(pa.array(vectors), settings).to_pylist(), axis=0
    ).T.tolist()
    expected = []
    for query_id in range(0, 600, 20):
        candidate_ids = {
            vec_id
            for order in curve_orders
            for vec_id in order[
                max(0, order.index(query_id) - 7) : order.index(query_id) + 7
            ]
        }
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids - {query_id}
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], start=1)
        ]
    corpus_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    assert_same_rows(
        nearest_neighbours(
            corpus_df.filter("vec_id % 20 = 0"), corpus_df, settings=settings
        ),
        expected,
    )


def test_window_tuned_on_query_sample_achieves_high_recall_on_random_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(6_000, 32))
    corpus_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        corpus_df.filter("vec_id % 20 = 0"),
        corpus_df,
        settings=CurveSettings(sample_queries=64),
    )
    assert 0.9 <= recall_at_k(neighbours_df.collect(), vectors, range(0, 6_000, 20)) < 1


def test_handles_edge_case_rows_ties_and_heavily_duplicated_vector(spark):
    valid_rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(100, 400)]
    valid_rows += [
        (1, [2.0, 4.0, 6.0]),
        (2, [1.0, 0.0, 0.0]),
        (2, [1.0, 0.0, 0.0]),
        (3, [-1e300, 1e300, 0.0]),
    ]
    valid_rows += [(4, [0.0, 1e-300, 0.0]), (5, [0.3, 0.1, 1.0]), (5, [1.0, 0.2, -1.0])]
    valid_rows += [(6, [1.0, 1.0]), (7, [1.0, 0.5]), (8, [4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=20), (None, [1.0, 2.0, 3.0])]
    scores_by_query = {}
    for (query_id, query_vector), (vec_id, vector) in product(valid_rows, repeat=2):
        if query_id != vec_id and len(query_vector) == len(vector):
            scores = scores_by_query.setdefault(query_id, {})
            scores[vec_id] = max(
                scores.get(vec_id, -1), cosine_similarity(query_vector, vector)
            )
    expected = [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5], start=1
        )
    ]
    corpus_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    assert_same_rows(nearest_neighbours(corpus_df, corpus_df), expected)
