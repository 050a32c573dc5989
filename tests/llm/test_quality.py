"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from repeatlens.llm.quality import (
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    hashed_ngrams,
    with_quality,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    repetitive_text = " ".join(f"{word}{seed}" for word in words[:4] for _ in range(30))
    return [
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        repetitive_text,
    ][seed % 3]


def make_labelled_documents(doc_ids: range) -> list[tuple[int, str, int]]:
    return [
        (
            (doc_id, generate_text(doc_id), 1)
            if doc_id % 5
            else (doc_id, generate_low_quality_text(doc_id), 0)
        )
        for doc_id in doc_ids
    ]


def fit(spark, rows, settings=QualitySettings(), partitions=3):
    labelled_df = table(
        spark, rows, "doc_id long, text string, quality int"
    ).repartition(partitions)
    return fit_quality_model(labelled_df, labelled_df, settings)


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(range(100, 300))
    edge_case_labels = [
        (None, 0),
        (20, None),
        (21, 7),
        (1, 1),
        (8, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (9_999, 0),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*make_edge_case_documents(), *(row[:2] for row in rows)])
    )
    return fit_quality_model(
        documents_df,
        with_conflicting_columns(
            table(spark, [*edge_case_labels, *(row[::2] for row in rows)], LABEL_SCHEMA)
        ),
    )


def test_ngrams_respect_document_boundaries_and_ignore_case():
    rows, features, values = hashed_ngrams(
        pa.array(["Ab, cd ab", "", " ", "AB ,CD\nAB", "x"]), QualitySettings()
    )
    assert np.bincount(rows).tolist() == [6, 0, 0, 6, 1]
    assert np.array_equal(features[rows == 0], features[rows == 3])
    assert sorted(values[rows == 0] / values[rows == 0].min()) == [1, 1, 1, 1, 1, 2]


def test_training_matches_reference_ftrl(spark):
    rows = make_labelled_documents(range(20))
    settings = QualitySettings(feature_bits=10, shard_examples=20, mixings=2, l1=0.01)
    fitted_model = fit(spark, rows, settings)
    training_order = [
        row.id for row in spark.range(20).orderBy(xxhash64("id")).collect()
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        scale = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[i]) <= settings.l1
            else (math.copysign(settings.l1, z[i]) - z[i]) / scale
        )

    for _, text, label in [
        rows[doc_id] for doc_id in training_order
    ] * settings.mixings:
        x = dict(zip(*hashed_ngrams(pa.array([text]), settings)[1:]))
        error = (
            1
            / (
                1
                + math.exp(
                    -fitted_model.intercept - sum(compute_weight(i) * x[i] for i in x)
                )
            )
            - label
        )
        for i in x:
            gradient = error * x[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2
    assert fitted_model.weights == pytest.approx(
        [compute_weight(i) for i in range(1_024)], abs=1e-9
    )
    assert (
        0 < np.count_nonzero(fitted_model.weights) < np.count_nonzero(list(n.values()))
    )


def test_drops_only_low_quality_documents_from_held_out_set(spark, model):
    held_out_rows = make_labelled_documents(range(1_000, 1_200))
    documents_df = with_conflicting_columns(
        table(spark, [row[:2] for row in held_out_rows])
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc_id for doc_id, _, label in held_out_rows if label
    ]


def test_scores_edge_case_rows_by_text_only_without_shuffle(spark, model):
    scored_df = with_quality(
        with_conflicting_columns(table(spark, make_edge_case_documents())), model
    )
    rows = scored_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert [row.score for row in rows if not row.text] == pytest.approx(
        [1 / (1 + math.exp(-model.intercept))] * 3
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_multi_shard_model_is_independent_of_partitioning(spark, configure):
    rows = make_labelled_documents(range(200))
    settings = QualitySettings(feature_bits=12, shard_examples=50, mixings=2)
    baseline_model = fit(spark, rows, settings)
    configure("spark.sql.shuffle.partitions", "3")
    assert fit(spark, rows[::-1], settings, partitions=7).weights == pytest.approx(
        baseline_model.weights, abs=1e-9
    )


def test_training_sample_is_capped_at_max_examples(spark):
    rows = [(doc_id, generate_text(doc_id), 1) for doc_id in range(50)]
    fitted_model = fit(spark, rows, QualitySettings(max_examples=7, mixings=1))
    assert fitted_model.intercept == pytest.approx(math.log(7 + 3))


def test_model_fitted_without_labels_keeps_all_documents(spark):
    documents_df = table(spark, make_edge_case_documents())
    untrained_model = fit_quality_model(documents_df, table(spark, [], LABEL_SCHEMA))
    assert drop_low_quality(documents_df, untrained_model).count() == len(
        make_edge_case_documents()
    )
