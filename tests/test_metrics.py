"""Tests for evaluation metrics on worked examples, and for approximate metrics against exact ones."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from repeatlens.models.calibration import fit_calibration
from repeatlens.models.scoring import spend_from_log, with_predicted_label
from repeatlens.operators import metrics
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.plans.evaluation import queries
from repeatlens.schemas import DOUBLE, INT, PROBA, STRING, build_schema
from tests.comparing import assert_same_rows, get_reference_result, get_sample_data_dir

LABELS = [1, 0, 1, 0, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.7, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]


def make_scored_df(spark, labels=LABELS, scores=SCORES):
    rows = [
        (f"{i:06}", int(label), score)
        for i, (label, score) in enumerate(zip(labels, scores))
    ]
    return create_local_dataframe(
        spark,
        rows,
        build_schema(customer_unique_id=STRING, repeat_purchase=INT, **{PROBA: DOUBLE}),
    )


def test_ranking_metrics_give_ties_half_credit_and_do_not_interpolate_precision(
    spark, as_on_a_cluster
):
    assert_same_rows(
        metrics.ranking_metrics(make_scored_df(spark)), [(10, 3, 16.5 / 21, 2 / 3)]
    )


@pytest.mark.parametrize(
    "measure", [metrics.ranking_metrics, metrics.approx_ranking_metrics]
)
@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (0, 0, None, None)),
        ([0, 0], (2, 0, None, None)),
        ([1, 1], (2, 2, None, 1.0)),
    ],
)
def test_metrics_are_null_when_required_class_is_missing(
    spark, measure, labels, expected
):
    assert_same_rows(measure(make_scored_df(spark, labels)), [expected])


def test_score_at_decision_threshold_predicts_no_repeat(spark):
    predictions_df = with_predicted_label(make_scored_df(spark))
    assert_same_rows(
        metrics.compute_confusion_matrix(predictions_df),
        [(0, 0, 5), (0, 1, 2), (1, 0, 1), (1, 1, 2)],
    )
    assert_same_rows(
        metrics.build_classification_report(predictions_df).filter(
            "row_name IN ('1', 'accuracy')"
        ),
        [("1", 0.5, 2 / 3, 4 / 7, 3), ("accuracy", None, None, 0.7, 10)],
    )


def test_precision_at_k_breaks_ties_by_customer_id(spark):
    assert_same_rows(
        metrics.compute_precision_lift_at_k(
            make_scored_df(spark), percents=(5, 10, 20, 39)
        ),
        [
            (5, 0, 0, None, 0.3, None),
            (10, 1, 1, 1.0, 0.3, 1 / 0.3),
            (20, 2, 1, 0.5, 0.3, 0.5 / 0.3),
            (39, 3, 2, 2 / 3, 0.3, 2 / 0.9),
        ],
    )


def test_regression_errors_are_in_currency_units(spark):
    rows = zip(
        [100.0, 50.0, 0.0, 250.0], [math.log(91), math.log(71), -0.5, math.log(201)]
    )
    outputs_df = create_local_dataframe(
        spark, rows, build_schema(clv_target=DOUBLE, output=DOUBLE)
    )
    predictions_df = outputs_df.withColumn(
        "predicted_clv", spend_from_log(col("output"))
    )
    assert_same_rows(
        metrics.regression_metrics(predictions_df),
        [(4, 20.0, math.sqrt(750), 32 / 35, 100.0)],
    )
    assert (
        metrics.regression_metrics(predictions_df.withColumn("clv_target", lit(0.1)))
        .first()
        .r2
        is None
    )


@pytest.mark.parametrize(
    "reshape",
    [lambda z: z, lambda z: 0.5 + z * 1e-9, lambda z: np.maximum(z, 0)],
    ids=["spread", "crowded", "tied"],
)
def test_approx_auc_is_close_to_exact_across_score_distributions(spark, reshape):
    rng = np.random.default_rng(5)
    labels = rng.random(40_000) < 0.3
    scored_df = make_scored_df(spark, labels, reshape(rng.normal(labels * 1.0)))
    exact = metrics.ranking_metrics(scored_df).first()
    assert metrics.approx_ranking_metrics(scored_df).first() == pytest.approx(
        exact, abs=5e-4
    )


def test_approx_auc_is_close_to_exact_for_stored_model(spark):
    data_dir = get_sample_data_dir("sf0.001")
    [exact] = get_reference_result(data_dir, "ranking_metrics").fetchall()
    assert tuple(
        queries.approx_ranking_metrics(spark, data_dir).first()
    ) == pytest.approx(exact, abs=5e-4)


@pytest.mark.parametrize(
    ("labels", "log_odds"),
    [
        (LABELS, SCORES),
        ([0] * 200 + [1, 0, 1, 1], [*np.linspace(-30, 0, 200), 0.01, 0.02, 0.03, 40.0]),
    ],
    ids=["overlapping", "almost separable"],
)
def test_calibration_converges_to_zero_gradient(spark, labels, log_odds):
    fit = fit_calibration(
        make_scored_df(spark, labels, log_odds), PROBA, "repeat_purchase"
    )
    residuals = (
        1 + np.tanh((fit.intercept + fit.slope * np.array(log_odds)) / 2)
    ) / 2 - labels
    assert fit.converged
    assert [residuals.sum(), residuals @ log_odds] == pytest.approx([0, 0], abs=1e-9)


@pytest.mark.parametrize(
    ("labels", "log_odds"),
    [
        ([], []),
        ([0, 0], [1.0, 2.0]),
        ([0, 0, 1, 1], [1.0, 2.0, 2.0, 3.0]),
        ([1, 0], [1.0, 2.0]),
    ],
)
def test_calibration_returns_no_fit_when_mle_does_not_exist(spark, labels, log_odds):
    assert fit_calibration(
        make_scored_df(spark, labels, log_odds), PROBA, "repeat_purchase"
    ) == (None, None, False, 0)


def test_calibrated_probabilities_average_to_the_repeat_rate(spark):
    data_dir = get_sample_data_dir("sf0.001")
    expected = get_reference_result(data_dir, "repeat_scores").aggregate(
        f"count(*), avg({PROBA}), avg(repeat_purchase)"
    )
    calibrated_df = queries.calibrate_repeat_scores(spark, data_dir)
    assert_same_rows(
        calibrated_df.selectExpr("count(*)", f"avg({PROBA})", "avg(calibrated_proba)"),
        expected.fetchall(),
    )
