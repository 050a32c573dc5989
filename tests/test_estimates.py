"""Tests that approximate and sampled results stay within their error bounds."""

import math

import pytest

from repeatlens.operators import profiling
from repeatlens.plans.explanations import queries as explanations
from repeatlens.plans.profiling import queries
from repeatlens.plans.retention.queries import approx_at_risk_segment
from tests.comparing import assert_same_rows, get_reference_result, get_sample_data_dir


def assert_rank_within_tolerance(values, quantile, estimate):
    tolerance = 0.001 * len(values) + 1
    assert (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_approx_quartiles_are_within_rank_tolerance(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "if(id % 3 = 0, 5, hash(id)) AS x", "double('NaN') AS nothing"
    )
    x_stats, nan_stats = profiling.estimate_numeric_quartiles({"numbers": df}).collect()
    values = df.toArrow()["x"].to_numpy()
    assert (x_stats.n_values, x_stats.min_value, x_stats.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    for name, quantile in profiling.QUARTILES.items():
        assert_rank_within_tolerance(values, quantile, x_stats[name])
    assert tuple(nan_stats) == ("numbers", "nothing", 0, None, None, None, None, None)


def test_approx_categorical_summary_detects_three_percent_heavy_hitter(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "if(id % 33 = 0, 'hot', string(id)) AS a", "'' AS b", "string(NULL) AS c"
    )
    skewed_stats, blank_stats, null_stats = (
        profiling.approx_categorical_summary({"texts": df})
        .orderBy("column_name")
        .collect()
    )
    assert skewed_stats.approx_distinct == pytest.approx(193_940, rel=0.03)
    assert (skewed_stats.top_value, skewed_stats.approx_top_count) == (
        "hot",
        pytest.approx(6_061, abs=1_000),
    )
    assert tuple(blank_stats)[2:] == (200_000, 1, "", 200_000)
    assert tuple(null_stats)[2:] == (0, 0, None, None)


def test_approx_and_exact_summaries_cover_same_raw_columns(spark, messy_shop):
    common_columns = "table_name", "column_name", "n_values"
    expected_numeric = get_reference_result(messy_shop, "numeric_summary").select(
        *common_columns, "min_value", "max_value"
    )
    assert_same_rows(
        queries.approx_numeric_quartiles(spark, messy_shop).select(
            *expected_numeric.columns
        ),
        expected_numeric.fetchall(),
    )
    expected_categorical = get_reference_result(
        messy_shop, "categorical_summary"
    ).select(*common_columns, "n_distinct", "top_count")
    assert_same_rows(
        queries.approx_categorical_summary(spark, messy_shop).drop("top_value"),
        expected_categorical.fetchall(),
    )


def test_at_risk_flags_match_approx_thresholds(spark):
    flags = (
        approx_at_risk_segment(spark, get_sample_data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    [clv_threshold], [proba_threshold] = (
        flags.clv_threshold.unique(),
        flags.proba_threshold.unique(),
    )
    assert_rank_within_tolerance(flags.clv_target, 0.75, clv_threshold)
    assert_rank_within_tolerance(flags.repeat_purchase_proba, 0.3, proba_threshold)
    assert flags.at_risk.equals(
        (flags.clv_target >= clv_threshold)
        & (flags.repeat_purchase_proba <= proba_threshold)
    )


def test_sampled_importance_is_within_sampling_error(spark):
    data_dir = get_sample_data_dir("sf0.01")
    shap_pdf = explanations.shapley_values(spark, data_dir).toArrow().to_pandas()
    abs_shap = shap_pdf.shap_value.abs().groupby(shap_pdf.feature)
    estimates = explanations.approx_global_importance(spark, data_dir).collect()
    assert len(estimates) == 5
    for feature, n_sampled, estimate in estimates:
        assert n_sampled == 2_000 < abs_shap.size()[feature]
        assert estimate == pytest.approx(
            abs_shap.mean()[feature],
            abs=4 * abs_shap.std()[feature] / math.sqrt(n_sampled),
        )
