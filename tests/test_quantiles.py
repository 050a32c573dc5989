"""Tests for exact quantiles, using NumPy as the reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.operators.quantiles import compute_exact_median, compute_exact_quantiles
from repeatlens.schemas import DOUBLE, build_schema

LEVELS = [0, 0.1, 0.25, 0.3, 0.5, 0.75, 1]
_rng = np.random.default_rng(1)
DISTRIBUTIONS = {
    "both signs": _rng.normal(size=20_000),
    "cents with a long tail": np.round(_rng.lognormal(4, 2, 20_000), 2),
    "a third on one value": np.where(
        _rng.random(20_000) < 1 / 3, 0.5, _rng.random(20_000)
    ),
    "neighbouring doubles beside an outlier": np.append(
        1 + np.arange(5_000) * 2.0**-52, 1.005
    ),
    "the whole range": _rng.choice([-1, 1], 5_000)
    * 10.0 ** _rng.uniform(-300, 300, 5_000),
}


def make_values_df(spark, values):
    return create_local_dataframe(spark, zip(values), build_schema(x=DOUBLE))


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_quantiles_match_numpy(spark, name):
    values = DISTRIBUTIONS[name]
    actual = compute_exact_quantiles(make_values_df(spark, values), {"x": LEVELS})["x"]
    assert actual == pytest.approx(list(np.quantile(values, LEVELS)), rel=1e-11, abs=0)


def test_median_of_adjacent_doubles_is_exact(spark):
    values = DISTRIBUTIONS["neighbouring doubles beside an outlier"]
    assert (
        compute_exact_median(make_values_df(spark, values), "x")
        == np.sort(values)[2_500]
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0, 1.001]),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_match_numpy_for_arbitrary_small_inputs(spark, values):
    actual = compute_exact_quantiles(make_values_df(spark, values), {"x": LEVELS})["x"]
    assert actual == pytest.approx(list(np.quantile(values, LEVELS)), abs=1e-7)


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    values = [0.0] * 4 + [1e18] * 27
    assert compute_exact_quantiles(make_values_df(spark, values), {"x": [0.1]}) == {
        "x": [0.0]
    }


def test_median_ignores_null_and_nan_but_includes_infinities(spark):
    assert (
        compute_exact_median(make_values_df(spark, [None, math.nan, 1.0, 4.0]), "x")
        == 2.5
    )
    assert (
        compute_exact_median(
            make_values_df(spark, [-math.inf, 2.0, 3.0, math.inf, math.inf]), "x"
        )
        == 3.0
    )
    assert compute_exact_median(make_values_df(spark, [None, math.nan]), "x") is None


def test_rejects_out_of_range_quantile_levels(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_exact_quantiles(make_values_df(spark, [1.0]), {"x": [75]})
