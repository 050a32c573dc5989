"""Tests for profiling arbitrary tables that do not match the declared schemas."""

import math

import pytest

from repeatlens.operators import profiling
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.schemas import DOUBLE, STRING, build_schema
from tests.comparing import assert_same_rows

TABLE = "owner's"
NUMBER = "a.b `c`"
TEXT = "back\\slash's"


@pytest.fixture
def tables(spark):
    rows = [(1.0, "x"), (1.0, "x"), (4.0, ""), (math.nan, None)]
    return {
        TABLE: create_local_dataframe(
            spark, rows, build_schema(**{NUMBER: DOUBLE, TEXT: STRING})
        )
    }


def test_supports_special_characters_in_table_and_column_names(tables):
    assert_same_rows(
        profiling.count_nulls(tables), [(TABLE, NUMBER, 1), (TABLE, TEXT, 1)]
    )
    assert_same_rows(profiling.count_duplicates(tables), [(TABLE, 4, 1)])
    assert_same_rows(
        profiling.numeric_summary(tables),
        [(TABLE, NUMBER, 3, 2.0, 3**0.5, 1.0, 1.0, 1.0, 2.5, 4.0)],
    )
    for summarize in (
        profiling.categorical_summary,
        profiling.approx_categorical_summary,
    ):
        assert_same_rows(summarize(tables), [(TABLE, TEXT, 3, 2, "x", 2)])


def test_quartiles_support_infinite_values(spark):
    df = create_local_dataframe(
        spark,
        zip([-math.inf, -math.inf, 1e-300, math.inf, math.inf]),
        build_schema(x=DOUBLE),
    )
    quartiles_df = profiling.numeric_summary({"numbers": df}).select(
        *profiling.QUARTILES
    )
    assert tuple(quartiles_df.first()) == (-math.inf, 1e-300, math.inf)
