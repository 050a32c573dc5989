"""Tests for timestamp, numeric and string formatting column expressions."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from repeatlens.functions.formatting import (
    format_fixed,
    format_money,
    format_shortest_decimal,
)
from repeatlens.functions.numbers import round_half_even, softplus, sum_money
from repeatlens.functions.times import parse_time, time_literal, whole_days
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.schemas import DOUBLE, STRING, build_schema
from tests.shops import INVALID_TIMESTAMPS


def evaluate_expression(spark, expression, values, data_type=DOUBLE):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), build_schema(x=data_type))
        .select(expression)
        .collect()
    ]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid_timestamps = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
    ]
    parsed = evaluate_expression(
        spark, parse_time("x"), [*valid_timestamps, *INVALID_TIMESTAMPS], STRING
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid_timestamps),
        *[None] * len(INVALID_TIMESTAMPS),
    ]


def test_parse_time_with_custom_format_preserves_wall_clock_time(spark):
    parsed = evaluate_expression(
        spark,
        parse_time("x", "dd/MM/yyyy HH:mm"),
        ["10/03/2024 02:30", "2024-03-10", None],
        STRING,
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30), None, None]


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-01 23:00", "2024-01-03 01:00", 1),
        ("2024-03-09 02:30", "2024-03-10 02:30", 1),
        ("2024-03-10 02:30", "2024-03-11 02:45", 1),
        ("2024-11-02 12:00", "2024-11-03 11:30", 0),
        ("2020-01-01 00:00", "2024-01-01 00:00", 1461),
    ],
)
def test_whole_days_counts_full_24_hour_wall_clock_periods(spark, start, end, days):
    elapsed_days = whole_days(
        time_literal(datetime.fromisoformat(start)),
        time_literal(datetime.fromisoformat(end)),
    )
    assert evaluate_expression(spark, elapsed_days, [0.0]) == [days]


@pytest.mark.parametrize("decimals", [0, 1, 2, 3])
def test_format_fixed_rounds_exact_binary_value(spark, decimals):
    rng = random.Random(decimals)
    values = [step / 2000 for step in range(-4000, 4000)] + [
        rng.uniform(-1e9, 1e9) for _ in range(2000)
    ]
    values += [
        10.25,
        1234567.125,
        1e12 + 0.5,
        -1e-9,
        1e-300,
        math.nextafter(0.0005, 0),
        math.nextafter(0.0005, 1),
    ]
    assert evaluate_expression(spark, format_fixed(col("x"), decimals), values) == [
        f"{value:.{decimals}f}" for value in values
    ]


def test_fixed_point_formatting_handles_signs_and_missing_values(spark):
    formatted = evaluate_expression(
        spark,
        format_fixed(col("x"), 3, plus_sign=True),
        [1e-9, -1e-9, 0.0, -0.0, None, math.nan],
    )
    assert formatted == ["+0.000", "-0.000", "0.000", "0.000", "nan", "nan"]
    assert evaluate_expression(spark, format_money(col("x")), [1330.0, -2.5]) == [
        "R$1330.00",
        "R$-2.50",
    ]


def test_format_shortest_decimal_avoids_scientific_notation(spark):
    formatted = evaluate_expression(
        spark,
        format_shortest_decimal(col("x")),
        [5.0, 13 / 3, 0.0002, 12345678.0, None],
    )
    assert formatted == ["5.0", "4.333333333333333", "0.0002", "12345678.0", "nan"]


def test_round_half_even_matches_numpy(spark):
    values = [step / 1000 for step in range(-5000, 5000)]
    assert evaluate_expression(spark, round_half_even(col("x"), 2), values) == list(
        np.round(values, 2)
    )


def test_sum_money_is_exact(spark):
    assert evaluate_expression(spark, sum_money(col("x")), [0.1, 0.2, None]) == [0.3]
    assert evaluate_expression(spark, sum_money(col("x")), []) == [0.0]


def test_softplus_does_not_overflow(spark):
    assert evaluate_expression(
        spark, softplus(col("x")), [-1000.0, 0.0, 1000.0]
    ) == pytest.approx([0, math.log(2), 1000])
