"""Test helpers for comparing Spark results with independently computed reference results."""

import math
import os
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from repeatlens.plans.definitions import resolve_dependencies, read_sql_text
from repeatlens.schemas import INPUT_TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def get_reference_result(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL definition in DuckDB, caching its result and dependencies as tables for later tests."""
    connection = database(data_dir)
    for step in (*resolve_dependencies(read_sql_text(name)), name):
        connection.sql(f"CREATE TABLE IF NOT EXISTS {step} AS {read_sql_text(step)}")
    return connection.table(name)


def spark_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return the relation's column names and types in ``DataFrame.dtypes`` format."""
    types = (str(dtype).lower() for dtype in relation.types)
    return [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, types)
    ]


def assert_matches_sql(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that a DataFrame and a DuckDB relation have the same column names, types and rows."""
    assert actual.dtypes == spark_types(
        expected
    ), f"{actual.dtypes} instead of {spark_types(expected)}"
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [f"{value + 0:.6e}" for value in row if isinstance(value, float)],
    )
