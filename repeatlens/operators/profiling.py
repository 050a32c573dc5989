"""Data profiling: table shapes, missing values, duplicates and column distributions.

Most functions take a mapping of table names to DataFrames and return one row per table and column. Scans are shared
across all columns of a table.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, isnotnull
from pyspark.sql.types import DataType, NumericType, StringType

from repeatlens.functions.numbers import nan_as_null
from repeatlens.functions.sql import (
    Expressions,
    identifier,
    inline_rows,
    string_literal,
    aliased_columns,
)
from repeatlens.operators.bounded import coalesce_for_sketches, create_local_dataframe
from repeatlens.operators.duplicates import COPY_COUNT_COLUMN, count_copies
from repeatlens.operators.quantiles import compute_series_quantiles
from repeatlens.operators.ranking import with_rank
from repeatlens.schemas import DOUBLE, INT, STRING, build_schema

Tables = Mapping[str, DataFrame]

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# These sketch sizes limit the error to 0.01% for ranks, about 1% for distinct counts and 0.2% for frequencies.
QUANTILE_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 15
FREQUENT_VALUES_TRACKED = 1_500

_COLUMN_ID_SCHEMA = build_schema(table_name=STRING, column_name=STRING)


class _ProfiledColumn(NamedTuple):
    """A column to profile. ``series`` is its index across all tables; ``value`` is SQL that is null when missing."""

    series: int
    table: str
    name: str
    value: str


def build_table_overview(tables: Tables) -> DataFrame:
    """Return each column's position, data type and non-null count, with its table's row and column counts."""

    def build_metric_exprs(column: _ProfiledColumn) -> Expressions:
        schema = tables[column.table].schema
        return {
            "column_no": schema.names.index(column.name) + 1,
            "data_type": string_literal(schema[column.name].dataType.simpleString()),
            "n_rows": "count(*)",
            "n_columns": len(schema),
            "n_non_null": f"count({column.value})",
        }

    return _profile_columns(tables, DataType, build_metric_exprs)


def count_nulls(tables: Tables, only_affected: bool = False) -> DataFrame:
    """Count null or NaN values per column. If ``only_affected`` is set, omit columns that have none."""
    counts_df = _profile_columns(
        tables,
        DataType,
        lambda column: {"n_missing": f"count(*) - count({column.value})"},
    )
    return counts_df.filter("n_missing > 0") if only_affected else counts_df


def count_duplicates(tables: Tables) -> DataFrame:
    """Count the total rows and exact duplicate rows in each table."""
    agg_exprs = {
        "n_rows": f"coalesce(sum({COPY_COUNT_COLUMN}), 0)",
        "n_duplicates": f"coalesce(sum({COPY_COUNT_COLUMN} - 1), 0)",
    }
    return _union_by_name(
        count_copies(tables[name]).agg(
            *aliased_columns(table_name=string_literal(name), **agg_exprs)
        )
        for name in tables
    )


def numeric_summary(tables: Tables) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    columns = _get_columns_by_type(tables, NumericType)
    probabilities = {column.series: list(QUARTILES.values()) for column in columns}
    quartiles = compute_series_quantiles(
        _unpivot_columns(tables, columns, DOUBLE), probabilities
    )

    def build_metric_exprs(column: _ProfiledColumn) -> Expressions:
        value_expr = f"double({column.value})"
        quartile_literals = (
            "double(NULL)" if quartile is None else f"double('{quartile!r}')"
            for quartile in quartiles[column.series]
        )
        return {
            "n_values": f"count({value_expr})",
            "mean": f"avg({value_expr})",
            "std": f"stddev_samp({value_expr})",
            "min_value": f"min({value_expr})",
            **dict(zip(QUARTILES, quartile_literals)),
            "max_value": f"max({value_expr})",
        }

    return _profile_columns(tables, NumericType, build_metric_exprs)


def estimate_numeric_quartiles(
    tables: Tables, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of each numeric column in a single scan.

    The relative rank error of the quartiles is at most 1 / ``accuracy``.
    """

    def build_metric_exprs(column: _ProfiledColumn) -> Expressions:
        value_expr = f"double({column.value})"
        quartiles_expr = f"percentile_approx({value_expr}, array{tuple(QUARTILES.values())}, {accuracy})"
        return {
            "n_values": f"count({value_expr})",
            "min_value": f"min({value_expr})",
            **{name: f"{quartiles_expr}[{i}]" for i, name in enumerate(QUARTILES)},
            "max_value": f"max({value_expr})",
        }

    return _profile_columns(
        _prepare_for_sketching(tables), NumericType, build_metric_exprs
    )


def categorical_summary(tables: Tables) -> DataFrame:
    """Return the non-null count, distinct count and mode of each string column. Ties use the smallest value."""
    columns = _get_columns_by_type(tables, StringType)
    frequencies_df = (
        _unpivot_columns(tables, columns, STRING)
        .groupBy("series", "value")
        .agg(count("*").alias("n"))
    )
    mode_expr = "min(struct(-n AS rarity, value))"
    agg_exprs = aliased_columns(
        n_values="sum(n)",
        n_distinct="count(*)",
        top_value=f"{mode_expr}.value",
        top_count=f"-{mode_expr}.rarity",
    )
    return _join_column_metadata(
        columns, frequencies_df.groupBy("series").agg(*agg_exprs)
    ).fillna(0, ["n_values", "n_distinct"])


def approx_categorical_summary(tables: Tables) -> DataFrame:
    """Estimate the distinct count and mode of each string column. Only fixed-size sketches are shuffled.

    ``top_value`` may be null if no value is frequent enough.
    """
    columns = _get_columns_by_type(tables, StringType)
    mode_expr = f"get(approx_top_k(value, 1, {FREQUENT_VALUES_TRACKED}), 0)"
    agg_exprs = aliased_columns(
        n_values="count(*)",
        # Hash the values first because the HLL sketch ignores empty strings.
        approx_distinct=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}))",
        top_value=f"{mode_expr}.item",
        approx_top_count=f"{mode_expr}.count",
    )
    summary_df = (
        _unpivot_columns(_prepare_for_sketching(tables), columns, STRING)
        .groupBy("series")
        .agg(*agg_exprs)
    )
    return _join_column_metadata(columns, summary_df).fillna(
        0, ["n_values", "approx_distinct"]
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value and rank by descending frequency, breaking ties by ascending value."""
    counts_df = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("n_rows"))
    )
    return with_rank(counts_df, [desc("n_rows"), column]).select(
        column, "n_rows", "rank"
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the count and proportion of each class present in a 0/1 label column."""

    def build_metric_exprs(class_value: int) -> Expressions:
        class_count = f"count_if({identifier(label)} = {class_value})"
        return {
            label: class_value,
            "n_customers": class_count,
            "share": f"try_divide({class_count}, count(*))",
        }

    return df.select(inline_rows(map(build_metric_exprs, (0, 1)))).filter(
        "n_customers > 0"
    )


def preview_rows(df: DataFrame, order_by: Column | str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by a unique column. Unlike ``limit`` alone, this is deterministic."""
    return df.orderBy(order_by).limit(n_rows)


def _prepare_for_sketching(tables: Tables) -> Tables:
    return {name: coalesce_for_sketches(df) for name, df in tables.items()}


def _get_columns_by_type(tables: Tables, data_type: type) -> list[_ProfiledColumn]:
    fields = [
        (table, field)
        for table in tables
        for field in tables[table].schema
        if isinstance(field.dataType, data_type)
    ]
    return [
        _ProfiledColumn(series, table, field.name, nan_as_null(field))
        for series, (table, field) in enumerate(fields)
    ]


def _profile_columns(
    tables: Tables,
    data_type: type,
    build_metric_exprs: Callable[[_ProfiledColumn], Expressions],
) -> DataFrame:
    """Return one row of aggregates per column of type ``data_type``, even if its table is empty."""

    def build_row(column: _ProfiledColumn) -> Expressions:
        return {
            "table_name": string_literal(column.table),
            "column_name": string_literal(column.name),
            **build_metric_exprs(column),
        }

    return _build_row_per_column(
        tables, _get_columns_by_type(tables, data_type), build_row
    )


def _unpivot_columns(
    tables: Tables, columns: Sequence[_ProfiledColumn], value_type: DataType
) -> DataFrame:
    """Unpivot the columns into ``(series, value)`` rows, dropping missing values."""

    def build_row(column: _ProfiledColumn) -> Expressions:
        return {
            "series": column.series,
            "value": f"CAST({column.value} AS {value_type.simpleString()})",
        }

    return _build_row_per_column(tables, columns, build_row).filter("value IS NOT NULL")


def _build_row_per_column(
    tables: Tables,
    columns: Sequence[_ProfiledColumn],
    build_row: Callable[[_ProfiledColumn], Expressions],
) -> DataFrame:
    columns_by_table = groupby(columns, key=lambda column: column.table)
    return _union_by_name(
        tables[table].select(inline_rows(map(build_row, table_columns)))
        for table, table_columns in columns_by_table
    )


def _join_column_metadata(
    columns: Sequence[_ProfiledColumn], summary_df: DataFrame
) -> DataFrame:
    """Replace each series ID with its table and column names. Columns with no values get a row of null metrics."""
    metadata_rows = [(column.table, column.name, column.series) for column in columns]
    metadata_df = create_local_dataframe(
        summary_df.sparkSession,
        metadata_rows,
        build_schema(*_COLUMN_ID_SCHEMA, series=INT),
    )
    return metadata_df.join(summary_df, "series", "left").drop("series")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
