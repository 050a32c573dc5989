"""Single-table cleaning: timestamp parsing, missing value imputation and order status filters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from repeatlens.functions.numbers import nan_as_null
from repeatlens.functions.times import parse_time
from repeatlens.operators.quantiles import compute_exact_median
from repeatlens.schemas import ORDER_DATES, PURCHASED_AT

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"


def parse_timestamps(
    df: DataFrame, columns: Iterable[str] = ORDER_DATES, time_format: str | None = None
) -> DataFrame:
    """Parse string columns as timestamps; unparseable values become null."""
    return df.withColumns({name: parse_time(name, time_format) for name in columns})


def dated_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the orders with a valid purchase timestamp, with all five date columns parsed."""
    return parse_timestamps(raw_orders).filter(isnotnull(PURCHASED_AT))


def orders_with_invalid_date(raw_orders: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`dated_orders`, with their raw values."""
    return raw_orders.filter(parse_time(PURCHASED_AT).isNull())


def filter_before_cutoff(raw_df: DataFrame, column: str, cutoff: Column) -> DataFrame:
    """Return the rows whose ``column`` parses to a timestamp strictly before ``cutoff``, with their raw values."""
    return raw_df.filter(parse_time(column) < cutoff)


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return the orders that match ``status`` exactly, including case and whitespace."""
    return orders.filter(col("order_status") == status)


def undelivered_orders(orders: DataFrame) -> DataFrame:
    """Return the rows excluded by :func:`delivered_orders`, including those with a null status."""
    return orders.filter(~col("order_status").eqNullSafe(DELIVERED))


def impute_median(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Replace null and NaN in ``column`` with its exact median, marking imputed rows in the ``flag`` column if set."""
    is_missing = expr(nan_as_null(df.schema[column])).isNull()
    imputed = when(
        is_missing, lit(compute_exact_median(df, column)).cast("double")
    ).otherwise(col(column))
    return df.withColumns(
        {column: imputed, flag: is_missing} if flag else {column: imputed}
    )


def fill_categories(products: DataFrame, value: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Fill null product categories with ``value``; empty strings are left unchanged."""
    return products.fillna({"product_category_name": value})
