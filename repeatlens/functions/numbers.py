"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log1p, rint, try_divide
from pyspark.sql.types import DoubleType, FloatType, StructField

from repeatlens.functions.sql import identifier
from repeatlens.schemas import MONEY_TOTAL


def nan_as_null(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null. Non-floating-point columns pass through unchanged."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return (
        f"nanvl({identifier(field.name)}, NULL)" if is_float else identifier(field.name)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_money(amount: Column) -> Column:
    """Sum cent-precision doubles as decimals, so the total is exact and order-independent. Return 0 for no rows."""
    return coalesce(F.sum(amount.cast(MONEY_TOTAL)).cast("double"), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling by a power of ten, rounding half to even and scaling back."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ln(1 + e^value) without overflow. This is the log loss of a negative example with log-odds ``value``."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
