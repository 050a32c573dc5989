"""Format numbers as strings with a decimal point, no thousands separator, no exponent, and ``nan`` for null."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, concat, isnan, lit, when

from repeatlens.schemas import STRING


def format_fixed(value: Column, decimals: int, plus_sign: bool = False) -> Column:
    """Format ``value`` with a fixed number of decimals, rounding its exact binary value half to even.

    A negative number keeps its sign even if it rounds to zero. Zero itself is unsigned.
    """
    value = value.cast("double")
    abs_value = F.abs(value)
    digits = call_function("format_number", abs_value, lit(f"{0:.{decimals}f}"))
    # The JVM treats half a unit in the last place (0.0005 at 3 decimals) as an exact tie, though no double equals it.
    half_unit = float(f"5e-{decimals + 1}")
    digits = when(abs_value == half_unit, f"{half_unit:.{decimals}f}").otherwise(digits)
    sign = when(value < 0, "-").when(value > 0, "+" if plus_sign else "").otherwise("")
    return when(value.isNull() | isnan(value), "nan").otherwise(concat(sign, digits))


def format_money(value: Column) -> Column:
    """Format ``value`` as a currency amount, e.g. ``R$1330.00``."""
    return concat(lit("R$"), format_fixed(value, 2))


def with_unit(text: Column, unit: str) -> Column:
    """Append ``unit`` to ``text``."""
    return concat(text, lit(unit))


def format_shortest_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest decimal that round-trips to the same double, with at least one decimal place.

    Casting to string is not enough: it can use scientific notation, and before Java 19 it is not always the shortest.
    """

    @arrow_udf(STRING)
    def shortest_decimal(values: pa.Array) -> pa.Array:
        numbers = values.to_numpy(zero_copy_only=False)
        return pa.array(
            [np.format_float_positional(number, trim="0") for number in numbers],
            pa.string(),
        )

    return shortest_decimal(value.cast("double"))
