"""Helpers for TIMESTAMP_NTZ columns. Nothing here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    extract,
    lit,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
)

from repeatlens.functions.sql import identifier
from repeatlens.schemas import TIMESTAMP_NTZ

# Matches exactly yyyy-MM-dd HH:mm:ss. Rejects year 0000, which is not a valid calendar year.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(column: str, time_format: str | None = None) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values or any format mismatch.

    The format is ``yyyy-MM-dd HH:mm:ss`` unless another Spark datetime pattern is given.
    """
    if time_format is None:
        quoted = identifier(column)
        return expr(
            f"CASE WHEN {quoted} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({quoted} AS timestamp_ntz) END"
        )
    utc_timestamp = try_to_timestamp(concat(column, lit(" Z")), lit(f"{time_format} X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(utc_timestamp), time_literal(datetime(1970, 1, 1))
    )


def time_literal(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal. Plain ``lit`` would interpret it in the local time zone."""
    return lit(timestamp and timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def whole_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, rather than the difference in calendar days."""
    return extract(lit("DAY"), end - start).cast("long")
