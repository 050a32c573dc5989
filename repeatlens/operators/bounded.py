"""Helpers for data that must fit on the driver or in one task: collected summaries, local tables and sketches."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MAX_SKETCHES = 4_096


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` above ``max_rows`` rather than truncating or running out of memory."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Spark job or a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_SKETCHES`` partitions, without a shuffle.

    Each partition yields a sketch of up to a few hundred kilobytes, and a single task has to merge them all.
    """
    return df.coalesce(MAX_SKETCHES)
