"""Read the input tables with their declared schemas. Each table is one Parquet file or folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from repeatlens.concurrency import map_concurrently
from repeatlens.schemas import (
    INPUT_TABLES,
    RAW_TABLES,
    SchemaError,
    build_schema,
    require_columns,
)
from repeatlens.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising an error if a declared column is missing or has an incompatible type.

    Undeclared columns are kept after the declared ones because they may be the only difference between two rows.
    """
    path = table_path(data_dir, name)
    expected_schema = INPUT_TABLES[name]
    df = spark.read.parquet(path)
    require_columns(df, expected_schema.names, name)
    for field in expected_schema:
        actual_type = df.schema[field.name].dataType
        if not _is_compatible_type(actual_type, field.dataType):
            raise SchemaError(
                f"{name}.{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    schema = build_schema(
        *expected_schema,
        *(field for field in df.schema if field.name not in expected_schema.names),
    )
    return df if df.schema == schema else spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(RAW_TABLES)
) -> dict[str, DataFrame]:
    """Read the named input tables concurrently. Defaults to the six raw exports."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the Parquet reader can losslessly convert ``actual`` to ``expected``."""
    if isinstance(expected, LongType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DecimalType) and isinstance(actual, DecimalType):
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual == expected
