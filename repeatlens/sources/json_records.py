"""Read and write JSON Lines for clients that do not support Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

from repeatlens.schemas import STRING, build_schema
from repeatlens.sources.stages import read_stage, write_stage


def write_json_records(df: DataFrame, path: str, schema: StructType) -> None:
    """Write the ``schema`` columns as JSON Lines, in schema order. Null fields are written explicitly."""
    record = to_json(struct(*schema.names), {"ignoreNullFields": "false"})
    write_stage(df.select(record.alias("json_record")), path, "text")


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each line as raw ``json_record`` text followed by its parsed fields. A malformed record fails the job."""
    lines = read_stage(spark, path, build_schema(json_record=STRING), "text")
    parsed = lines.withColumn(
        "fields", from_json("json_record", schema, {"mode": "FAILFAST"})
    )
    return parsed.select("json_record", "fields.*")
