"""Streaming ingestion of CSV deliveries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from repeatlens.concurrency import map_concurrently
from repeatlens.schemas import CSV_FILES, build_schema
from repeatlens.sources import csv_exports
from repeatlens.sources.batch_tables import BatchTable
from repeatlens.sources.csv_records import parse_csv_records
from repeatlens.sources.scratch import materialize
from repeatlens.streaming.base import StreamJob

_RECEIVED_FILES_SCHEMA = build_schema(
    CSV_FILES["file_id"], CSV_FILES["table_name"], CSV_FILES["exported_at"]
)
_COUNT_COLUMNS = (
    "n_files",
    "n_rejected_files",
    "n_rows",
    "n_keys",
    "n_rejected_records",
)


class CsvIngestStream(StreamJob):
    """Ingests each delivered file exactly once, appending valid records to six typed tables and quarantining rejects."""

    inputs = ("csv_files",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schemas = {
            **csv_exports.TYPED_TABLES,
            "quarantine": csv_exports.QUARANTINE,
            "received_files": _RECEIVED_FILES_SCHEMA,
        }
        self._tables = {
            name: BatchTable(spark, self.path(name), schema)
            for name, schema in schemas.items()
        }

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return csv_exports.deduplicate_deliveries(deliveries)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(
            csv_exports.validate_records(parse_csv_records(batch_df))
        )
        outputs = {
            name: csv_exports.build_typed_table(validated, name)
            for name in csv_exports.TYPED_TABLES
        }
        outputs |= {
            "quarantine": csv_exports.build_quarantine(validated),
            "received_files": batch_df,
        }
        map_concurrently(
            self.spark,
            lambda name: self._tables[name].append(batch_id, outputs[name]),
            outputs,
        )

    def read(self, name: str) -> DataFrame:
        """Read one of the six typed tables, ``quarantine`` or ``received_files``."""
        return self._tables[name].read()

    def summary(self) -> DataFrame:
        """Count files, rejected files, rows, distinct keys and rejected records per table from the written output."""
        partial_counts = [
            self.read("received_files").selectExpr("table_name", "1 AS n_files"),
            self.read("quarantine").selectExpr(
                "table_name",
                "int(record IS NULL) AS n_rejected_files",
                "int(record IS NOT NULL) AS n_rejected_records",
            ),
            *(
                self.read(name).selectExpr(
                    f"'{name}' AS table_name",
                    "count(*) AS n_rows",
                    f"count(DISTINCT {schema.names[0]}) AS n_keys",
                )
                for name, schema in csv_exports.TYPED_TABLES.items()
            ),
        ]
        all_counts = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_counts,
        )
        totals = all_counts.groupBy("table_name").agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
        )
        return totals.filter("n_files > 0")
