"""CSV ingestion and JSON export of scored customers."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.plans import stages
from repeatlens.plans.loading import load_served_customers
from repeatlens.schemas import CUSTOMER_KEY, SERVED_CUSTOMER
from repeatlens.sources.csv_exports import (
    validate_records,
    deduplicate_deliveries,
    build_typed_table,
)
from repeatlens.sources.csv_records import parse_csv_records, read_csv_records
from repeatlens.sources.json_records import read_json_records, write_json_records
from repeatlens.sources.tables import read_table
from repeatlens.sources.workspace import Workspace


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ``csv_files`` into six typed tables and a quarantine table, and return a per-file summary."""
    records_df = parse_csv_records(
        deduplicate_deliveries(read_table(spark, data_dir, "csv_files"))
    )
    _, file_summary_df = stages.load_exports(Workspace(spark, output_dir), records_df)
    return file_summary_df


def read_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the delivered review files, preserving their free text."""
    deliveries_df = read_table(spark, data_dir, "csv_files").filter(
        "table_name = 'raw_reviews'"
    )
    validated_df = validate_records(
        parse_csv_records(deduplicate_deliveries(deliveries_df))
    )
    return build_typed_table(validated_df, "raw_reviews", with_file_id=True).drop(
        "extra_columns"
    )


def clean_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a directory of CSV exports and write the master table as CSV, quarantining rejected records."""
    workspace = Workspace(spark, output_dir)
    tables, _ = stages.load_exports(workspace, read_csv_records(spark, csv_dir))
    return stages.write_master(workspace, tables, "csv")


def scored_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every scored customer as a JSON record, then read the records back and return them."""
    path = Workspace(spark, output_dir).path("scored_json_records")
    write_json_records(load_served_customers(spark, data_dir), path, SERVED_CUSTOMER)
    return read_json_records(spark, path, SERVED_CUSTOMER).select(
        CUSTOMER_KEY, "json_record", *SERVED_CUSTOMER.names[1:]
    )
