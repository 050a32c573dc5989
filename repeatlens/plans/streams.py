"""Factory functions that configure the streaming jobs from directory paths.

``data_dir`` contains the static tables. Each function returns a job that writes its output and checkpoints to
``output_dir``; start it by calling :meth:`StreamJob.follow` on the landing directory.
"""

from pyspark.sql import SparkSession

from repeatlens.operators.orders import DETAIL_TABLES, OrderDetails, StoredDetails
from repeatlens.plans.loading import load_served_customers
from repeatlens.sources.tables import read_tables
from repeatlens.streaming.attribution import EmailAttributionStream
from repeatlens.streaming.ingest import CsvIngestStream
from repeatlens.streaming.lookups import LookupStream
from repeatlens.streaming.orders import (
    CustomerFeatureStream,
    MasterOrderStream,
    OrderTotalStream,
)


def csv_ingest(spark: SparkSession, output_dir: str) -> CsvIngestStream:
    """Ingest CSV files exactly once into six typed tables and a quarantine table."""
    return CsvIngestStream(spark, output_dir)


def order_totals(spark: SparkSession, output_dir: str) -> OrderTotalStream:
    """Incrementally update each order's item and payment totals from two independent streams."""
    return OrderTotalStream(spark, output_dir)


def master_orders(
    spark: SparkSession, data_dir: str, output_dir: str
) -> MasterOrderStream:
    """Clean and enrich orders as they arrive, and append them to the master table."""
    return MasterOrderStream(spark, output_dir, _load_order_details(spark, data_dir))


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str
) -> CustomerFeatureStream:
    """Incrementally update the customer features as orders arrive."""
    return CustomerFeatureStream(
        spark, output_dir, _load_order_details(spark, data_dir)
    )


def lookup_responses(
    spark: SparkSession, data_dir: str, output_dir: str
) -> LookupStream:
    """Score all customers up front, then respond to each lookup request exactly once."""
    return LookupStream(spark, output_dir, load_served_customers(spark, data_dir))


def email_attribution(spark: SparkSession, output_dir: str) -> EmailAttributionStream:
    """Attribute each order to the retention email that preceded it, regardless of arrival order."""
    return EmailAttributionStream(spark, output_dir)


def _load_order_details(spark: SparkSession, data_dir: str) -> StoredDetails:
    return OrderDetails.prepare(read_tables(spark, data_dir, DETAIL_TABLES)).stored()
