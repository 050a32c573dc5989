"""Streaming jobs that incrementally update master orders, order totals and customer features."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.incremental.feature_store import MERGED_COLUMNS, FeatureStore
from repeatlens.operators.cleaning import dated_orders, delivered_orders
from repeatlens.operators.duplicates import distinct_rows
from repeatlens.operators.orders import (
    StoredDetails,
    aggregate_order_totals,
    reconcile_payments,
)
from repeatlens.schemas import CUSTOMER_FEATURES, MASTER_ORDERS, ORDER_TOTALS
from repeatlens.sources.batch_tables import BatchTable
from repeatlens.sources.bucketed import KeyedTable
from repeatlens.streaming.base import StreamJob


class MasterOrderStream(StreamJob):
    """Appends master order rows from a stream of raw orders. Customers, items, payments and reviews are static."""

    inputs = ("raw_orders",)

    def __init__(self, spark: SparkSession, folder: str, details: StoredDetails):
        super().__init__(spark, folder)
        self._details = details
        self._master = BatchTable(spark, self.path("master_orders"), MASTER_ORDERS)

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return distinct_rows(dated_orders(delivered_orders(raw_orders)))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._master.append(batch_id, self._details.attach_to_batch(batch_df))

    def read(self) -> DataFrame:
        """Return the master order rows written so far."""
        return self._master.read()


class OrderTotalStream(StreamJob):
    """Upserts totals for orders with new records in the item or payment stream."""

    inputs = ("raw_order_items", "raw_payments")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = KeyedTable(
            spark, self.path("order_totals"), ORDER_TOTALS, "order_id"
        )

    def transform(self, raw_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
        return reconcile_payments(aggregate_order_totals(raw_items, raw_payments))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(batch_df, number=batch_id)

    def read(self) -> DataFrame:
        """Return the current totals for every order."""
        return self._totals.read()


class CustomerFeatureStream(StreamJob):
    """Merges a stream of raw orders into a feature store. Customers, items, payments and reviews are static.

    The store's ledger already detects duplicate orders and replayed batches, so the stream is stateless.
    """

    inputs = ("raw_orders",)

    def __init__(self, spark: SparkSession, folder: str, details: StoredDetails):
        super().__init__(spark, folder)
        self._details = details
        self._store = FeatureStore(spark, self.path("feature_store"))

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        return dated_orders(delivered_orders(raw_orders))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.merge(
            self._details.attach_to_batch(batch_df).select(*MERGED_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the customer features as of the latest micro-batch."""
        return self._store.features().select(*CUSTOMER_FEATURES.names)
