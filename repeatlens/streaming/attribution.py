"""Streaming attribution of orders to retention emails, handling out-of-order arrival of sends and orders."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.concurrency import run_concurrently
from repeatlens.operators.attribution import (
    attributable_orders,
    orders_in_attribution_window,
    sent_emails,
    with_last_touch_attribution,
)
from repeatlens.operators.duplicates import distinct_rows
from repeatlens.operators.skew import filter_by_keys
from repeatlens.schemas import (
    CREDITABLE_ORDERS,
    CUSTOMER_KEY,
    EMAIL_CREDITS,
    SENT_EMAILS,
)
from repeatlens.sources.bucketed import BucketedTable, KeyedTable
from repeatlens.sources.scratch import materialize
from repeatlens.streaming.base import StreamJob


class EmailAttributionStream(StreamJob):
    """Upserts attributions for new orders and for earlier orders that may be reattributed to a late-arriving send.

    A stream-stream join cannot retract an attribution, so both inputs are stored in tables bucketed by customer. Each
    micro-batch reads only its own customers' buckets, as of the previous batch, which makes replays idempotent.
    """

    inputs = ("campaign_sends", "later_orders")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._emails = BucketedTable(
            spark, self.path("emails"), SENT_EMAILS, CUSTOMER_KEY
        )
        self._orders = BucketedTable(
            spark, self.path("orders"), CREDITABLE_ORDERS, CUSTOMER_KEY
        )
        self._credits = KeyedTable(
            spark, self.path("credits"), EMAIL_CREDITS, "order_no"
        )

    def transform(
        self, campaign_sends: DataFrame, later_orders: DataFrame
    ) -> DataFrame:
        emails = distinct_rows(sent_emails(campaign_sends), "send_id")
        return emails.unionByName(
            distinct_rows(attributable_orders(later_orders), "order_no"),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_emails = batch_df.filter("send_id IS NOT NULL").select(*SENT_EMAILS.names)
        new_orders = batch_df.filter("order_no IS NOT NULL").select(
            *CREDITABLE_ORDERS.names
        )
        run_concurrently(
            self.spark,
            lambda: self._credits.upsert(
                self._changed_credits(new_orders, new_emails, batch_id), number=batch_id
            ),
            lambda: self._emails.write(batch_id, new_emails),
            lambda: self._orders.write(
                batch_id, new_orders.dropna(subset=CUSTOMER_KEY)
            ),
        )

    def read(self) -> DataFrame:
        """Return every delivered order processed so far, with the send it is currently attributed to."""
        return self._credits.read()

    def _changed_credits(
        self, new_orders: DataFrame, new_emails: DataFrame, batch_id: int
    ) -> DataFrame:
        affected_orders = orders_in_attribution_window(
            self._orders.read(new_emails, before=batch_id), new_emails
        )
        orders = materialize(new_orders.unionByName(affected_orders))
        emails = self._emails.read(orders, before=batch_id).unionByName(new_emails)
        return with_last_touch_attribution(
            orders, filter_by_keys(emails, orders, CUSTOMER_KEY)
        )
