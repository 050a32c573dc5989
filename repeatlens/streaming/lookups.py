"""Serve a stream of customer lookup requests."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.operators.serving import (
    CUSTOMER_ROUTE,
    lookup_customers,
    get_route_requests,
)
from repeatlens.schemas import CUSTOMER_KEY, LOOKUP_RESPONSES
from repeatlens.sources.batch_tables import BatchTable
from repeatlens.sources.bucketed import LookupTable
from repeatlens.streaming.base import StreamJob


class LookupStream(StreamJob):
    """Appends one response per request, using a scored table that is written once and bucketed by customer."""

    inputs = ("lookup_requests",)

    def __init__(self, spark: SparkSession, folder: str, scored_customers: DataFrame):
        super().__init__(spark, folder)
        self._scored = LookupTable(scored_customers, CUSTOMER_KEY)
        self._responses = BatchTable(spark, self.path("responses"), LOOKUP_RESPONSES)

    def transform(self, requests: DataFrame) -> DataFrame:
        return get_route_requests(requests, CUSTOMER_ROUTE)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._responses.append(
            batch_id, lookup_customers(self._scored.near(batch_df), batch_df)
        )

    def read(self) -> DataFrame:
        """Return the responses written so far."""
        return self._responses.read()
