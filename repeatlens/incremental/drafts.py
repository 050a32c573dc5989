"""Persisted email drafts, which avoid slow and costly repeat calls to the text writer."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from repeatlens.operators.messaging import TextWriter, with_email
from repeatlens.schemas import CUSTOMER_KEY, EMAIL_DRAFTS
from repeatlens.sources.bucketed import KeyedTable
from repeatlens.sources.scratch import materialize

DRAFTS_PER_BATCH = 20_000


class DraftStore:
    """A table with one row per customer, holding an email draft or the error from the latest generation attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self._drafts = KeyedTable(spark, path, EMAIL_DRAFTS, CUSTOMER_KEY)

    def read(self, customers: DataFrame | None = None) -> DataFrame:
        """Return the stored drafts, optionally filtered to ``customers``."""
        return self._drafts.read(keys=customers)

    def draft_missing(
        self,
        customers: DataFrame,
        writer: TextWriter,
        concurrency: int | None = None,
        drafts_per_wave: int = DRAFTS_PER_BATCH,
    ) -> int:
        """Generate drafts for the scored ``customers`` with no stored email, and return the number of such customers.

        Drafts are saved in batches, so an interruption loses about ``drafts_per_wave`` regardless of segment size.
        ``concurrency`` limits in-flight calls and defaults to one per core.
        """
        completed = self.read().filter("retention_email IS NOT NULL")
        pending = materialize(customers.join(completed, CUSTOMER_KEY, "left_anti"))
        n_pending = pending.count()
        n_batches = math.ceil(n_pending / drafts_per_wave)
        pending = pending.withColumn(
            "wave", pmod(F.hash(CUSTOMER_KEY), lit(max(n_batches, 1)))
        )
        if n_batches > 1:
            pending = materialize(pending.repartition("wave"), partition_by=["wave"])
        concurrency = (
            concurrency or customers.sparkSession.sparkContext.defaultParallelism
        )
        for batch_id in range(n_batches):
            batch = pending.filter(col("wave") == batch_id)
            self._drafts.upsert(with_email(batch, writer, concurrency))
        return n_pending
