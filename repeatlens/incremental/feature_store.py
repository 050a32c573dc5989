"""Customer features, updated incrementally by merging in new orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from repeatlens.operators.features import (
    MASTER_COLUMNS,
    TOTAL_AGGREGATES,
    build_features_from_totals,
)
from repeatlens.operators.sieve import split_by_bloom_filter
from repeatlens.schemas import (
    CLEAN_ORDERS,
    CUSTOMER_KEY,
    CUSTOMER_FEATURES,
    CUSTOMER_TOTALS,
    LONG,
    STRING,
    build_schema,
)
from repeatlens.sources import files
from repeatlens.sources.batch_tables import BatchTable
from repeatlens.sources.bucketed import BucketedTable, KeyedTable, semi_join_keys
from repeatlens.sources.scratch import ID_CODEC, materialize

# Amounts are counted once per order row. Frequency is counted once per order id, which distinct rows may share.
_ORDER_COLUMNS = (CUSTOMER_KEY, *CLEAN_ORDERS.names)
_ORDER_KEYS = (CUSTOMER_KEY, "order_id")
# The master table columns that a merge reads.
MERGED_COLUMNS = tuple(dict.fromkeys((*_ORDER_COLUMNS, *MASTER_COLUMNS)))

_LEDGER_SCHEMA = build_schema(*CLEAN_ORDERS, CUSTOMER_TOTALS[CUSTOMER_KEY])
_TOTALS_SCHEMA = build_schema(*CUSTOMER_TOTALS, first_merge=LONG, last_merge=LONG)
_PUBLISHED_SCHEMA = build_schema(*CUSTOMER_FEATURES, merge_action=STRING)
# Aggregate functions for combining partial totals. Unlisted columns are summed.
_MERGE_AGGREGATES = {
    "first_purchase": "min",
    "last_purchase": "max",
    "first_merge": "min",
    "last_merge": "max",
}


class FeatureStore:
    """Running totals per customer, from which features can be derived at any time.

    Means cannot be merged, and day counts and imputed review scores change with every new order. The store therefore
    holds sums, counts and min/max values, and a merge upserts them for the affected customers. A ledger of processed
    orders makes it safe for increments to overlap, arrive late or be replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = BucketedTable(
            spark, files.join_path(path, "ledger"), _LEDGER_SCHEMA, "order_id"
        )
        self._totals = KeyedTable(
            spark, files.join_path(path, "totals"), _TOTALS_SCHEMA, CUSTOMER_KEY
        )
        self._published = BatchTable(
            spark, files.join_path(path, "features"), _PUBLISHED_SCHEMA
        )

    def merge(self, master_df: DataFrame) -> bool:
        """Merge unprocessed orders into the totals and return whether there were any.

        ``master_df`` is scanned once, and all master rows for an order row must arrive in the same call. The totals are
        written last: until they commit, readers see the previous state and the next merge overwrites partial output.
        """
        batch_id = self._totals.next_batch()
        orders = materialize(
            master_df.groupBy(*_ORDER_COLUMNS).agg(*map(expr, TOTAL_AGGREGATES)),
            codec=ID_CODEC,
        )
        new_orders, new_order_keys = (
            self._uncounted(orders, batch_id)
            if batch_id
            else (orders, _distinct_order_keys(orders))
        )
        if new_orders.isEmpty():
            return False
        self._ledger.write(batch_id, new_orders)

        deltas = (
            new_orders.withColumn("frequency", lit(0))
            .unionByName(
                new_order_keys.withColumn("frequency", lit(1)), allowMissingColumns=True
            )
            .selectExpr(
                *CUSTOMER_TOTALS.names,
                f"{batch_id} AS first_merge",
                f"{batch_id} AS last_merge",
            )
        )
        agg_exprs = (
            expr(f"{_MERGE_AGGREGATES.get(name, 'sum')}({name}) AS {name}")
            for name in _TOTALS_SCHEMA.names[1:]
        )
        updated_totals = (
            self._totals.read(keys=new_orders)
            .unionByName(deltas)
            .groupBy(CUSTOMER_KEY)
            .agg(*agg_exprs)
        )
        self._totals.upsert(updated_totals, number=batch_id)
        return True

    def features(self) -> DataFrame:
        """Compute features from the current totals, with the latest merge's ``merge_action`` for each customer."""
        latest_batch_id = self._totals.next_batch() - 1
        action_sql = f"CASE {latest_batch_id} WHEN first_merge THEN 'inserted' WHEN last_merge THEN 'updated' ELSE 'carried' END"
        totals = self._totals.read().selectExpr(
            *CUSTOMER_TOTALS.names, f"{action_sql} AS merge_action"
        )
        return build_features_from_totals(totals).table

    def publish(self) -> DataFrame:
        """Write a snapshot of :meth:`features` alongside the previous one, and return the written rows."""
        batch_id = self._totals.next_batch()
        if not self._published.has_batch(batch_id):
            self._published.append(batch_id, self.features())
        return self.published()

    def published(self) -> DataFrame:
        """Return the latest complete snapshot written by :meth:`publish`."""
        latest_batch_id = next(
            filter(self._published.has_batch, reversed(self._published.batches())), None
        )
        return self._published.read(
            [] if latest_batch_id is None else [latest_batch_id]
        )

    def _uncounted(
        self, orders: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows and order keys in the materialized ``orders`` that were not merged before ``batch_id``."""
        ledger_rows = self._ledger.read(keys=orders, before=batch_id)
        processed = materialize(
            semi_join_keys(ledger_rows, orders, "order_id"), codec=ID_CODEC
        )
        # Most orders are new, and the Bloom filter lets them skip the shuffle join with the ledger.
        maybe_seen, unseen = split_by_bloom_filter(orders, processed, "order_id")
        confirmed_new = materialize(
            _null_safe_anti_join(maybe_seen, processed, _ORDER_COLUMNS), codec=ID_CODEC
        )
        new_order_keys = _distinct_order_keys(unseen).unionByName(
            _null_safe_anti_join(
                _distinct_order_keys(confirmed_new), processed, _ORDER_KEYS
            )
        )
        return unseen.unionByName(confirmed_new), new_order_keys


def _distinct_order_keys(orders: DataFrame) -> DataFrame:
    return orders.filter("order_id IS NOT NULL").select(*_ORDER_KEYS).distinct()


def _null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with no null-safe key match in ``right``. No skew if keys are unique in ``left``."""
    right_keys = right.selectExpr(
        *(f"{key} AS known_{key}" for key in join_keys)
    ).distinct()
    return left.join(
        right_keys,
        expr(" AND ".join(f"{key} <=> known_{key}" for key in join_keys)),
        "left_anti",
    )
