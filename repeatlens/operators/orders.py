"""Order totals and the master table that joins delivered orders to customers, totals and reviews.

Deduplication usually requires its own shuffle. Here each table is partitioned for the next step and deduplicated
within those partitions. The extra shuffle runs only when one order has too many rows for a single task, since it
distributes those rows and merges duplicates early.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from repeatlens.concurrency import map_concurrently, run_concurrently
from repeatlens.functions.sql import identifier, aliased_columns
from repeatlens.operators.cleaning import (
    dated_orders,
    delivered_orders,
    impute_median,
    undelivered_orders,
)
from repeatlens.operators.duplicates import DuplicateCounter, distinct_rows
from repeatlens.operators.skew import (
    HotKeys,
    find_all_hot_keys,
    get_max_salt_buckets,
    partition_for_join,
    salted_left_join,
    with_salt,
)
from repeatlens.schemas import (
    CLEAN_ORDERS,
    CUSTOMER_KEY,
    MASTER_ORDERS,
    PURCHASED_AT,
    RAW_CUSTOMERS,
)
from repeatlens.sources.bucketed import LookupTable

DETAIL_TABLES = ("raw_customers", "raw_order_items", "raw_payments", "raw_reviews")
MASTER_INPUTS = ("raw_orders", *DETAIL_TABLES)

Grain = Literal["review", "order"]

# Item or payment totals are null if the order has no such rows, and 0 if all their amounts are null.
_ORDER_AGGREGATES = {
    "total_item_value": "sum(if(is_item, coalesce(item_price, 0), NULL))",
    "total_freight": "sum(if(is_item, coalesce(item_freight_value, 0), NULL))",
    "n_items": "sum(if(is_item, int(item_order_item_id IS NOT NULL), NULL))",
    "payment_value": "sum(if(is_item, NULL, coalesce(payment_payment_value, 0)))",
}
_LINE_TABLE_FILTERS = {"raw_order_items": "is_item", "raw_payments": "NOT is_item"}


def aggregate_order_totals(
    raw_items: DataFrame, raw_payments: DataFrame, tally: DuplicateCounter | None = None
) -> DataFrame:
    """Compute ``total_item_value``, ``total_freight``, ``n_items`` and ``payment_value`` per order.

    Rows are deduplicated on all columns, so two instalments of the same amount on one order both count. Items and
    payments are unioned and aggregated together to avoid a join. Supports streaming DataFrames.
    """
    lines_df = _prefix_line_columns(raw_items, "item").unionByName(
        _prefix_line_columns(raw_payments, "payment"), allowMissingColumns=True
    )
    if tally is None:
        lines_df = lines_df.filter("order_id IS NOT NULL")
    if not lines_df.isStreaming and not any(
        find_all_hot_keys((raw_items, "order_id"), (raw_payments, "order_id"))
    ):
        lines_df = lines_df.repartition("order_id")
    deduplicated_df = (
        tally.drop_duplicates(lines_df, _LINE_TABLE_FILTERS)
        if tally
        else distinct_rows(lines_df)
    )
    return (
        deduplicated_df.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*aliased_columns(**_ORDER_AGGREGATES))
    )


def _prefix_line_columns(df: DataFrame, line_type: str) -> DataFrame:
    """Prefix all columns except ``order_id`` with ``line_type`` to avoid name collisions, and add ``is_item``."""
    prefixed_cols = {
        f"{line_type}_{name}": identifier(name)
        for name in df.columns
        if name != "order_id"
    }
    return df.select(
        "order_id",
        lit(line_type == "item").alias("is_item"),
        *aliased_columns(**prefixed_cols),
    )


def reconcile_payments(totals_df: DataFrame) -> DataFrame:
    """Add ``difference``: the amount paid minus items and freight, or null if items or payments are missing."""
    return totals_df.withColumn(
        "difference", expr("payment_value - total_item_value - total_freight")
    )


def prepare_review_scores(raw_reviews: DataFrame, grain: Grain = "review") -> DataFrame:
    """Return review scores by order, imputing missing scores with the median of all reviews.

    At ``order`` grain, each order's reviews are aggregated into one row with their mean score and ``n_reviews``.
    """
    if grain not in ("review", "order"):
        raise ValueError(f"grain must be 'review' or 'order', not {grain!r}")
    scores_df = impute_median(
        raw_reviews.select("order_id", "review_score"), "review_score"
    )
    if grain == "review":
        return scores_df
    return scores_df.groupBy("order_id").agg(
        avg("review_score").alias("review_score"), count("*").alias("n_reviews")
    )


@dataclass(frozen=True)
class OrderSkew:
    """Hot keys for the order joins on ``customer_id`` and ``order_id``."""

    accounts: HotKeys
    orders: HotKeys

    @classmethod
    def measure(
        cls, account_keys_df: DataFrame, order_keys_df: DataFrame
    ) -> "OrderSkew":
        """Detect hot ``customer_id`` keys in the first DataFrame and hot ``order_id`` keys in the second."""
        return cls(
            *find_all_hot_keys(
                (account_keys_df, "customer_id"), (order_keys_df, "order_id")
            )
        )

    def after_joining(self, orders_df: DataFrame, hot_accounts: HotKeys) -> "OrderSkew":
        """Return the skew including order IDs that become hot through fan-out in the customer join.

        An account with many customer rows multiplies its orders. As with any key, an order is hot if its share of
        the resulting rows is too large, so only a few orders can qualify.
        """
        account_ids = [
            account_id for account_id in hot_accounts if account_id is not None
        ]
        if not account_ids:
            return self
        fanout_orders_df = (
            orders_df.filter(col("customer_id").isin(account_ids))
            .select("order_id", "customer_id")
            .distinct()
        )
        order_counts = dict(fanout_orders_df.groupBy("customer_id").count().collect())
        skew_threshold = sum(
            hot_accounts[account_id] * n for account_id, n in order_counts.items()
        ) / get_max_salt_buckets(orders_df)
        skewed_account_ids = [
            account_id
            for account_id in order_counts
            if hot_accounts[account_id] > skew_threshold
        ]
        hot_order_rows = fanout_orders_df.filter(
            col("customer_id").isin(skewed_account_ids)
        ).collect()
        hot_orders = {
            order_id: hot_accounts[account_id]
            for order_id, account_id in hot_order_rows
        }
        return replace(self, orders={**self.orders, **hot_orders})


@dataclass(frozen=True)
class OrderDetails:
    """The customers, totals and reviews that enrich the master table, ready to join to one or more order batches."""

    customers: DataFrame
    totals: DataFrame
    reviews: DataFrame
    skew: OrderSkew

    @classmethod
    def prepare(
        cls,
        tables: Mapping[str, DataFrame],
        grain: Grain = "review",
        tally: DuplicateCounter | None = None,
    ) -> "OrderDetails":
        """Build the order details from the raw tables listed in ``DETAIL_TABLES``."""
        customers_df = tables["raw_customers"].select(*RAW_CUSTOMERS.names)
        totals_df, reviews_df, skew = run_concurrently(
            customers_df.sparkSession,
            lambda: aggregate_order_totals(
                tables["raw_order_items"], tables["raw_payments"], tally
            ),
            lambda: prepare_review_scores(tables["raw_reviews"], grain),
            lambda: OrderSkew.measure(customers_df, tables["raw_reviews"]),
        )
        return cls(
            customers_df,
            totals_df,
            reviews_df,
            skew if grain == "review" else replace(skew, orders={}),
        )

    def stored(self) -> "StoredDetails":
        """Materialize the details as lookup tables bucketed by join key, for reuse across batches."""
        lookup_specs = [
            (self.customers, "customer_id"),
            (self.totals, "order_id"),
            (self.reviews, "order_id"),
        ]
        lookup_tables = map_concurrently(
            self.customers.sparkSession, lambda spec: LookupTable(*spec), lookup_specs
        )
        return StoredDetails(*lookup_tables, self.skew)

    def attach(self, orders_df: DataFrame, skew: OrderSkew) -> DataFrame:
        """Left join the details to clean orders, producing one master row per customer and review match.

        Every order produces at least one row.
        """
        output_cols = list(dict.fromkeys([*MASTER_ORDERS.names, *self.reviews.columns]))
        # An export may contain undeclared columns whose names collide with the detail columns.
        orders_df = orders_df.drop(
            *(name for name in output_cols if name not in CLEAN_ORDERS.names)
        )
        joined_df = salted_left_join(
            orders_df, self.customers, "customer_id", skew.accounts, self.skew.accounts
        )
        joined_df = with_salt(joined_df, "order_id", skew.orders)
        joined_df = salted_left_join(joined_df, self.totals, "order_id", skew.orders)
        joined_df = salted_left_join(
            joined_df, self.reviews, "order_id", skew.orders, self.skew.orders
        )
        return joined_df.selectExpr(*output_cols)


@dataclass(frozen=True)
class StoredDetails:
    """Materialized :class:`OrderDetails`. Each order batch reads only the buckets containing its join keys."""

    customers: LookupTable
    totals: LookupTable
    reviews: LookupTable
    skew: OrderSkew

    def attach_to_batch(self, orders_df: DataFrame) -> DataFrame:
        """Deduplicate a materialized batch of delivered orders with valid dates and return its master rows."""
        lookup_tables = (self.customers, self.totals, self.reviews)
        batch_details = OrderDetails(
            *map_concurrently(
                orders_df.sparkSession,
                lambda table: table.near(orders_df),
                lookup_tables,
            ),
            self.skew,
        )
        skew = OrderSkew.measure(orders_df, orders_df)
        return batch_details.attach(
            _deduplicate_orders(orders_df, skew),
            skew.after_joining(orders_df, self.skew.accounts),
        )


def master_orders(
    tables: Mapping[str, DataFrame],
    grain: Grain = "review",
    tally: DuplicateCounter | None = None,
) -> DataFrame:
    """Clean and join the raw tables listed in ``MASTER_INPUTS`` in a single query plan.

    At the default grain, an order with two reviews produces two rows; see :func:`prepare_review_scores` for
    ``order`` grain. If provided, ``tally`` counts the duplicates dropped from items, payments and orders of any
    status that have a valid date.
    """
    raw_orders = tables["raw_orders"]
    details, skew = run_concurrently(
        raw_orders.sparkSession,
        lambda: OrderDetails.prepare(tables, grain, tally),
        lambda: OrderSkew.measure(raw_orders, raw_orders),
    )
    orders_df = _deduplicate_orders(
        dated_orders(delivered_orders(raw_orders)), skew, tally
    )
    if tally:
        tally.count_left_out(dated_orders(undelivered_orders(raw_orders)), "raw_orders")
    return details.attach(
        orders_df, skew.after_joining(raw_orders, details.skew.accounts)
    )


def _deduplicate_orders(
    orders_df: DataFrame, skew: OrderSkew, tally: DuplicateCounter | None = None
) -> DataFrame:
    if not skew.orders:
        orders_df = partition_for_join(
            orders_df, "customer_id", skew.accounts, by="order_id"
        )
    return (
        tally.drop_duplicates(orders_df, {"raw_orders": "true"})
        if tally
        else distinct_rows(orders_df)
    )


def build_customer_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return the customer, ID and purchase time of delivered orders, without the master table's amounts or reviews."""
    orders_df = dated_orders(delivered_orders(raw_orders)).select(
        "customer_id", "order_id", PURCHASED_AT
    )
    accounts_df = raw_customers.select("customer_id", CUSTOMER_KEY)
    hot_keys = find_all_hot_keys(
        (raw_orders, "customer_id"), (accounts_df, "customer_id")
    )
    return salted_left_join(orders_df, accounts_df, "customer_id", *hot_keys).drop(
        "customer_id"
    )
