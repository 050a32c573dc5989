"""Data quality checks: referential integrity of the raw tables and row counts after each cleaning step."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from repeatlens.functions.sql import Expressions, inline_rows, string_literal
from repeatlens.operators.cleaning import DELIVERED, parse_timestamps
from repeatlens.operators.duplicates import COPY_COUNT_COLUMN, count_copies
from repeatlens.operators.orders import OrderSkew, build_customer_orders
from repeatlens.operators.skew import salted_left_join
from repeatlens.schemas import CUSTOMER_KEY, PURCHASED_AT

# Each entry is (parent table, key column, child tables that reference the parent by that column).
FOREIGN_KEYS = (
    ("raw_customers", "customer_id", ("raw_orders",)),
    ("raw_orders", "order_id", ("raw_order_items", "raw_payments", "raw_reviews")),
    ("raw_products", "product_id", ("raw_order_items",)),
)
FUNNEL_STEPS = (
    "raw",
    "dated",
    "deduplicated",
    "delivered",
    "with_customers",
    "with_reviews",
    "identified",
    "customers",
)


def validate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows a join would drop (null keys, orphans), match once or fan out."""
    return reduce(
        DataFrame.unionByName,
        (_check_foreign_keys(tables, *relationship) for relationship in FOREIGN_KEYS),
    )


def _check_foreign_keys(
    tables: Mapping[str, DataFrame], parent: str, join_key: str, children: Sequence[str]
) -> DataFrame:
    """Check all foreign keys to one parent table in a single shuffle by counting rows per key instead of joining."""
    table_names = (parent, *children)
    keys_df = reduce(
        DataFrame.unionByName,
        (
            tables[name].selectExpr(join_key, f"'{name}' AS source")
            for name in table_names
        ),
    )
    key_counts_df = keys_df.groupBy(join_key).agg(
        *(expr(f"count_if(source = '{name}') AS {name}") for name in table_names)
    )
    conditions = {
        "n_rows": "true",
        "n_null_key": f"{join_key} IS NULL",
        "n_orphans": f"{join_key} IS NOT NULL AND {parent} = 0",
        "n_single": f"{join_key} IS NOT NULL AND {parent} = 1",
        "n_multiple": f"{join_key} IS NOT NULL AND {parent} > 1",
    }

    def build_metric_exprs(child: str) -> Expressions:
        return {
            "child_table": string_literal(child),
            "parent_table": string_literal(parent),
            "key_column": string_literal(join_key),
            **{
                name: f"coalesce(sum(if({condition}, {child}, 0)), 0)"
                for name, condition in conditions.items()
            },
            "n_unused_keys": f"count_if({join_key} IS NOT NULL AND {parent} > 0 AND {child} = 0)",
        }

    return key_counts_df.select(inline_rows(map(build_metric_exprs, children)))


def compute_cleaning_funnel(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Return the row count after each step in ``FUNNEL_STEPS`` and its change from the previous step.

    Join sizes are derived from match counts, without materializing the joined rows.
    """
    skew = OrderSkew.measure(raw_orders, raw_orders)
    orders_df = count_copies(parse_timestamps(raw_orders)).selectExpr(
        "order_id",
        "customer_id",
        f"{COPY_COUNT_COLUMN} AS raw",
        f"{PURCHASED_AT} IS NOT NULL AS is_dated",
        f"{PURCHASED_AT} IS NOT NULL AND order_status <=> '{DELIVERED}' AS is_kept",
    )
    account_counts_df = raw_customers.groupBy("customer_id").agg(
        expr("count(*) AS n_accounts"), count(CUSTOMER_KEY).alias("n_persons")
    )
    review_counts_df = raw_reviews.groupBy("order_id").agg(
        expr("count(*) AS n_reviews")
    )
    joined_df = salted_left_join(
        orders_df, account_counts_df, "customer_id", skew.accounts
    )
    joined_df = salted_left_join(joined_df, review_counts_df, "order_id", skew.orders)
    row_weights_df = joined_df.selectExpr(
        "raw",
        "if(is_dated, raw, 0) AS dated",
        "int(is_dated) AS deduplicated",
        "int(is_kept) AS delivered",
        "int(is_kept) * coalesce(n_accounts, 1) AS with_customers",
        "int(is_kept) * coalesce(n_accounts, 1) * coalesce(n_reviews, 1) AS with_reviews",
        "int(is_kept) * coalesce(n_persons, 0) * coalesce(n_reviews, 1) AS identified",
    )
    unique_customers_df = (
        build_customer_orders(raw_orders, raw_customers)
        .select(CUSTOMER_KEY)
        .dropna()
        .distinct()
    )
    row_weights_df = row_weights_df.unionByName(
        unique_customers_df.selectExpr("1 AS customers"), allowMissingColumns=True
    )
    step_counts_df = row_weights_df.selectExpr(
        *(f"coalesce(sum({step}), 0) AS {step}" for step in FUNNEL_STEPS)
    )
    step_exprs = (
        {
            "step_no": step_no,
            "step_name": string_literal(step),
            "n_rows": step,
            "row_change": f"{step} - {previous_step}",
        }
        for step_no, (previous_step, step) in enumerate(
            pairwise(("NULL", *FUNNEL_STEPS)), start=1
        )
    )
    return step_counts_df.select(inline_rows(step_exprs))
