"""At-risk spend aggregated by churn reason and by product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull

from repeatlens.functions.numbers import sum_money
from repeatlens.functions.sql import aliased_columns
from repeatlens.operators.cleaning import UNKNOWN_CATEGORY
from repeatlens.operators.messaging import with_angle
from repeatlens.operators.skew import (
    HotKeys,
    find_all_hot_keys,
    find_hot_keys,
    salted_left_join,
)
from repeatlens.schemas import CUSTOMER_KEY, PROBA
from repeatlens.sources.scratch import materialize


def aggregate_spend_by_reason(segment: DataFrame) -> DataFrame:
    """Aggregate customer count, spend, share of segment spend and mean probability by top feature and angle."""
    by_reason = with_angle(segment).groupBy("top_feature", "angle")
    totals = by_reason.agg(
        count("*").alias("n_customers"),
        sum_money(col("clv_target")).alias("total_spend"),
        avg(PROBA).alias("mean_proba"),
    )
    # The unpartitioned window is safe: it covers at most two rows per model feature.
    share_expr = "try_divide(total_spend, double(sum(CAST(total_spend AS decimal(28, 2))) OVER ())) AS spend_share"
    return totals.selectExpr(
        "top_feature", "angle", "n_customers", "total_spend", share_expr, "mean_proba"
    )


def aggregate_spend_by_category(
    customer_orders: DataFrame, baskets: DataFrame, segment: DataFrame
) -> DataFrame:
    """Aggregate delivered items and their buyers by category, both overall and for the at-risk ``segment``.

    ``baskets`` is the materialized output of :func:`build_category_baskets`. Each item is counted once, even if its
    order has multiple customers.
    """
    buyers = materialize(_flag_at_risk_orders(customer_orders, segment))
    basket_hot_keys, buyer_hot_keys = find_all_hot_keys(
        (baskets, "order_id"), (buyers, "order_id")
    )
    orders = buyers.groupBy("order_id").agg(expr("bool_or(at_risk) AS at_risk"))
    item_values = (
        salted_left_join(baskets, orders, "order_id", basket_hot_keys)
        .filter("at_risk IS NOT NULL")
        .selectExpr(
            "category",
            "n_items",
            "item_value",
            "if(at_risk, item_value, NULL) AS at_risk_item_value",
        )
    )
    category_customers = (
        salted_left_join(baskets, buyers, "order_id", basket_hot_keys, buyer_hot_keys)
        .filter(isnotnull(CUSTOMER_KEY))
        .select("category", CUSTOMER_KEY, "at_risk")
        .distinct()
    )
    aggregates = aliased_columns(
        n_items="sum(n_items)",
        item_value="CAST(coalesce(sum(item_value), 0) AS decimal(28, 2))",
        n_customers=f"count({CUSTOMER_KEY})",
        n_at_risk_customers="count_if(at_risk)",
        at_risk_item_value="CAST(coalesce(sum(at_risk_item_value), 0) AS decimal(28, 2))",
    )
    return (
        item_values.unionByName(category_customers, allowMissingColumns=True)
        .groupBy("category")
        .agg(*aggregates)
    )


def build_category_baskets(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Deduplicate items and aggregate their count and value per order and category."""
    items = raw_items.dropDuplicates().select("order_id", "product_id", "price")
    items = with_category(items, raw_products, find_hot_keys(raw_items, "product_id"))
    return items.groupBy("order_id", "category").agg(
        *aliased_columns(n_items="count(*)", item_value="sum(price)")
    )


def with_category(
    items: DataFrame, raw_products: DataFrame, product_hot_keys: HotKeys
) -> DataFrame:
    """Add each item's ``category``: the minimum if its product has several, or ``UNKNOWN_CATEGORY`` if it has none."""
    categories = raw_products.groupBy("product_id").agg(
        F.min("product_category_name").alias("category")
    )
    return salted_left_join(items, categories, "product_id", product_hot_keys).fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def _flag_at_risk_orders(customer_orders: DataFrame, segment: DataFrame) -> DataFrame:
    pairs = (
        customer_orders.select("order_id", CUSTOMER_KEY)
        .filter("order_id IS NOT NULL")
        .distinct()
    )
    flagged = salted_left_join(
        materialize(pairs),
        segment.selectExpr(CUSTOMER_KEY, "true AS at_risk"),
        CUSTOMER_KEY,
    )
    return flagged.fillna({"at_risk": False})
