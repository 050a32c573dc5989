"""Email personalization using the month, product category and shipping cost of each customer's latest order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    lit,
    substr,
    when,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.operators.cleaning import UNKNOWN_CATEGORY
from repeatlens.operators.exposure import with_category
from repeatlens.operators.messaging import GREETING, get_email_template
from repeatlens.operators.skew import find_hot_keys, filter_by_keys, salted_left_join
from repeatlens.schemas import CUSTOMER_KEY, PURCHASED_AT
from repeatlens.sources.scratch import materialize

_LATEST_ORDER_EXPR = f"""min(struct(
    TIMESTAMP_NTZ '1970-01-01' - {PURCHASED_AT} AS age, order_id IS NULL AS unnamed, order_id, total_freight,
    date({PURCHASED_AT}) AS day
))"""
_HIGHEST_PRICED_CATEGORY_EXPR = (
    "min(struct(price IS NULL AS unpriced, -price AS discount, category)).category"
)


def with_last_order(
    customers: DataFrame,
    master: DataFrame,
    raw_order_items: DataFrame,
    raw_products: DataFrame,
) -> DataFrame:
    """Add ``last_order_month``, ``last_category`` and ``last_freight`` from each customer's latest order.

    Ties go to the smallest order id. The category is that of the highest-priced item, with underscores replaced by
    spaces, or null if unknown.
    """
    latest = master.groupBy(CUSTOMER_KEY).agg(*aliased_columns(last=_LATEST_ORDER_EXPR))
    last_orders = materialize(
        customers.join(latest, CUSTOMER_KEY).withColumn(
            "order_id", col("last.order_id")
        )
    )
    items = filter_by_keys(
        raw_order_items.select("order_id", "product_id", "price"),
        last_orders,
        "order_id",
    )
    items = with_category(
        items, raw_products, find_hot_keys(raw_order_items, "product_id")
    )
    category_expr = f"nullif(nullif(trim(replace({_HIGHEST_PRICED_CATEGORY_EXPR}, '_', ' ')), ''), '{UNKNOWN_CATEGORY}')"
    categories = items.groupBy("order_id").agg(
        *aliased_columns(last_category=category_expr)
    )
    return salted_left_join(last_orders, categories, "order_id").select(
        *customers.columns,
        date_format("last.day", "MMMM yyyy").alias("last_order_month"),
        "last_category",
        col("last.total_freight").alias("last_freight"),
    )


def with_personalized_email(customers: DataFrame) -> DataFrame:
    """Add ``retention_email``: the ``angle`` template with the available last-order details after the greeting."""
    mention_shipping = expr("angle = 'shipping_offer' AND last_freight > 0")
    opening = concat_ws(
        "",
        lit(f"{GREETING}You last ordered from us in "),
        "last_order_month",
        concat(
            lit(", when you chose something from our "), "last_category", lit(" range")
        ),
        lit(". "),
        when(
            mention_shipping,
            concat(lit("You paid R$"), "last_freight", lit(" to have it delivered. ")),
        ),
    )
    body = substr(get_email_template(), lit(len(GREETING) + 1))
    return customers.withColumn("retention_email", concat(opening, body))
