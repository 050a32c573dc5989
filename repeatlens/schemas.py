"""Schema definitions for the input tables and the intermediate tables passed between stages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Most orders use a new account (``customer_id``); this column identifies the customer across accounts.
CUSTOMER_KEY = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
PROBA = "repeat_purchase_proba"
ORDER_DATES = (
    PURCHASED_AT,
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a :class:`SchemaError` naming ``table_name`` if ``df`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``, in the order given."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_ORDERS = build_schema(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    **dict.fromkeys(ORDER_DATES, STRING),
)
RAW_CUSTOMERS = build_schema(
    customer_id=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=STRING,
    customer_city=STRING,
    customer_state=STRING,
)
RAW_ORDER_ITEMS = build_schema(
    order_id=STRING,
    order_item_id=LONG,
    product_id=STRING,
    seller_id=STRING,
    shipping_limit_date=STRING,
    price=MONEY,
    freight_value=MONEY,
)
RAW_PAYMENTS = build_schema(
    order_id=STRING,
    payment_sequential=LONG,
    payment_type=STRING,
    payment_installments=LONG,
    payment_value=MONEY,
)
RAW_REVIEWS = build_schema(
    review_id=STRING,
    order_id=STRING,
    review_score=DOUBLE,
    review_comment_title=STRING,
    review_comment_message=STRING,
    review_creation_date=STRING,
    review_answer_timestamp=STRING,
)
RAW_PRODUCTS = build_schema(
    product_id=STRING,
    product_category_name=STRING,
    product_photos_qty=LONG,
    product_weight_g=LONG,
    product_length_cm=LONG,
    product_height_cm=LONG,
    product_width_cm=LONG,
)
RAW_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_payments": RAW_PAYMENTS,
    "raw_reviews": RAW_REVIEWS,
    "raw_products": RAW_PRODUCTS,
}

CSV_FILES = build_schema(
    file_id=LONG, table_name=STRING, exported_at=TIMESTAMP_NTZ, content=STRING
)
LOOKUP_REQUESTS = build_schema(
    request_id=LONG, requested_at=TIMESTAMP_NTZ, route=STRING, customer_unique_id=STRING
)
TREE_NODES = build_schema(
    tree_no=INT,
    node_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    missing_left=BOOLEAN,
    leaf_value=DOUBLE,
    cover=DOUBLE,
)
MODEL_NODES = build_schema(*TREE_NODES, model_name=STRING)
CAMPAIGN_SENDS = build_schema(
    send_id=LONG,
    customer_unique_id=STRING,
    sent_at=TIMESTAMP_NTZ,
    angle=STRING,
    emailed=BOOLEAN,
)
LATER_ORDERS = build_schema(
    order_no=LONG,
    customer_unique_id=STRING,
    ordered_at=TIMESTAMP_NTZ,
    order_status=STRING,
    payment_value=MONEY,
)
INPUT_TABLES = {
    **RAW_TABLES,
    "csv_files": CSV_FILES,
    "lookup_requests": LOOKUP_REQUESTS,
    "model_nodes": MODEL_NODES,
    "campaign_sends": CAMPAIGN_SENDS,
    "later_orders": LATER_ORDERS,
}

CLEAN_ORDERS = build_schema(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    **dict.fromkeys(ORDER_DATES, TIMESTAMP_NTZ),
)
ORDER_AMOUNTS = build_schema(
    total_item_value=MONEY_TOTAL,
    total_freight=MONEY_TOTAL,
    n_items=LONG,
    payment_value=MONEY_TOTAL,
)
ORDER_TOTALS = build_schema(
    RAW_ORDERS["order_id"], *ORDER_AMOUNTS, difference=DecimalType(30, 2)
)
MASTER_ORDERS = build_schema(
    *CLEAN_ORDERS, *RAW_CUSTOMERS[1:], *ORDER_AMOUNTS, review_score=DOUBLE
)
CUSTOMER_TOTALS = build_schema(
    customer_unique_id=STRING,
    frequency=LONG,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
    spend=DecimalType(38, 2),
    n_paid=LONG,
    review_points=DOUBLE,
    n_reviewed=LONG,
    items=LONG,
    n_itemized=LONG,
    freight=DecimalType(38, 2),
    n_shipped=LONG,
)
CUSTOMER_FEATURES = build_schema(
    customer_unique_id=STRING,
    recency_days=LONG,
    frequency=LONG,
    monetary=DOUBLE,
    avg_order_value=DOUBLE,
    avg_review_score=DOUBLE,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
    tenure_days=LONG,
    avg_items_per_order=DOUBLE,
    avg_freight=DOUBLE,
    repeat_purchase=INT,
    clv_target=DOUBLE,
)
CHURN_REASONS = build_schema(customer_unique_id=STRING, churn_reason=STRING)
SCORED_CUSTOMERS = build_schema(
    *CUSTOMER_FEATURES, repeat_purchase_proba=DOUBLE, churn_reason=STRING
)
RETENTION_CAMPAIGN = build_schema(
    customer_unique_id=STRING,
    clv_target=DOUBLE,
    repeat_purchase_proba=DOUBLE,
    churn_reason=STRING,
    retention_email=STRING,
)
STAGE_TABLES = {
    "master_orders": MASTER_ORDERS,
    "customer_features": CUSTOMER_FEATURES,
    "churn_reasons": CHURN_REASONS,
    "scored_customers": SCORED_CUSTOMERS,
    "retention_campaign": RETENTION_CAMPAIGN,
}

SERVED_CUSTOMER = build_schema(
    customer_unique_id=STRING,
    clv_target=DOUBLE,
    repeat_purchase_proba=DOUBLE,
    avg_review_score=DOUBLE,
    tenure_days=LONG,
    churn_reason=STRING,
)
LOOKUP_RESPONSES = build_schema(
    request_id=LONG,
    customer_unique_id=STRING,
    found=BOOLEAN,
    clv_prediction=DOUBLE,
    repeat_purchase_probability=DOUBLE,
    avg_review_score=DOUBLE,
    tenure_days=DOUBLE,
    churn_reason=STRING,
)
EMAIL_DRAFTS = build_schema(
    customer_unique_id=STRING, angle=STRING, retention_email=STRING, error=STRING
)
AUDIENCE = build_schema(
    customer_unique_id=STRING, clv_target=DOUBLE, repeat_purchase_proba=DOUBLE
)
SENT_EMAILS = build_schema(
    send_id=LONG, customer_unique_id=STRING, sent_at=TIMESTAMP_NTZ, angle=STRING
)
CREDITABLE_ORDERS = build_schema(
    order_no=LONG,
    customer_unique_id=STRING,
    ordered_at=TIMESTAMP_NTZ,
    payment_value=MONEY,
)
EMAIL_CREDITS = build_schema(*CREDITABLE_ORDERS, send_id=LONG, angle=STRING)
