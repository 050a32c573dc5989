"""Recency, frequency, spend and behaviour per customer, with the two training targets."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lead, lit

from repeatlens.concurrency import run_concurrently
from repeatlens.functions.times import time_literal, whole_days
from repeatlens.operators.bounded import collect_bounded
from repeatlens.operators.cleaning import impute_median
from repeatlens.schemas import (
    CUSTOMER_KEY,
    CUSTOMER_FEATURES,
    CUSTOMER_TOTALS,
    MONEY_TOTAL,
    PURCHASED_AT,
)
from repeatlens.sources.scratch import materialize

SNAPSHOT_OFFSET = timedelta(days=1)
MAX_CALENDAR_MONTHS = 12 * 9999

# All that the features read of the master table.
MASTER_COLUMNS = (
    CUSTOMER_KEY,
    "order_id",
    PURCHASED_AT,
    "payment_value",
    "review_score",
    "n_items",
    "total_freight",
)
TOTAL_AGGREGATES = (
    f"min({PURCHASED_AT}) AS first_purchase",
    f"max({PURCHASED_AT}) AS last_purchase",
    "coalesce(sum(payment_value), 0) AS spend",
    "count(payment_value) AS n_paid",
    "sum(review_score) AS review_points",
    "count(review_score) AS n_reviewed",
    "sum(n_items) AS items",
    "count(n_items) AS n_itemized",
    "sum(total_freight) AS freight",
    "count(total_freight) AS n_shipped",
)
_FREQUENCY_EXPR = "count(DISTINCT order_id) AS frequency"
_REPEAT_LABEL_EXPR = "int(frequency > 1) AS repeat_purchase"
_VALUE_TARGET_EXPR = "monetary AS clv_target"
_MEAN_EXPRS = (
    CUSTOMER_KEY,
    "frequency",
    "first_purchase",
    "last_purchase",
    "double(spend) AS monetary",
    "coalesce(try_divide(double(spend), n_paid), 0) AS avg_order_value",
    "try_divide(review_points, n_reviewed) AS avg_review_score",
    "try_divide(double(items), n_itemized) AS avg_items_per_order",
    "try_divide(double(freight), n_shipped) AS avg_freight",
)


class FeatureSnapshot(NamedTuple):
    """A feature table that is cheap to scan again, and the moment that its day counts run to."""

    table: DataFrame
    snapshot: datetime | None


def customer_features(master: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """The feature table: one row per known customer. Every master row counts, so a twice-reviewed order twice.

    Day counts run to ``snapshot``, by default a day after the latest purchase.
    """
    return build_features_from_totals(aggregate_customer_totals(master), snapshot).table


def build_order_grain_features(master: DataFrame) -> DataFrame:
    """The feature table from a master table at order grain.

    ``overstated_spend`` is what counting an order once per review would add to the customer's spend.
    """
    overstated = expr("coalesce(sum(payment_value * (n_reviews - 1)), 0)").cast(
        MONEY_TOTAL
    )
    return build_features_from_totals(
        aggregate_customer_totals(master, overstated.alias("overstated_spend"))
    ).table


def aggregate_customer_totals(master: DataFrame, *extra: Column) -> DataFrame:
    """The sums, counts and extremes behind the features, plus any ``extra`` aggregates.

    Orders without a customer form one more row, because they too can move the snapshot. The distinct count makes
    Spark aggregate by customer and order first, so a reseller's orders never meet in one task.
    """
    return master.groupBy(CUSTOMER_KEY).agg(
        *map(expr, (_FREQUENCY_EXPR, *TOTAL_AGGREGATES)), *extra
    )


def build_features_from_totals(
    totals: DataFrame, snapshot: datetime | None = None
) -> FeatureSnapshot:
    """Finish :func:`customer_totals`: means, day counts up to the snapshot, gap filling and targets.

    Other columns of ``totals`` follow the features. Customers without reviews get the median of the others' means.
    That median and the snapshot need all customers first, so the means are stored here.
    """
    others = [name for name in totals.columns if name not in CUSTOMER_TOTALS.names]
    means = materialize(totals.selectExpr(*_MEAN_EXPRS, *others))
    filled, moment = run_concurrently(
        totals.sparkSession,
        lambda: impute_median(
            means.filter(isnotnull(CUSTOMER_KEY)), "avg_review_score"
        ),
        lambda: snapshot or snapshot_time(means, "last_purchase"),
    )
    table = filled.withColumns(
        _recency_tenure_columns(time_literal(moment))
    ).selectExpr("*", _REPEAT_LABEL_EXPR, _VALUE_TARGET_EXPR)
    return FeatureSnapshot(table.selectExpr(*CUSTOMER_FEATURES.names, *others), moment)


def snapshot_time(
    frame: DataFrame, purchased_at: str = PURCHASED_AT
) -> datetime | None:
    """The moment that day counts run to: a day after the latest purchase, or None without purchases."""
    latest = frame.agg(F.max(purchased_at)).first()[0]
    return latest and latest + SNAPSHOT_OFFSET


def get_cutoff_time(master: DataFrame, days: int) -> Column:
    """The moment ``days`` before the snapshot of a stored master table; null without purchases."""
    return time_literal(snapshot_time(master)) - lit(timedelta(days=days))


def split_history(master: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Divide a stored master table ``days`` before its snapshot: the rows strictly before then, and the rest."""
    cutoff = get_cutoff_time(master, days)
    return master.filter(col(PURCHASED_AT) < cutoff), master.filter(
        col(PURCHASED_AT) >= cutoff
    )


def with_return_label(features: DataFrame, later_orders: DataFrame) -> DataFrame:
    """Add ``bought_again``: 1 if the customer has a row in ``later_orders``, else 0."""
    returned = (
        later_orders.select(CUSTOMER_KEY).distinct().withColumn("bought_again", lit(1))
    )
    return features.join(returned, CUSTOMER_KEY, "left").fillna({"bought_again": 0})


def build_repeat_labels(customer_orders: DataFrame) -> DataFrame:
    """Each customer's ``repeat_purchase`` alone, for jobs that need no other feature."""
    by_customer = customer_orders.filter(isnotnull(CUSTOMER_KEY)).groupBy(CUSTOMER_KEY)
    return by_customer.agg(expr(_FREQUENCY_EXPR)).selectExpr(
        CUSTOMER_KEY, _REPEAT_LABEL_EXPR
    )


def compute_monthly_rfm(master: DataFrame) -> DataFrame:
    """Recency, frequency, spend and tenure of each customer at the end of every month in which anyone bought.

    Orders are reduced to one row per customer and active month before the running totals are taken, so no window
    is longer than the calendar. Each of those rows is then repeated until the customer's next active month.
    """
    activity = materialize(_aggregate_monthly_activity(master))
    active_months = collect_bounded(
        activity.select("month").distinct(), MAX_CALENDAR_MONTHS, "months"
    )
    months = sorted(row.month for row in active_months)
    history = Window.partitionBy(CUSTOMER_KEY).orderBy("month")
    standings = activity.filter(isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY,
        "month",
        "last_purchase",
        F.min("first_purchase").over(history).alias("first_purchase"),
        F.sum("new_orders").over(history).alias("frequency"),
        F.sum("spend").over(history).cast("double").alias("monetary"),
        lead("month", default=max(months, default=0) + 1)
        .over(history)
        .alias("next_month"),
    )
    unchanged = F.filter(
        lit(months).cast("array<int>"),
        lambda month: (month >= col("month")) & (month < col("next_month")),
    )
    snapshots = standings.withColumn("closed_month", explode(unchanged)).withColumn(
        "snapshot_time",
        expr("TIMESTAMP_NTZ '0001-01-01' + make_ym_interval(0, closed_month)"),
    )
    return snapshots.withColumns(_recency_tenure_columns(col("snapshot_time"))).select(
        "snapshot_time",
        CUSTOMER_KEY,
        "recency_days",
        "frequency",
        "monetary",
        "tenure_days",
    )


def _aggregate_monthly_activity(master: DataFrame) -> DataFrame:
    """Per customer and month (January of year 1 is month 1): spend, purchase times and orders first seen then."""
    month = expr(f"12 * (year({PURCHASED_AT}) - 1) + month({PURCHASED_AT}) AS month")
    order_months = master.groupBy(CUSTOMER_KEY, "order_id", month).agg(
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
        F.sum("payment_value").alias("spend"),
    )
    first_seen = F.min("month").over(Window.partitionBy(CUSTOMER_KEY, "order_id"))
    return (
        order_months.withColumn("first_seen", first_seen)
        .groupBy(CUSTOMER_KEY, "month")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            expr("coalesce(sum(spend), 0) AS spend"),
            expr("count_if(order_id IS NOT NULL AND month = first_seen) AS new_orders"),
        )
    )


def _recency_tenure_columns(snapshot: Column) -> dict[str, Column]:
    return {
        "recency_days": whole_days(col("last_purchase"), snapshot),
        "tenure_days": whole_days(col("first_purchase"), snapshot),
    }
