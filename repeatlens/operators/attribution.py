"""Last-touch attribution of each order to the latest email sent to its customer.

This is an as-of join. Sends and orders are unioned into one timeline per customer instead of being joined pairwise, so
the cost stays linear even for a hot key, such as a reseller who gets every campaign and places a third of all orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from repeatlens.functions.sql import aliased_columns
from repeatlens.operators.cleaning import delivered_orders
from repeatlens.operators.skew import salted_left_join
from repeatlens.schemas import CREDITABLE_ORDERS, CUSTOMER_KEY, SENT_EMAILS
from repeatlens.sources.scratch import materialize

ATTRIBUTION_WINDOW_DAYS = 30


def sent_emails(campaign_sends: DataFrame) -> DataFrame:
    """Return the sends eligible for attribution: emailed, with a non-null customer key. Supports streaming."""
    return campaign_sends.filter(col("emailed") & isnotnull(CUSTOMER_KEY)).select(
        *SENT_EMAILS.names
    )


def attributable_orders(later_orders: DataFrame) -> DataFrame:
    """Return the delivered orders, including those with a null customer key. Supports streaming."""
    return delivered_orders(later_orders).select(*CREDITABLE_ORDERS.names)


def with_last_touch_attribution(
    orders: DataFrame, emails: DataFrame, days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Add ``send_id`` and ``angle`` from the customer's latest email sent at, or under ``days`` before, the order time.

    Ties on send time go to the smallest id. Both columns are null if no email matches or the customer key is null.
    """
    in_window = _latest_emails(orders, emails).filter(
        f"moment < email.sent_at + INTERVAL {days} DAYS"
    )
    # Materialize, because AQE can only split a skewed partition when both sides of the join are plain scans.
    attributions = materialize(
        in_window.selectExpr(
            CUSTOMER_KEY, "moment AS ordered_at", "email.send_id", "email.angle"
        )
    )
    return orders.join(attributions, [CUSTOMER_KEY, "ordered_at"], "left").select(
        *orders.columns, "send_id", "angle"
    )


def orders_in_attribution_window(
    orders: DataFrame, emails: DataFrame, days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Return the orders that ``emails`` could reattribute: from a customer's first send to ``days`` after the last."""
    bounds = emails.groupBy(CUSTOMER_KEY).agg(
        *aliased_columns(
            opens="min(sent_at)", closes=f"max(sent_at) + INTERVAL {days} DAYS"
        )
    )
    in_window = salted_left_join(orders, bounds, CUSTOMER_KEY).filter(
        "ordered_at >= opens AND ordered_at < closes"
    )
    return in_window.select(*orders.columns)


def _latest_emails(orders: DataFrame, emails: DataFrame) -> DataFrame:
    """Return each customer's latest ``email`` as of every order or send timestamp (``moment``).

    The running maximum is computed within each day and then across days. This bounds one window partition by a day's
    distinct timestamps, and the other by the number of calendar days.
    """
    send_events = emails.selectExpr(
        CUSTOMER_KEY, "sent_at AS moment", "struct(sent_at, send_id, angle) AS email"
    )
    order_events = orders.selectExpr(CUSTOMER_KEY, "ordered_at AS moment")
    events = send_events.unionByName(order_events, allowMissingColumns=True).filter(
        isnotnull(CUSTOMER_KEY)
    )
    by_timestamp = events.groupBy(CUSTOMER_KEY, "moment").agg(
        *aliased_columns(email="min(email)")
    )
    timeline = materialize(by_timestamp.withColumn("day", col("moment").cast("date")))

    prior_days_window = (
        Window.partitionBy(CUSTOMER_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_day = timeline.groupBy(CUSTOMER_KEY, "day").agg(
        *aliased_columns(email="max(email)")
    )
    prior_emails = by_day.select(
        CUSTOMER_KEY, "day", F.max("email").over(prior_days_window).alias("carried")
    )
    same_day_email = F.max("email").over(
        Window.partitionBy(CUSTOMER_KEY, "day").orderBy("moment")
    )
    return timeline.join(prior_emails, [CUSTOMER_KEY, "day"]).withColumn(
        "email", coalesce(same_day_email, "carried")
    )
