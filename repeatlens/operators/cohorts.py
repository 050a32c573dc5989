"""Repeat purchase rates by monthly cohort.

The overall repeat rate favours early customers, who have had longer to return. Fixed horizons make cohorts comparable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, try_divide

from repeatlens.functions.times import time_literal
from repeatlens.operators.features import snapshot_time
from repeatlens.schemas import CUSTOMER_KEY, PURCHASED_AT
from repeatlens.sources.scratch import materialize

HORIZON_DAYS = (30, 90, 180)


def repeat_rates(
    customer_orders: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute the share of customers with a second order within each horizon, by month of first order.

    The denominator is ``n_observed``, the customers whose full horizon has elapsed by the snapshot. An order is
    a distinct non-null ``order_id``, placed at its earliest purchase time.
    """
    by_order = customer_orders.groupBy(CUSTOMER_KEY, "order_id")
    orders = materialize(
        by_order.agg(
            F.min(PURCHASED_AT).alias("placed"), F.max(PURCHASED_AT).alias(PURCHASED_AT)
        )
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits only two orders for a hot key.
    row_number = F.row_number().over(Window.partitionBy(CUSTOMER_KEY).orderBy("placed"))
    first_two = (
        orders.dropna(subset=[CUSTOMER_KEY, "order_id"])
        .withColumn("number", row_number)
        .filter("number <= 2")
    )
    customers = first_two.groupBy(CUSTOMER_KEY).agg(
        expr("min(placed) AS first_order"),
        expr("min(placed) FILTER (WHERE number = 2) AS second_order"),
    )

    horizon_end = expr("first_order + make_dt_interval(horizon_days)")
    is_observed = horizon_end <= time_literal(snapshot_time(orders))
    month = expr(
        "CAST(trunc(CAST(first_order AS date), 'month') AS timestamp_ntz) AS cohort_month"
    )
    by_cohort = customers.withColumn(
        "horizon_days", explode(lit(list(horizons)))
    ).groupBy(month, "horizon_days")
    counts = by_cohort.agg(
        count("*").alias("n_customers"),
        count_if(is_observed).alias("n_observed"),
        count_if(is_observed & (col("second_order") <= horizon_end)).alias(
            "n_returned"
        ),
    )
    return counts.withColumn("repeat_rate", try_divide("n_returned", "n_observed"))
