"""Email campaign uplift, measured against a holdout group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hypot, isnotnull, lit, sqrt, try_divide

from repeatlens.functions.sql import aliased_columns
from repeatlens.functions.times import time_literal
from repeatlens.operators.skew import find_hot_keys, salted_left_join
from repeatlens.schemas import CUSTOMER_KEY
from repeatlens.sources.scratch import materialize

WINDOW_DAYS = 30
# Standard normal critical value for a two-sided 95 percent confidence interval.
Z_CRITICAL_95 = 1.96


def compute_uplift_by_angle(
    campaign_sends: DataFrame, later_orders: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the return rate and mean spend of the emailed and holdout groups, and their differences, per angle.

    Each customer is counted once, at their first send, and only if their ``days`` window has ended by the latest order.
    The rate difference uses Newcombe's hybrid score interval. Metrics that depend on an empty group are null.
    """
    agg_exprs = {}
    for arm, is_in_arm in (("emailed", "emailed"), ("held", "NOT emailed")):
        agg_exprs[f"n_{arm}"] = f"count_if({is_in_arm})"
        agg_exprs[f"rate_{arm}"] = (
            f"try_divide(count_if({is_in_arm} AND returned), count_if({is_in_arm}))"
        )
        agg_exprs[f"spend_{arm}"] = (
            f"try_divide(double(sum(if({is_in_arm}, spend, 0))), count_if({is_in_arm}))"
        )
    arm_metrics_df = (
        _compute_customer_outcomes(campaign_sends, later_orders, days)
        .groupBy("angle")
        .agg(*aliased_columns(**agg_exprs))
    )

    (emailed_lower_margin, emailed_upper_margin), (
        holdout_lower_margin,
        holdout_upper_margin,
    ) = _compute_wilson_margins("emailed"), _compute_wilson_margins("held")
    rate_uplift = col("rate_emailed") - col("rate_held")
    return arm_metrics_df.select(
        *("angle", "n_emailed", "n_held", "rate_emailed", "rate_held"),
        rate_uplift.alias("rate_uplift"),
        (rate_uplift - hypot(emailed_lower_margin, holdout_upper_margin)).alias(
            "uplift_low"
        ),
        (rate_uplift + hypot(emailed_upper_margin, holdout_lower_margin)).alias(
            "uplift_high"
        ),
        *("spend_emailed", "spend_held"),
        expr("spend_emailed - spend_held AS spend_uplift"),
    )


def _compute_customer_outcomes(
    sends_df: DataFrame, orders_df: DataFrame, days: int
) -> DataFrame:
    latest_order_time = time_literal(orders_df.agg(F.max("ordered_at")).first()[0])
    first_send = aliased_columns(send="min(struct(sent_at, send_id, angle, emailed))")
    cohort_df = (
        sends_df.filter(isnotnull(CUSTOMER_KEY)).groupBy(CUSTOMER_KEY).agg(*first_send)
    )
    cohort_df = cohort_df.selectExpr(
        CUSTOMER_KEY, "send.*", f"send.sent_at + INTERVAL {days} DAYS AS ends_at"
    )
    cohort_df = materialize(cohort_df.filter(col("ends_at") <= latest_order_time))

    delivered_df = orders_df.filter("order_status = 'delivered'").select(
        "order_no", CUSTOMER_KEY, "ordered_at", "payment_value"
    )
    joined_df = salted_left_join(
        delivered_df.distinct(),
        cohort_df,
        CUSTOMER_KEY,
        find_hot_keys(orders_df, CUSTOMER_KEY),
    )
    orders_by_customer = joined_df.filter(
        "ordered_at >= sent_at AND ordered_at < ends_at"
    ).groupBy(CUSTOMER_KEY)
    outcomes_df = cohort_df.join(
        orders_by_customer.agg(
            *aliased_columns(paid="coalesce(sum(payment_value), 0)")
        ),
        CUSTOMER_KEY,
        "left",
    )
    return outcomes_df.selectExpr(
        "angle", "emailed", "paid IS NOT NULL AS returned", "coalesce(paid, 0) AS spend"
    )


def _compute_wilson_margins(arm: str) -> tuple[Column, Column]:
    """Return the distances from the arm's rate to the lower and upper bounds of its Wilson score interval."""
    rate = col(f"rate_{arm}")
    weight = try_divide(lit(Z_CRITICAL_95**2), col(f"n_{arm}"))
    centre = (rate + weight / 2) / (1 + weight)
    half_width = sqrt(weight * rate * (1 - rate) + weight**2 / 4) / (1 + weight)
    return rate - (centre - half_width), centre + half_width - rate
