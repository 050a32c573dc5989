"""Lookup responses and dashboard tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from repeatlens.functions.formatting import (
    format_fixed,
    format_money,
    format_shortest_decimal,
    with_unit,
)
from repeatlens.functions.numbers import round_half_even
from repeatlens.operators.duplicates import distinct_rows
from repeatlens.operators.messaging import TextWriter, with_validated_email
from repeatlens.operators.skew import filter_by_keys, salted_left_join
from repeatlens.schemas import CUSTOMER_KEY, PROBA
from repeatlens.sources.scratch import materialize

CUSTOMER_ROUTE = "customer"
EMAIL_ROUTE = "retention_email"
# Display headings for the at-risk report columns.
DISPLAY_HEADINGS = {
    "clv": "CLV (R$)",
    "repeat_probability_pct": "Repeat-Purchase Probability (%)",
    "avg_review_score": "Avg Review Score",
    "tenure_days": "Tenure (days)",
}


def get_route_requests(requests_df: DataFrame, route: str) -> DataFrame:
    """Return the distinct ``request_id`` and customer id pairs for a route. Supports streaming DataFrames."""
    return distinct_rows(
        requests_df.filter(col("route") == route).select("request_id", CUSTOMER_KEY)
    )


def lookup_customers(scored_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Look up each requested customer in the scored table. Unknown ids get ``found`` = false and null values.

    ``clv_prediction`` holds the customer's spend to date; lookup clients depend on that column name.
    """
    details_df = scored_df.selectExpr(
        CUSTOMER_KEY,
        "clv_target AS clv_prediction",
        f"{PROBA} AS repeat_purchase_probability",
        "avg_review_score",
        "double(tenure_days) AS tenure_days",
        "churn_reason",
    )
    return _build_responses(requests_df, details_df)


def draft_requested_emails(
    scored_df: DataFrame, requests_df: DataFrame, writer: TextWriter | None = None
) -> DataFrame:
    """Return an email for each request, regardless of risk. Requests for the same customer share one draft.

    With a ``writer``, the drafts are materialized so that reusing the result does not call it again, and ``error``
    gives the reason for each fallback to the template.
    """
    drafts_df = with_validated_email(
        filter_by_keys(scored_df, requests_df, CUSTOMER_KEY), writer
    )
    drafts_df = drafts_df.select(CUSTOMER_KEY, "angle", "retention_email", "error")
    return _build_responses(
        requests_df, materialize(drafts_df) if writer else drafts_df.drop("error")
    )


def build_at_risk_report(top_df: DataFrame) -> DataFrame:
    """Return the top at-risk customers with spend rounded to cents and the probability as a percentage."""
    return _with_rounded_metrics(top_df).select(
        CUSTOMER_KEY, "segment_rank", *DISPLAY_HEADINGS
    )


def with_display_headings(report_df: DataFrame) -> DataFrame:
    """Rename the report columns to their display headings."""
    return report_df.withColumnsRenamed(DISPLAY_HEADINGS)


def build_customer_cards(top_df: DataFrame) -> DataFrame:
    """Return the formatted metrics and churn reason for each customer in the report."""
    return _with_rounded_metrics(top_df).select(
        CUSTOMER_KEY,
        format_money(col("clv")).alias("clv_text"),
        with_unit(format_fixed(col("repeat_probability_pct"), 1), "%").alias(
            "probability_text"
        ),
        with_unit(format_shortest_decimal(col("avg_review_score")), "/5").alias(
            "review_text"
        ),
        "churn_reason",
    )


def _with_rounded_metrics(top_df: DataFrame) -> DataFrame:
    clv = round_half_even(col("clv_target"), 2)
    percentage = round_half_even(100 * col(PROBA), 1)
    return top_df.withColumns({"clv": clv, "repeat_probability_pct": percentage})


def _build_responses(requests_df: DataFrame, results_df: DataFrame) -> DataFrame:
    responses_df = salted_left_join(
        requests_df, results_df.withColumn("found", lit(True)), CUSTOMER_KEY
    )
    return responses_df.selectExpr(
        "request_id",
        CUSTOMER_KEY,
        "found IS NOT NULL AS found",
        *results_df.columns[1:],
    )
