"""Win-back targeting of customers with high spend and a low repeat-purchase probability.

These functions scan ``scored_df`` more than once, so it should be materialized.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from repeatlens.functions.numbers import sum_money
from repeatlens.models.inputs import REPEAT_LABEL, VALUE_TARGET
from repeatlens.operators.bounded import coalesce_for_sketches
from repeatlens.operators.quantiles import compute_exact_quantiles
from repeatlens.operators.ranking import get_top_rows, with_rank
from repeatlens.schemas import CUSTOMER_KEY, PROBA

VALUE_QUANTILE = 0.75
PROBA_QUANTILE = 0.30
TOP_N = 20


class Cutoffs(NamedTuple):
    """Minimum spend and maximum repeat probability of an at-risk customer. Both are None if there are no customers."""

    clv_threshold: float | None
    proba_threshold: float | None

    def met(self) -> Column:
        """Return the at-risk predicate. Both cutoffs are inclusive."""
        return (col(VALUE_TARGET) >= self.clv_threshold) & (
            col(PROBA) <= self.proba_threshold
        )

    def columns(self) -> list[Column]:
        """Return both cutoffs as literal columns."""
        return [
            lit(value).cast("double").alias(name)
            for name, value in self._asdict().items()
        ]


def compute_exact_cutoffs(
    scored_df: DataFrame,
    value_quantile: float = VALUE_QUANTILE,
    proba_quantile: float = PROBA_QUANTILE,
) -> Cutoffs:
    """Compute the cutoffs as interpolated quantiles of spend and probability, each over all customers."""
    quantiles = compute_exact_quantiles(
        scored_df, {VALUE_TARGET: [value_quantile], PROBA: [proba_quantile]}
    )
    return Cutoffs(*quantiles[VALUE_TARGET], *quantiles[PROBA])


def estimate_cutoffs(
    scored_df: DataFrame,
    value_quantile: float = VALUE_QUANTILE,
    proba_quantile: float = PROBA_QUANTILE,
) -> Cutoffs:
    """Estimate the cutoffs in a single scan, with a rank error of at most 0.01 percent of the customer count."""
    estimates = percentile_approx(VALUE_TARGET, value_quantile), percentile_approx(
        PROBA, proba_quantile
    )
    return Cutoffs(*coalesce_for_sketches(scored_df).agg(*estimates).first())


def risk_thresholds(scored_df: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Return one row with the customer count, both cutoffs and the at-risk count."""
    cutoffs = cutoffs or compute_exact_cutoffs(scored_df)
    n_at_risk = count_if(cutoffs.met()).alias("n_at_risk")
    return scored_df.agg(count("*").alias("n_customers"), *cutoffs.columns(), n_at_risk)


def at_risk(scored_df: DataFrame, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Return the at-risk segment, unordered. The cutoffs default to :func:`compute_exact_cutoffs`."""
    return scored_df.filter((cutoffs or compute_exact_cutoffs(scored_df)).met())


def rank_at_risk_segment(
    scored_df: DataFrame, cutoffs: Cutoffs | None = None
) -> DataFrame:
    """Return the full at-risk segment with ``segment_rank`` by descending spend, breaking ties by customer id."""
    return with_rank(
        at_risk(scored_df, cutoffs), _spend_sort_order(), "segment_rank"
    ).drop("segment_rank_total")


def top_at_risk(
    scored_df: DataFrame, top_n: int = TOP_N, cutoffs: Cutoffs | None = None
) -> DataFrame:
    """Return the first ``top_n`` rows of :func:`rank_at_risk_segment` without ranking the rest. Raise if ``top_n`` < 0."""
    top_df = get_top_rows(
        at_risk(scored_df, cutoffs), _spend_sort_order(), top_n, "segment_rank"
    )
    return top_df.withColumn("segment_rank", col("segment_rank").cast("long"))


def get_top_one_time_spenders(features_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the highest-spending customers with no repeat purchase."""
    top_df = get_top_rows(
        features_df.filter(col(REPEAT_LABEL) == 0),
        _spend_sort_order(),
        top_n,
        "spend_rank",
    )
    return top_df.select(
        CUSTOMER_KEY, "spend_rank", VALUE_TARGET, "recency_days", "avg_review_score"
    )


def sweep_cutoffs(
    scored_df: DataFrame,
    value_percentiles: Sequence[int] = (50, 75, 90),
    proba_percentiles: Sequence[int] = (10, 20, 30, 40, 50),
) -> DataFrame:
    """Compute the segment's size and spend for every pair of percentiles. All pairs share the same scans."""
    percentiles = {VALUE_TARGET: value_percentiles, PROBA: proba_percentiles}
    quantiles = compute_exact_quantiles(
        scored_df,
        {
            name: [percent / 100 for percent in percentiles[name]]
            for name in percentiles
        },
    )

    def build_scenario(
        value_percent: int, proba_percent: int, cutoffs: Cutoffs
    ) -> Column:
        is_at_risk = cutoffs.met()
        return struct(
            lit(value_percent).alias("value_percent"),
            lit(proba_percent).alias("proba_percent"),
            *cutoffs.columns(),
            count_if(is_at_risk).alias("n_at_risk"),
            sum_money(when(is_at_risk, col(VALUE_TARGET))).alias("total_spend"),
        )

    scenarios = [
        build_scenario(
            value_percent, proba_percent, Cutoffs(value_cutoff, proba_cutoff)
        )
        for value_percent, value_cutoff in zip(
            value_percentiles, quantiles[VALUE_TARGET]
        )
        for proba_percent, proba_cutoff in zip(proba_percentiles, quantiles[PROBA])
    ]
    return scored_df.select(inline(array(*scenarios)))


def compute_segment_outcomes(
    scored_df: DataFrame, later_orders: DataFrame
) -> DataFrame:
    """Compute the return rate and spend for each cutoff quadrant, given master orders placed after scoring.

    The at-risk segment is the row where both ``high_value`` and ``low_score`` are true.
    """
    cutoffs = compute_exact_cutoffs(scored_df)
    later_spend_df = later_orders.groupBy(CUSTOMER_KEY).agg(
        expr("coalesce(sum(payment_value), 0) AS later_spend")
    )
    quadrants = scored_df.join(later_spend_df, CUSTOMER_KEY, "left").groupBy(
        (col(VALUE_TARGET) >= cutoffs.clv_threshold).alias("high_value"),
        (col(PROBA) <= cutoffs.proba_threshold).alias("low_score"),
    )
    return quadrants.agg(
        count("*").alias("n_customers"),
        count("later_spend").alias("n_returned"),
        (count("later_spend") / count("*")).alias("return_rate"),
        sum_money(col(VALUE_TARGET)).alias("earlier_spend"),
        sum_money(col("later_spend")).alias("later_spend"),
    )


def _spend_sort_order() -> list[Column]:
    return [desc(VALUE_TARGET), asc(CUSTOMER_KEY)]
