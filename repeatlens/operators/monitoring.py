"""Model input checks for target leakage and for feature drift between baseline and recent customers."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, inline

from repeatlens.functions.sql import (
    Expressions,
    identifier,
    inline_rows,
    string_literal,
    aliased_columns,
    struct_array,
)
from repeatlens.models.inputs import (
    HISTORY_INPUTS,
    REPEAT_INPUTS,
    REPEAT_LABEL,
    VALUE_TARGET,
)
from repeatlens.operators.bounded import create_local_dataframe
from repeatlens.operators.quantiles import unpivot_numeric_columns
from repeatlens.operators.ranking import with_running_totals
from repeatlens.operators.skew import find_all_hot_keys, salted_left_join
from repeatlens.schemas import PROBA, STRING, build_schema

CANDIDATE_INPUTS = (*HISTORY_INPUTS, *REPEAT_INPUTS)
# Tenure is excluded because it defines the split between recent and baseline customers.
DRIFT_COLUMNS = (
    "avg_order_value",
    "avg_review_score",
    "avg_items_per_order",
    "avg_freight",
    PROBA,
)
RECENT_DAYS = 90


def compute_rank_correlations(
    features_df: DataFrame,
    feature_cols: Sequence[str] = CANDIDATE_INPUTS,
    target_cols: Sequence[str] = (REPEAT_LABEL, VALUE_TARGET),
) -> DataFrame:
    """Compute the exact Spearman correlation of each feature-target pair, skipping rows where the feature is missing.

    Only target ranks are joined back to the rows. They are then summed per distinct feature value, and that much
    smaller set of values is ranked. This avoids skew when most customers share the same value.
    """
    targets_by_alias = {f"target_{i}": name for i, name in enumerate(target_cols)}
    columns_by_alias = {**{name: name for name in feature_cols}, **targets_by_alias}
    numeric_df = features_df.select(
        *aliased_columns(
            **{
                alias: f"nanvl(double({identifier(name)}), NULL)"
                for alias, name in columns_by_alias.items()
            }
        )
    )
    rank_sums_df = _aggregate_target_ranks(
        _with_target_ranks(numeric_df, feature_cols, list(targets_by_alias)),
        feature_cols,
        list(targets_by_alias),
    )
    ranked_df = with_running_totals(
        rank_sums_df, ["value"], {"up_to": "n"}, within=["feature"]
    )
    ranked_df = ranked_df.withColumn("rank", expr(_centred_rank_expr("n", "up_to")))

    def build_correlation_exprs(alias: str) -> Expressions:
        correlation = f"try_divide(sum(rank * {alias}_sum), sqrt(sum(n * rank * rank) * sum({alias}_squares)))"
        clamped_correlation = (
            f"if(abs({correlation}) > 1, signum({correlation}), {correlation})"
        )
        return {
            "target": string_literal(targets_by_alias[alias]),
            "n_customers": "sum(n)",
            "rank_correlation": clamped_correlation,
        }

    correlations_df = ranked_df.groupBy("feature").agg(
        struct_array(map(build_correlation_exprs, targets_by_alias)).alias("targets")
    )
    pairs_df = create_local_dataframe(
        features_df.sparkSession,
        product(feature_cols, target_cols),
        build_schema(feature=STRING, target=STRING),
    )
    return pairs_df.join(
        correlations_df.select("feature", inline("targets")), pairs_df.columns, "left"
    ).fillna(0, "n_customers")


def _aggregate_target_ranks(
    df: DataFrame, feature_cols: Sequence[str], target_aliases: Sequence[str]
) -> DataFrame:
    """Compute the row count ``n`` and the sum and sum of squares of the target ranks per feature value."""
    unpivot_expr = inline_rows(
        {
            "feature": string_literal(name),
            "value": identifier(name),
            **{alias: f"{alias}_ranks[{i}]" for alias in target_aliases},
        }
        for i, name in enumerate(feature_cols)
    )
    sum_exprs = {f"{alias}_sum": f"sum({alias})" for alias in target_aliases} | {
        f"{alias}_squares": f"sum({alias} * {alias})" for alias in target_aliases
    }
    return (
        df.select(unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(*aliased_columns(n="count(*)", **sum_exprs))
    )


def _with_target_ranks(
    df: DataFrame, feature_cols: Sequence[str], target_aliases: Sequence[str]
) -> DataFrame:
    """Add ``<alias>_ranks`` arrays holding the target's centred rank among the non-null rows of each feature."""
    feature_indices = range(len(feature_cols))
    counts = unpivot_numeric_columns(df, target_aliases, keep=feature_cols).groupBy(
        "series", "value"
    )
    counts = counts.agg(
        *(count(name).alias(f"n_{i}") for i, name in enumerate(feature_cols))
    )
    cumulative_df = with_running_totals(
        counts,
        ["value"],
        {f"up_to_{i}": f"n_{i}" for i in feature_indices},
        within=["series"],
    )
    ranks_sql = ", ".join(
        _centred_rank_expr(f"n_{i}", f"up_to_{i}") for i in feature_indices
    )
    hot_keys_per_target = find_all_hot_keys(*((df, alias) for alias in target_aliases))
    ranked_df = df
    for alias, hot_keys in zip(target_aliases, hot_keys_per_target):
        rank_lookup_df = cumulative_df.filter(col("series") == alias).selectExpr(
            f"value AS {alias}", f"array({ranks_sql}) AS {alias}_ranks"
        )
        ranked_df = salted_left_join(ranked_df, rank_lookup_df, alias, hot_keys)
    return ranked_df


def _centred_rank_expr(count_col: str, running_count_col: str) -> str:
    """Return SQL for a value's average rank minus the overall mean rank.

    Centring avoids catastrophic cancellation in the sums computed from these ranks.
    """
    return f"{running_count_col} - ({count_col} + {running_count_col}_total) / 2"


def feature_drift(
    scored_df: DataFrame,
    columns: Sequence[str] = DRIFT_COLUMNS,
    is_recent: Column | None = None,
) -> DataFrame:
    """Compare recent and baseline customers per column by count, mean and exact Kolmogorov-Smirnov distance.

    By default, a customer is recent if their first purchase was within ``RECENT_DAYS``.
    """
    is_recent = col("tenure_days") <= RECENT_DAYS if is_recent is None else is_recent
    values_df = unpivot_numeric_columns(
        scored_df.withColumn("is_recent", is_recent), columns, keep=["is_recent"]
    )
    counts_df = values_df.groupBy(col("series").alias("column_name"), "value").agg(
        expr("count_if(NOT is_recent) AS baseline"),
        expr("count_if(is_recent) AS recent"),
    )
    running_totals = {"baseline_up_to": "baseline", "recent_up_to": "recent"}
    cdf_exprs = (
        f"try_divide({count_col}, {count_col}_total)" for count_col in running_totals
    )
    agg_exprs = aliased_columns(
        n_baseline="sum(baseline)",
        n_recent="sum(recent)",
        baseline_mean="try_divide(sum(value * baseline), sum(baseline))",
        recent_mean="try_divide(sum(value * recent), sum(recent))",
        ks_distance=f"max(abs({' - '.join(cdf_exprs)}))",
    )
    drift_df = (
        with_running_totals(
            counts_df, ["value"], running_totals, within=["column_name"]
        )
        .groupBy("column_name")
        .agg(*agg_exprs)
    )
    column_names_df = create_local_dataframe(
        scored_df.sparkSession, zip(columns), build_schema(column_name=STRING)
    )
    return column_names_df.join(drift_df, "column_name", "left").fillna(
        0, ["n_baseline", "n_recent"]
    )
