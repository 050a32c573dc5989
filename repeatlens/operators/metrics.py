"""Model evaluation metrics for ranking, classification, targeting and regression."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from repeatlens.functions.numbers import ratio_or_zero, sum_money
from repeatlens.functions.sql import (
    Expressions,
    identifier,
    inline_rows,
    aliased_columns,
)
from repeatlens.models.binning import with_bins
from repeatlens.models.inputs import REPEAT_LABEL, VALUE_TARGET
from repeatlens.operators.bounded import coalesce_for_sketches
from repeatlens.operators.ranking import with_rank, with_running_totals
from repeatlens.schemas import CUSTOMER_KEY, PROBA

TOP_PERCENTS = (5, 10, 20)
APPROXIMATION_BINS = 2_000


def compute_threshold_curve(
    scored: DataFrame, label: str = REPEAT_LABEL, score: str = PROBA
) -> DataFrame:
    """Return the ROC and precision-recall curve points, one per distinct score, numbered from the highest score."""
    return _compute_cumulative_counts(scored, label, score, within=()).selectExpr(
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        "true_positives / (true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives_total) AS recall",
        "try_divide(false_positives, false_positives_total) AS false_positive_rate",
    )


def ranking_metrics(
    scored: DataFrame,
    label: str = REPEAT_LABEL,
    score: str = PROBA,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute exact ROC AUC and average precision, overall or per group for a small number of groups.

    Tied scores share one threshold. Average precision is the step-wise sum, not MLlib's trapezoidal ``areaUnderPR``.
    """
    return _compute_auc_metrics(
        _compute_cumulative_counts(scored, label, score, within), within
    )


def approx_ranking_metrics(
    scored: DataFrame,
    label: str = REPEAT_LABEL,
    score: str = PROBA,
    bins: int = APPROXIMATION_BINS,
) -> DataFrame:
    """Approximate :func:`ranking_metrics` by binning the scores, using two scans and no sort of the input.

    Bin edges are quantiles of the positive-class scores, and each edge value gets its own bin. Ordering is therefore
    lost only within bins holding about 1 / ``bins`` of the positives, regardless of the score distribution.
    """
    probabilities = expr(
        f"array({', '.join(f'{step / bins}D' for step in range(bins + 1))})"
    )
    positives_df = coalesce_for_sketches(scored.filter(col(label) == 1))
    quantiles = (
        positives_df.agg(percentile_approx(score, probabilities, 10 * bins)).first()[0]
        or []
    )
    bin_edges = sorted(
        {*quantiles, *(math.nextafter(value, -math.inf) for value in quantiles)}
    )
    counts_df = _count_classes_by_threshold(
        with_bins(scored.select(label, score), {score: bin_edges}),
        label,
        score,
        within=(),
    )
    # An unpartitioned window is safe here because there is only one row per bin.
    cumulative_window = Window.orderBy(desc("threshold"))
    curve_df = counts_df.withColumns(
        {
            "true_positives": F.sum("positives").over(cumulative_window),
            "false_positives": F.sum("negatives").over(cumulative_window),
        }
    )
    return _compute_auc_metrics(curve_df, within=())


def compute_confusion_matrix(
    predictions_df: DataFrame,
    label: str = REPEAT_LABEL,
    predicted: str = "predicted_label",
) -> DataFrame:
    """Count customers by actual and predicted class. Always returns four rows."""
    cell_exprs = (
        {
            "actual_label": actual_class,
            "predicted_label": predicted_class,
            "n_customers": f"cell_{actual_class}{predicted_class}",
        }
        for actual_class, predicted_class in product((0, 1), repeat=2)
    )
    return _count_confusion_cells(predictions_df, label, predicted).select(
        inline_rows(cell_exprs)
    )


def build_classification_report(
    predictions_df: DataFrame,
    label: str = REPEAT_LABEL,
    predicted: str = "predicted_label",
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by accuracy and macro and weighted averages.

    Division by zero returns 0.
    """
    metric_names = ("precision", "recall", "f1_score")

    def build_row(name: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            value.cast("double").alias(metric)
            for metric, value in zip(metric_names, values)
        )
        return struct(
            lit(name).alias("row_name"), *metric_cols, support.alias("support")
        )

    def build_class_row(positive: int, negative: int) -> Column:
        tp, fn, fp = (
            col(f"cell_{a}{b}")
            for a, b in (
                (positive, positive),
                (positive, negative),
                (negative, positive),
            )
        )
        denominators = tp + fp, tp + fn, tp + (fp + fn) / 2
        return build_row(
            str(positive),
            [ratio_or_zero(tp, denominator) for denominator in denominators],
            tp + fn,
        )

    class_metrics_df = _count_confusion_cells(predictions_df, label, predicted).select(
        build_class_row(0, 1).alias("zero"),
        build_class_row(1, 0).alias("one"),
        expr("cell_00 + cell_11 AS correct"),
    )
    total_support = expr("zero.support + one.support")
    weighted_sums = (
        expr(f"zero.{metric} * zero.support + one.{metric} * one.support")
        for metric in metric_names
    )
    summary_rows = (
        build_row(
            "accuracy",
            [lit(None), lit(None), ratio_or_zero(col("correct"), total_support)],
            total_support,
        ),
        build_row(
            "macro avg",
            [expr(f"(zero.{metric} + one.{metric}) / 2") for metric in metric_names],
            total_support,
        ),
        build_row(
            "weighted avg",
            [ratio_or_zero(total, total_support) for total in weighted_sums],
            total_support,
        ),
    )
    return class_metrics_df.select(inline(array("zero", "one", *summary_rows)))


def compute_precision_lift_at_k(
    scored: DataFrame,
    percents: Sequence[int] = TOP_PERCENTS,
    label: str = REPEAT_LABEL,
    score: str = PROBA,
) -> DataFrame:
    """Compute precision and lift over the base rate for the top k percent of customers by score."""

    def build_metric_exprs(percent: int) -> Expressions:
        in_top_k = f"100 * rank <= {percent} * rank_total"
        n_top = f"count_if({in_top_k})"
        n_positive = f"count_if({in_top_k} AND {identifier(label)} = 1)"
        return {
            "k_percent": percent,
            "n_top": n_top,
            "n_positive": n_positive,
            "precision": f"try_divide({n_positive}, {n_top})",
            "base_rate": f"avg({identifier(label)})",
        }

    top_k_df = _rank_by_score(scored.select(CUSTOMER_KEY, label, score), score).select(
        inline_rows(map(build_metric_exprs, percents))
    )
    return top_k_df.withColumn("lift", try_divide("precision", "base_rate"))


def compute_score_deciles(
    scored: DataFrame, label: str = REPEAT_LABEL, score: str = PROBA
) -> DataFrame:
    """Build the gains table: predicted and observed rates, spend and cumulative recall per score decile.

    Decile 1 holds the highest scores.
    """
    ranked_df = _rank_by_score(
        scored.select(CUSTOMER_KEY, label, score, VALUE_TARGET), score
    )
    deciles_df = ranked_df.groupBy(
        expr("int(1 + 10 * (rank - 1) DIV rank_total) AS decile")
    ).agg(
        count("*").alias("n_customers"),
        F.sum(label).alias("n_positive"),
        avg(score).alias("mean_proba"),
        avg(label).alias("repeat_rate"),
        sum_money(col(VALUE_TARGET)).alias("total_spend"),
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    cumulative_recall = expr(
        "try_divide(sum(n_positive) OVER (ORDER BY decile), sum(n_positive) OVER ())"
    )
    return deciles_df.withColumn("cumulative_recall", cumulative_recall)


def regression_metrics(
    predictions_df: DataFrame,
    actual: str = VALUE_TARGET,
    predicted: str = "predicted_clv",
) -> DataFrame:
    """Compute MAE, RMSE, R squared (null for a constant target) and the mean actual value."""
    errors_df = predictions_df.select(
        col(actual).alias("actual"), (col(predicted) - col(actual)).alias("error")
    )
    return errors_df.selectExpr(
        "count(*) AS n_customers",
        "avg(abs(error)) AS mae",
        "sqrt(avg(error * error)) AS rmse",
        "CASE WHEN min(actual) < max(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2",
        "avg(actual) AS mean_actual",
    )


def compare_actual_to_predicted(
    predictions_df: DataFrame, n_rows: int = 10
) -> DataFrame:
    """Return actual and predicted CLV for the ``n_rows`` customers with the lowest IDs, as a spot check."""
    sample_df = predictions_df.orderBy(CUSTOMER_KEY).limit(n_rows)
    return sample_df.select(
        CUSTOMER_KEY, col(VALUE_TARGET).alias("actual_clv"), "predicted_clv"
    )


def _rank_by_score(scored: DataFrame, score: str) -> DataFrame:
    return with_rank(scored, [desc(score), CUSTOMER_KEY])


def _count_classes_by_threshold(
    scored: DataFrame, label: str, score: str, within: Sequence[str]
) -> DataFrame:
    return scored.groupBy(*within, col(score).alias("threshold")).agg(
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )


def _compute_cumulative_counts(
    scored: DataFrame, label: str, score: str, within: Sequence[str]
) -> DataFrame:
    running_totals = {
        "point_no": lit(1),
        "true_positives": "positives",
        "false_positives": "negatives",
    }
    return with_running_totals(
        _count_classes_by_threshold(scored, label, score, within),
        [desc("threshold")],
        running_totals,
        within,
    )


def _compute_auc_metrics(curve_df: DataFrame, within: Sequence[str]) -> DataFrame:
    # For each negative, count the positives with a higher score. Ties count as half.
    concordant_pairs = "sum(negatives * (true_positives - positives / 2))"
    precision = "true_positives / (true_positives + false_positives)"
    agg_exprs = aliased_columns(
        n_customers="coalesce(sum(positives + negatives), 0)",
        n_positive="coalesce(sum(positives), 0)",
        roc_auc=f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        average_precision=f"try_divide(sum(positives * ({precision})), sum(positives))",
    )
    return curve_df.groupBy(*within).agg(*agg_exprs)


def _count_confusion_cells(
    predictions_df: DataFrame, label: str, predicted: str
) -> DataFrame:
    """Return the confusion matrix as one row. For example, ``cell_01`` counts class 0 predicted as class 1."""
    cell_exprs = {
        f"cell_{actual_class}{predicted_class}": f"count_if({identifier(label)} = {actual_class} AND {identifier(predicted)} = {predicted_class})"
        for actual_class, predicted_class in product((0, 1), repeat=2)
    }
    return predictions_df.agg(*aliased_columns(**cell_exprs))
