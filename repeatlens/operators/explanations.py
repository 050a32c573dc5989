"""Per-customer SHAP explanations and global feature importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    floor,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from repeatlens.functions.formatting import format_fixed
from repeatlens.functions.sql import (
    Expressions,
    identifier,
    inline_rows,
    string_literal,
    aliased_columns,
    struct_array,
)
from repeatlens.models.ensemble import TreeEnsemble
from repeatlens.models.scoring import with_probability
from repeatlens.models.shapley import base_value, contributions
from repeatlens.schemas import CUSTOMER_KEY, PROBA

REASONS_PER_CUSTOMER = 3
SUMMARY_BANDS = 10


def shapley_values(
    features: DataFrame, model: TreeEnsemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per customer and feature, with its value, SHAP value, base value and the ``keep`` columns."""
    base = lit(base_value(model)).alias("base_value")
    factors = inline_rows(
        _shap_factor_exprs(index, name) for index, name in enumerate(model.inputs)
    )
    return _with_shap_values(features, model).select(CUSTOMER_KEY, factors, base, *keep)


def ranked_factors(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank each customer's features by absolute SHAP value, and include the predicted probability."""
    scored = _with_shap_values(with_probability(features, model), model)
    factors = scored.select(
        CUSTOMER_KEY,
        PROBA,
        posexplode(_sort_factors_by_abs_shap(model)).alias("position", "factor"),
    )
    return factors.selectExpr(
        CUSTOMER_KEY,
        "factor.feature",
        "position + 1 AS factor_rank",
        "factor.value",
        "factor.shap_value",
        PROBA,
    )


def with_churn_reason(
    features: DataFrame,
    model: TreeEnsemble,
    reasons: int = REASONS_PER_CUSTOMER,
    importance: Observation | None = None,
) -> DataFrame:
    """Add ``churn_reason``, the strongest factors as text: ``avg_freight=30.0 (-0.720); tenure_days=...``.

    ``importance`` receives each input's mean absolute contribution, which saves explaining everyone a second time.
    """

    def format_factor(factor: Column) -> Column:
        value = format_fixed(factor["value"], 1)
        shap_value = format_fixed(factor["shap_value"], 3, plus_sign=True)
        return concat(
            factor["feature"], lit("="), value, lit(" ("), shap_value, lit(")")
        )

    explained = _with_shap_values(features, model)
    if importance is not None:
        explained = explained.observe(
            importance, *aliased_columns(**_mean_abs_shap_exprs(model))
        )
    # Indexing each factor explicitly allows codegen, which is twice as fast as ``transform``.
    formatted_factors = (
        format_factor(col("_factors")[index])
        for index in range(min(reasons, len(model.inputs)))
    )
    ranked = explained.withColumn("_factors", _sort_factors_by_abs_shap(model))
    return ranked.withColumn("churn_reason", concat_ws("; ", *formatted_factors)).drop(
        "_shap", "_factors"
    )


def global_importance(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Rank features by mean absolute SHAP value, and include the customer count."""
    importances = struct_array(
        {
            "weakness": f"-{mean_expr}",
            "input_no": index,
            "feature": string_literal(name),
        }
        for index, (name, mean_expr) in enumerate(_mean_abs_shap_exprs(model).items())
    )
    summary = _with_shap_values(features, model).agg(
        count("*").alias("n_customers"), importances.alias("inputs")
    )
    ranked = summary.filter("n_customers > 0").selectExpr(
        "n_customers", "posexplode(sort_array(inputs))"
    )
    return ranked.selectExpr(
        "col.feature",
        "-col.weakness AS mean_abs_shap",
        "pos + 1 AS importance_rank",
        "n_customers",
    )


def summarize_shap_by_bin(
    features: DataFrame, model: TreeEnsemble, n_bins: int = SUMMARY_BANDS
) -> DataFrame:
    """Summarize SHAP values over equal-width bins of each feature. Null values go to bin 0."""
    bounds = features.agg(
        *(
            array(F.min(name), F.max(name)).cast("array<double>")
            for name in model.inputs
        )
    )
    value = col("value")
    bin_id = when(value.isNull(), 0)
    for name, (low, high) in zip(model.inputs, bounds.first()):
        if low != high:
            bin_id = bin_id.when(
                col("feature") == name, 1 + floor(n_bins * (value - low) / (high - low))
            )
    bin_id = least(bin_id.otherwise(1), lit(n_bins)).cast("int").alias("band")
    aggregates = aliased_columns(
        n_customers="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        min_shap="min(shap_value)",
        mean_shap="avg(shap_value)",
        max_shap="max(shap_value)",
    )
    return shapley_values(features, model).groupBy("feature", bin_id).agg(*aggregates)


def _with_shap_values(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    return features.withColumn("_shap", contributions(features, model))


def _mean_abs_shap_exprs(model: TreeEnsemble) -> Expressions:
    return {
        name: f"avg(abs(_shap[{index}]))" for index, name in enumerate(model.inputs)
    }


def _shap_factor_exprs(index: int, name: str) -> Expressions:
    return {
        "feature": string_literal(name),
        "value": f"double({identifier(name)})",
        "shap_value": f"_shap[{index}]",
    }


def _sort_factors_by_abs_shap(model: TreeEnsemble) -> Column:
    """Sort factors by descending absolute SHAP value in an array, avoiding a window. Ties follow model input order."""
    factors = struct_array(
        {
            "weakness": f"-abs(_shap[{index}])",
            "input_no": index,
            **_shap_factor_exprs(index, name),
        }
        for index, name in enumerate(model.inputs)
    )
    return sort_array(factors)
