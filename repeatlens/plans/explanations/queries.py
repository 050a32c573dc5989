"""SHAP explanations of repeat-purchase scores, per customer and globally."""

from pyspark.sql import DataFrame, SparkSession

from repeatlens.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from repeatlens.models.inputs import REPEAT_MODEL
from repeatlens.operators import explanations
from repeatlens.operators.skew import filter_by_keys
from repeatlens.operators.splits import uniform_sample
from repeatlens.plans import stages
from repeatlens.plans.loading import load_features_and_model
from repeatlens.schemas import CUSTOMER_KEY, PROBA
from repeatlens.sources.tables import read_table

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_SIZE = 2_000


def churn_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's top three factors from the stored classifier as one line of text."""
    return stages.write_reasons(
        *stages.prepare_workspace_and_classifier(spark, data_dir, output_dir)
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHAP value of each feature for every customer, in log-odds."""
    return explanations.shapley_values(*load_features_and_model(spark, data_dir))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value across all customers."""
    return explanations.global_importance(
        *load_features_and_model(spark, data_dir)
    ).drop("n_customers")


def approx_global_importance(
    spark: SparkSession, data_dir: str, share: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate global feature importance from a uniform sample of customers."""
    features_df, model = load_features_and_model(spark, data_dir)
    importance_df = explanations.global_importance(
        uniform_sample(features_df, share, MIN_SAMPLE_SIZE), model
    )
    return importance_df.selectExpr(
        "feature", "n_customers AS n_sampled", "mean_abs_shap"
    )


def shapley_summary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of SHAP values per feature value bin, for a summary plot."""
    return explanations.summarize_shap_by_bin(*load_features_and_model(spark, data_dir))


def explain_requested_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feature contributions for each customer in ``lookup_requests``."""
    features_df, model = load_features_and_model(spark, data_dir)
    requested_df = filter_by_keys(
        features_df, read_table(spark, data_dir, "lookup_requests"), CUSTOMER_KEY
    )
    return explanations.ranked_factors(requested_df, model)


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a classifier, then reload it and compute SHAP values for every customer."""
    workspace = stages.create_workspace_with_features(spark, data_dir, output_dir)
    predictions_df = stages.write_repeat_model(workspace, settings).predictions
    return explanations.shapley_values(
        predictions_df, workspace.load_model(REPEAT_MODEL), keep=[PROBA]
    )
